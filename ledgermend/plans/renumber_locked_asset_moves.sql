-- Gapless numbers per calendar month for locked depreciation entries.
WITH scope AS (
    SELECT * FROM account_move
    WHERE move_type = 'entry'
      AND id IN (SELECT move_id FROM account_asset_line WHERE move_id IS NOT NULL)
),
numbered AS (
    SELECT id, date,
        row_number() OVER (PARTITION BY date_trunc('month', date)
                           ORDER BY date, coalesce(ref, ''), id) AS n
    FROM scope WHERE date <= DATE '2025-08-31'
)
SELECT id AS move_id,
    printf('%s%04d', 'AMOR/' || strftime(date, '%Y/%m') || '/', n) AS name,
    'AMOR/' || strftime(date, '%Y/%m') || '/' AS sequence_prefix,
    CAST(n AS BIGINT) AS sequence_number
FROM numbered
