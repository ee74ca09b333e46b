-- Open depreciation entries numbered after the highest number used by other moves of their month prefix.
WITH scope AS (
    SELECT * FROM account_move
    WHERE move_type = 'entry'
      AND id IN (SELECT move_id FROM account_asset_line WHERE move_id IS NOT NULL)
),
used AS (
    SELECT sequence_prefix, max(sequence_number) AS used
    FROM account_move
    WHERE id NOT IN (SELECT id FROM scope) AND sequence_prefix IS NOT NULL
    GROUP BY sequence_prefix
),
numbered AS (
    SELECT id, date, 'AMOR/' || strftime(date, '%Y/%m') || '/' AS prefix,
        row_number() OVER (PARTITION BY 'AMOR/' || strftime(date, '%Y/%m') || '/' ORDER BY date, id) AS n
    FROM scope WHERE date > DATE '2025-08-31'
)
SELECT n.id AS move_id,
    printf('%s%04d', n.prefix, coalesce(u.used, 0) + n.n) AS name,
    n.prefix AS sequence_prefix,
    CAST(coalesce(u.used, 0) + n.n AS BIGINT) AS sequence_number
FROM numbered n LEFT JOIN used u ON u.sequence_prefix = n.prefix
