-- Locked depreciation entries per calendar month, with the bounds selecting each month.
WITH locked AS (
    SELECT id, CAST(date_trunc('month', date) AS DATE) AS month_start
    FROM account_move
    WHERE move_type = 'entry' AND date <= DATE '2025-08-31'
      AND id IN (SELECT move_id FROM account_asset_line WHERE move_id IS NOT NULL)
)
SELECT month_start, count(DISTINCT id) AS moves, month_start AS date_from,
    CAST(month_start + INTERVAL 1 MONTH AS DATE) AS date_to
FROM locked GROUP BY month_start
