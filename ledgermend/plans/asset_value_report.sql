-- Book values of assets over the fiscal year September 2024 to August 2025.
WITH line AS (
    SELECT asset_id,
        coalesce(sum(amount) FILTER (coalesce(move_check, false) AND line_date < DATE '2024-09-01'), 0) AS earlier,
        coalesce(sum(amount) FILTER (coalesce(move_check, false) AND line_date >= DATE '2024-09-01'), 0) AS year,
        coalesce(sum(amount) FILTER (NOT coalesce(move_check, false)), 0) AS unposted
    FROM account_asset_line WHERE type = 'depreciate' AND line_date <= DATE '2025-08-31' GROUP BY asset_id
)
SELECT a.id AS asset_id, a.name, a.profile_id,
    CASE WHEN a.date_start < DATE '2024-09-01' THEN coalesce(a.purchase_value, 0) ELSE 0 END
        - coalesce(l.earlier, 0) AS opening_value,
    CASE WHEN a.date_start < DATE '2024-09-01' THEN 0 ELSE coalesce(a.purchase_value, 0) END AS additions,
    coalesce(l.year, 0) AS depreciation,
    coalesce(a.purchase_value, 0) - coalesce(l.earlier, 0) - coalesce(l.year, 0) AS closing_value,
    coalesce(l.unposted, 0) AS unposted
FROM account_asset a LEFT JOIN line l ON l.asset_id = a.id
WHERE a.state IN ('open', 'close') AND a.date_start <= DATE '2025-08-31'
