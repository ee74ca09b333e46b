-- Monthly turnover per company, months without any included, with its total since the last 1 September.
WITH line AS (SELECT DISTINCT id, move_id, account_id, balance FROM account_move_line),
monthly AS (
    SELECT m.company_id, date_trunc('month', m.date) AS month, -sum(coalesce(l.balance, 0)) AS turnover
    FROM line l JOIN account_move m ON m.id = l.move_id JOIN account_account a ON a.id = l.account_id
    WHERE m.state = 'posted' AND a.account_type = 'income'
    GROUP BY 1, 2
),
span AS (SELECT company_id, min(month) AS first, max(month) AS last FROM monthly GROUP BY 1),
every AS (
    SELECT company_id, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month FROM span
)
SELECT e.company_id, CAST(e.month AS DATE) AS month, coalesce(t.turnover, 0) AS turnover,
    sum(coalesce(t.turnover, 0)) OVER (
        PARTITION BY e.company_id, year(e.month + INTERVAL 4 MONTH) ORDER BY e.month) AS cumulated
FROM every e LEFT JOIN monthly t ON t.month = e.month AND t.company_id IS NOT DISTINCT FROM e.company_id
