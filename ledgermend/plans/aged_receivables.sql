-- Open receivables per company and customer on 31 August 2025, by days overdue.
WITH item AS (
    SELECT m.company_id, l.partner_id, l.amount_residual AS r,
        date_diff('day', coalesce(l.date_maturity, m.date), DATE '2025-08-31') AS overdue
    FROM (SELECT DISTINCT * FROM account_move_line) l
    JOIN account_move m ON m.id = l.move_id JOIN account_account a ON a.id = l.account_id
    WHERE a.account_type = 'asset_receivable' AND m.state = 'posted' AND m.date <= DATE '2025-08-31'
      AND l.amount_residual <> 0
)
SELECT company_id, partner_id,
    coalesce(sum(r) FILTER (overdue <= 0), 0) AS not_due,
    coalesce(sum(r) FILTER (overdue BETWEEN 1 AND 30), 0) AS days_1_30,
    coalesce(sum(r) FILTER (overdue BETWEEN 31 AND 60), 0) AS days_31_60,
    coalesce(sum(r) FILTER (overdue BETWEEN 61 AND 90), 0) AS days_61_90,
    coalesce(sum(r) FILTER (overdue BETWEEN 91 AND 120), 0) AS days_91_120,
    coalesce(sum(r) FILTER (overdue > 120), 0) AS older, sum(r) AS total
FROM item GROUP BY company_id, partner_id
