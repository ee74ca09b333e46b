-- Customers of each starting month who are invoiced again, per month since then.
WITH active AS (
    SELECT DISTINCT partner_id, date_trunc('month', date) AS month FROM account_move
    WHERE move_type = 'out_invoice' AND state = 'posted' AND partner_id IS NOT NULL
),
since AS (SELECT partner_id, month, min(month) OVER (PARTITION BY partner_id) AS cohort FROM active),
size AS (SELECT cohort, count(DISTINCT partner_id) AS cohort_size FROM since GROUP BY cohort)
SELECT CAST(s.cohort AS DATE) AS cohort, date_diff('month', s.cohort, s.month) AS month_no,
    count(*) AS customers, z.cohort_size, count(*) / z.cohort_size AS share
FROM since s JOIN size z ON z.cohort = s.cohort GROUP BY 1, 2, 4
