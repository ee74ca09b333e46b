-- Open debits settled against open credits of the same account and partner, oldest first.
WITH item AS (
    SELECT l.id, l.account_id, l.partner_id, l.amount_residual > 0 AS debit, abs(l.amount_residual) AS amount,
        sum(abs(l.amount_residual)) OVER (
            PARTITION BY l.account_id, l.partner_id, l.amount_residual > 0
            ORDER BY coalesce(l.date_maturity, m.date), l.id) AS upto
    FROM (SELECT DISTINCT * FROM account_move_line) l
    JOIN account_move m ON m.id = l.move_id JOIN account_account a ON a.id = l.account_id
    WHERE a.account_type IN ('asset_receivable', 'liability_payable') AND m.state = 'posted'
      AND l.amount_residual <> 0 AND l.partner_id IS NOT NULL
)
SELECT d.id AS debit_line_id, c.id AS credit_line_id, d.account_id, d.partner_id,
    least(d.upto, c.upto) - greatest(d.upto - d.amount, c.upto - c.amount) AS amount
FROM item d JOIN item c ON c.account_id = d.account_id AND c.partner_id = d.partner_id
WHERE d.debit AND NOT c.debit AND least(d.upto, c.upto) > greatest(d.upto - d.amount, c.upto - c.amount)
