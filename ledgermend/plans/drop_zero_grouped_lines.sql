-- Every line except grouped lines of customer moves whose balance is exactly zero.
WITH line AS (SELECT DISTINCT * FROM account_move_line)
SELECT * FROM line l
WHERE NOT coalesce(strpos(l.name, '(OLD GROUPED ITEM)') > 0 AND l.balance = 0
    AND l.move_id IN (SELECT id FROM account_move WHERE move_type IN ('out_invoice', 'out_refund')),
    false)
