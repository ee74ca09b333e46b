-- Journal items with a missing account root take their account's root.
WITH line AS (SELECT DISTINCT * FROM account_move_line)
SELECT l.id, l.move_id, l.journal_id, l.account_id,
    coalesce(l.account_root_id, a.root_id) AS account_root_id,
    l.partner_id, l.product_id, l.name, l.display_type, l.price_subtotal, l.amount_currency,
    l.balance, l.debit, l.credit, l.amount_residual, l.date_maturity, l.old_invoice_line_id
FROM line l LEFT JOIN account_account a ON a.id = l.account_id
