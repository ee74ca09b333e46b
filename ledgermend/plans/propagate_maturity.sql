-- Undated lines take the earliest due date of the grouped line with the same customer move and product.
WITH line AS (SELECT DISTINCT * FROM account_move_line),
src AS (
    SELECT move_id, product_id, min(date_maturity) AS due
    FROM account_move_line
    WHERE strpos(name, '(OLD GROUPED ITEM)') > 0 AND product_id IS NOT NULL
      AND date_maturity IS NOT NULL
      AND move_id IN (SELECT id FROM account_move WHERE move_type IN ('out_invoice', 'out_refund'))
    GROUP BY move_id, product_id
)
SELECT l.id, l.move_id, l.journal_id, l.account_id, l.account_root_id, l.partner_id,
    l.product_id, l.name, l.display_type, l.price_subtotal, l.amount_currency, l.balance,
    l.debit, l.credit, l.amount_residual, coalesce(l.date_maturity, s.due) AS date_maturity,
    l.old_invoice_line_id
FROM line l LEFT JOIN src s ON s.move_id = l.move_id AND s.product_id = l.product_id
