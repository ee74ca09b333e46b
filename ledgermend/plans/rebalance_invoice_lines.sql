-- Product lines of customer invoices and refunds with a grouped line, reset to their signed subtotal.
WITH line AS (SELECT DISTINCT * FROM account_move_line),
scope AS (
    SELECT id AS move_id, move_type FROM account_move
    WHERE move_type IN ('out_invoice', 'out_refund')
      AND id IN (SELECT move_id FROM account_move_line WHERE strpos(name, '(OLD GROUPED ITEM)') > 0)
),
calc AS (
    SELECT l.*,
        s.move_id IS NOT NULL AND l.display_type = 'product'
            AND coalesce(l.amount_currency, 0) <> CAST(coalesce(l.price_subtotal, 0)
                * CASE WHEN s.move_type = 'out_refund' THEN 1 ELSE -1 END AS DECIMAL(18,4)) AS hit,
        CAST(coalesce(l.price_subtotal, 0)
            * CASE WHEN s.move_type = 'out_refund' THEN 1 ELSE -1 END AS DECIMAL(18,4)) AS computed
    FROM line l LEFT JOIN scope s ON s.move_id = l.move_id
)
SELECT id, move_id, journal_id, account_id, account_root_id, partner_id, product_id, name,
    display_type, price_subtotal,
    CASE WHEN hit THEN computed ELSE amount_currency END AS amount_currency,
    CASE WHEN hit THEN computed ELSE balance END AS balance,
    CASE WHEN hit THEN CAST(greatest(computed, 0) AS DECIMAL(18,4)) ELSE debit END AS debit,
    CASE WHEN hit THEN CAST(greatest(-computed, 0) AS DECIMAL(18,4)) ELSE credit END AS credit,
    amount_residual, date_maturity, old_invoice_line_id
FROM calc
