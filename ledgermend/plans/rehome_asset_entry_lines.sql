-- Journal items of depreciation entries move to the new journal from journals 2, 3 or the new one.
WITH scope AS (
    SELECT id FROM account_move
    WHERE move_type = 'entry'
      AND id IN (SELECT move_id FROM account_asset_line WHERE move_id IS NOT NULL)
),
new_journal AS (SELECT max(id) + 1 AS id FROM account_journal),
line AS (SELECT DISTINCT * FROM account_move_line)
SELECT l.id, l.move_id,
    CASE WHEN l.move_id IN (SELECT id FROM scope)
          AND (l.journal_id IN (2, 3) OR l.journal_id = (SELECT id FROM new_journal))
         THEN (SELECT id FROM new_journal) ELSE l.journal_id END AS journal_id,
    l.account_id, l.account_root_id, l.partner_id, l.product_id, l.name, l.display_type,
    l.price_subtotal, l.amount_currency, l.balance, l.debit, l.credit, l.amount_residual,
    l.date_maturity, l.old_invoice_line_id
FROM line l
