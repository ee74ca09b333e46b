-- Customer invoices and refunds that still carry a grouped leftover line.
SELECT id, move_type, date FROM account_move
WHERE move_type IN ('out_invoice', 'out_refund')
  AND id IN (SELECT move_id FROM account_move_line WHERE strpos(name, '(OLD GROUPED ITEM)') > 0)
