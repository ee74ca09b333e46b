-- Journal items whose name contains 'old grouped item' in any case.
SELECT DISTINCT id, move_id, name FROM account_move_line
WHERE lower(name) LIKE '%old grouped item%'
