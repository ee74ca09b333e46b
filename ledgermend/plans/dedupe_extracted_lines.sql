-- One row per distinct journal item row.
SELECT DISTINCT * FROM account_move_line
