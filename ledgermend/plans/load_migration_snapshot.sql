-- Row counts of the twelve tables of a snapshot, repeated rows included.
SELECT 'res_currency' AS table_name, count(*) AS row_count FROM res_currency
UNION ALL SELECT 'res_company', count(*) FROM res_company
UNION ALL SELECT 'account_account', count(*) FROM account_account
UNION ALL SELECT 'account_journal', count(*) FROM account_journal
UNION ALL SELECT 'account_move', count(*) FROM account_move
UNION ALL SELECT 'account_move_line', count(*) FROM account_move_line
UNION ALL SELECT 'account_payment', count(*) FROM account_payment
UNION ALL SELECT 'account_asset', count(*) FROM account_asset
UNION ALL SELECT 'account_asset_line', count(*) FROM account_asset_line
UNION ALL SELECT 'ir_model_data', count(*) FROM ir_model_data
UNION ALL SELECT 'ir_filters', count(*) FROM ir_filters
UNION ALL SELECT 'import_file', count(*) FROM import_file
