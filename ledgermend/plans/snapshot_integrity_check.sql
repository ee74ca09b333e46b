-- Per-table key and reference checks of a restored copy, zero counts included.
SELECT 'account_move_line' AS table_name, 'duplicate_id' AS "check",
    coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM account_move_line GROUP BY id HAVING count(*) > 1)), 0) AS bad_rows
UNION ALL SELECT 'account_move_line', 'exact_repeat',
    (SELECT count(*) FROM account_move_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_move_line))
UNION ALL SELECT 'account_move_line', 'orphan_move',
    (SELECT count(*) FROM account_move_line l WHERE NOT EXISTS (SELECT 1 FROM account_move m WHERE m.id = l.move_id))
UNION ALL SELECT 'account_move_line', 'orphan_account',
    (SELECT count(*) FROM account_move_line l WHERE NOT EXISTS (SELECT 1 FROM account_account a WHERE a.id = l.account_id))
UNION ALL SELECT 'account_move', 'unknown_company',
    (SELECT count(*) FROM account_move m WHERE m.company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM res_company c WHERE c.id = m.company_id))
UNION ALL SELECT 'account_move', 'unknown_journal',
    (SELECT count(*) FROM account_move m WHERE m.journal_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account_journal j WHERE j.id = m.journal_id))
UNION ALL SELECT 'res_company', 'unknown_currency',
    (SELECT count(*) FROM res_company c WHERE c.currency_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM res_currency r WHERE r.id = c.currency_id))
UNION ALL SELECT 'account_asset_line', 'orphan_asset',
    (SELECT count(*) FROM account_asset_line l WHERE NOT EXISTS (SELECT 1 FROM account_asset a WHERE a.id = l.asset_id))
UNION ALL SELECT 'account_asset_line', 'orphan_move',
    (SELECT count(*) FROM account_asset_line l WHERE l.move_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account_move m WHERE m.id = l.move_id))
UNION ALL SELECT 'account_payment', 'orphan_move',
    (SELECT count(*) FROM account_payment p WHERE NOT EXISTS (SELECT 1 FROM account_move m WHERE m.id = p.move_id))
UNION ALL SELECT 'ir_model_data', 'duplicate_name',
    coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM ir_model_data GROUP BY module, name HAVING count(*) > 1)), 0)
UNION ALL SELECT 'import_file', 'repeated_path',
    (SELECT count(*) FROM import_file) - (SELECT count(DISTINCT path) FROM import_file)
