-- Account codes with every hyphen replaced by a dot.
SELECT id, replace(code, '-', '.') AS code, name, root_id, company_id, account_type
FROM account_account
