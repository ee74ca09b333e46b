-- External ids whose record still exists once outdated filters and templates are gone.
WITH outdated AS (
    SELECT unnest(regexp_split_to_array(content, '[ \t\r\n]+')) AS id FROM import_file
    WHERE kind = 'id_list' AND path LIKE '%/outdated_filter_ids.txt'
),
record AS (
    SELECT 'account.account' AS model, id FROM account_account
    UNION ALL SELECT 'account.asset', id FROM account_asset
    UNION ALL SELECT 'account.journal', id FROM account_journal
    UNION ALL SELECT 'account.move', id FROM account_move
    UNION ALL SELECT 'account.payment', id FROM account_payment
    UNION ALL SELECT 'res.company', id FROM res_company
    UNION ALL SELECT 'res.currency', id FROM res_currency
    UNION ALL SELECT 'ir.filters', id FROM ir_filters
        WHERE id NOT IN (SELECT CAST(id AS BIGINT) FROM outdated WHERE id <> '')
    UNION ALL SELECT 'mail.template', id FROM mail_template
        WHERE coalesce(CAST(name AS JSON) ->> '$.en_US', '') <> 'Payment issue warning'
)
SELECT * FROM ir_model_data d
WHERE d.res_id IS NULL OR d.model NOT IN (SELECT model FROM record)
    OR EXISTS (SELECT 1 FROM record r WHERE r.model = d.model AND r.id = d.res_id)
