-- Registry rows left once every row naming a deleted template is removed.
WITH refs(module, name) AS (VALUES ('rental_legacy', 'sms_tmpl_doc_reminder'),
    ('rental_legacy', 'tmpl_issue_reminder'), ('rental_core', 'no_such_record')),
hit AS (
    SELECT DISTINCT d.model, d.res_id FROM ir_model_data d JOIN refs r USING (module, name)
    WHERE d.model = 'mail.template' AND d.res_id IS NOT NULL
)
SELECT * FROM ir_model_data d
WHERE NOT EXISTS (SELECT 1 FROM hit h WHERE h.model = d.model AND h.res_id = d.res_id)
