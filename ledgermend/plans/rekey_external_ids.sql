-- Registry rows after the ordered renames of this upgrade.
SELECT id,
    CASE WHEN module = 'rental_legacy'
              AND name IN ('stage_waiting', 'stage_on_hold', 'tmpl_issue_reminder')
         THEN 'rental_support' ELSE module END AS module,
    CASE WHEN module = 'payflux_legacy' AND name = 'provider_payflux_old' THEN 'provider_payflux'
         WHEN module = 'rental_legacy' AND name = 'sms_tmpl_doc_reminder_alias'
              AND model = 'mail.template' THEN 'sms_tmpl_doc_reminder_old'
         WHEN module = 'account' AND name = 'journal_3' AND model = 'account.account' THEN 'journal_3_'
         ELSE name END AS name,
    model, res_id, noupdate
FROM ir_model_data
