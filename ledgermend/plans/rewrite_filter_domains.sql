-- Stored filter domains with the ordered literal rules for renamed fields applied per model.
WITH r1 AS (
    SELECT id, model_id,
        CASE WHEN model_id = 'account.move' THEN
            replace(replace(replace(replace(replace(replace(domain,
                'dummy_account_id', 'line_ids.account_id'),
                'reference', 'payment_reference'),
                'tax_line_ids', 'invoice_line_ids.tax_ids'),
                '("state", "=", "paid")', '("payment_state", "=", "paid")'),
                '''open''', '"posted"'),
                '"open"', '"posted"')
        WHEN model_id = 'contract.contract' THEN
            replace(replace(domain, '"TODAY"', 'context_today().strftime("%Y-%m-%d")'),
                '''TODAY''', 'context_today().strftime("%Y-%m-%d")')
        WHEN model_id = 'crm.lead' THEN
            replace(domain, '"TODAY"', 'context_today().strftime("%Y-%m-%d")')
        WHEN model_id = 'project.task' THEN replace(domain, 'user_id', 'user_ids')
        WHEN model_id IN ('res.partner', 'res.users') THEN replace(domain, 'customer', 'customer_rank')
        ELSE domain END AS domain
    FROM ir_filters
)
SELECT id, model_id, domain FROM r1
