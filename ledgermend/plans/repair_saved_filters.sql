-- Saved filters after deleting outdated ones, rewriting and reactivating disabled ones, and remapping actions.
WITH tokens AS (
    SELECT path, unnest(regexp_split_to_array(content, '[ \t\r\n]+')) AS tok
    FROM import_file WHERE kind = 'id_list'
),
ids AS (SELECT DISTINCT path, CAST(tok AS BIGINT) AS id FROM tokens WHERE tok <> ''),
outdated AS (SELECT DISTINCT id FROM ids WHERE suffix(path, '/outdated_filter_ids.txt')),
inactive AS (SELECT DISTINCT id FROM ids WHERE suffix(path, '/inactive_filter_ids.txt')),
kept AS (SELECT * FROM ir_filters WHERE id NOT IN (SELECT id FROM outdated)),
cand AS (
    SELECT *, (NOT active AND id NOT IN (SELECT id FROM inactive)) AS candidate FROM kept
),
rewritten AS (
    SELECT id, name, model_id,
        CASE WHEN NOT candidate THEN domain
        WHEN model_id = 'account.move' THEN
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
        ELSE domain END AS domain,
        context, sort, user_id, action_id,
        CASE WHEN candidate THEN true ELSE active END AS active, is_default
    FROM cand
),
succ(old, module, name) AS (VALUES (410, 'account', 'act_window_3'),
    (415, 'sale_extra', 'act_window_4'), (422, 'helpdesk_lite', 'act_window_5'),
    (433, 'account', 'act_window_6'), (452, 'sale_extra', 'act_window_10'),
    (469, 'account', 'act_window_9'), (431, NULL, NULL), (447, NULL, NULL)),
mapping AS (
    SELECT s.old, d.res_id AS new FROM succ s
    LEFT JOIN ir_model_data d ON d.module = s.module AND d.name = s.name
)
SELECT f.id, f.name, f.model_id, f.domain, f.context, f.sort, f.user_id,
    CASE WHEN m.old IS NOT NULL THEN m.new ELSE f.action_id END AS action_id,
    f.active, f.is_default
FROM rewritten f LEFT JOIN mapping m ON m.old = f.action_id
