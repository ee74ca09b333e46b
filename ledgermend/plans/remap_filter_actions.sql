-- Saved filters with outdated window actions pointed at their successors (or cleared).
WITH succ(old, module, name) AS (VALUES (410, 'account', 'act_window_3'),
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
FROM ir_filters f LEFT JOIN mapping m ON m.old = f.action_id
