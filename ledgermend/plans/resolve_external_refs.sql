-- Dotted window-action references resolved to their model and record id.
WITH refs(ref) AS (VALUES ('account.act_window_3'), ('sale_extra.act_window_4'),
    ('helpdesk_lite.act_window_5'), ('account.act_window_6'), ('sale_extra.act_window_10'),
    ('account.act_window_9'), (NULL))
SELECT r.ref, d.model, d.res_id
FROM refs r LEFT JOIN ir_model_data d
  ON d.module = split_part(r.ref, '.', 1) AND d.name = substr(r.ref, strpos(r.ref, '.') + 1)
