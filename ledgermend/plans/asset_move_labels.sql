-- '<asset name> - <line name>' from the lowest-id asset line of each depreciation entry.
WITH scope AS (
    SELECT id FROM account_move
    WHERE move_type = 'entry'
      AND id IN (SELECT move_id FROM account_asset_line WHERE move_id IS NOT NULL)
),
first_line AS (
    SELECT move_id, min(id) AS line_id FROM account_asset_line
    WHERE move_id IS NOT NULL GROUP BY move_id
)
SELECT s.id AS move_id, a.name || ' - ' || l.name AS ref
FROM scope s
LEFT JOIN first_line f ON f.move_id = s.id
LEFT JOIN account_asset_line l ON l.id = f.line_id
LEFT JOIN account_asset a ON a.id = l.asset_id
