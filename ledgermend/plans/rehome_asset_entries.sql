-- Every move; depreciation entries get the new journal, month numbers and asset labels.
WITH scope AS (
    SELECT * FROM account_move
    WHERE move_type = 'entry'
      AND id IN (SELECT move_id FROM account_asset_line WHERE move_id IS NOT NULL)
),
new_journal AS (SELECT max(id) + 1 AS id FROM account_journal),
locked AS (
    SELECT id, 'AMOR/' || strftime(date, '%Y/%m') || '/' AS prefix,
        row_number() OVER (PARTITION BY date_trunc('month', date)
                           ORDER BY date, coalesce(ref, ''), id) AS n
    FROM scope WHERE date <= DATE '2025-08-31'
),
used AS (
    SELECT sequence_prefix, max(sequence_number) AS used FROM account_move
    WHERE id NOT IN (SELECT id FROM scope) AND sequence_prefix IS NOT NULL
    GROUP BY sequence_prefix
),
opened AS (
    SELECT s.id, s.prefix, coalesce(u.used, 0) + s.n AS n
    FROM (SELECT id, 'AMOR/' || strftime(date, '%Y/%m') || '/' AS prefix,
              row_number() OVER (PARTITION BY 'AMOR/' || strftime(date, '%Y/%m') || '/' ORDER BY date, id) AS n
          FROM scope WHERE date > DATE '2025-08-31') s
    LEFT JOIN used u ON u.sequence_prefix = s.prefix
),
numbers AS (SELECT * FROM locked UNION ALL SELECT * FROM opened),
first_line AS (
    SELECT move_id, min(id) AS line_id FROM account_asset_line
    WHERE move_id IS NOT NULL GROUP BY move_id
),
labels AS (
    SELECT f.move_id, a.name || ' - ' || l.name AS ref
    FROM first_line f
    JOIN account_asset_line l ON l.id = f.line_id
    LEFT JOIN account_asset a ON a.id = l.asset_id
)
SELECT m.id, m.company_id,
    CASE WHEN s.id IS NULL THEN m.journal_id
         WHEN m.journal_id IN (2, 3) OR m.journal_id = (SELECT id FROM new_journal)
         THEN (SELECT id FROM new_journal) END AS journal_id,
    m.move_type, m.state, m.date,
    CASE WHEN s.id IS NULL THEN m.name ELSE printf('%s%04d', n.prefix, n.n) END AS name,
    CASE WHEN s.id IS NULL THEN m.ref ELSE lb.ref END AS ref,
    CASE WHEN s.id IS NULL THEN m.sequence_prefix ELSE n.prefix END AS sequence_prefix,
    CASE WHEN s.id IS NULL THEN m.sequence_number ELSE CAST(n.n AS BIGINT) END AS sequence_number,
    m.partner_id, m.write_date
FROM account_move m
LEFT JOIN scope s ON s.id = m.id
LEFT JOIN numbers n ON n.id = m.id
LEFT JOIN labels lb ON lb.move_id = m.id
