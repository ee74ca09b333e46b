-- Company 1 from September 2024 to August 2025: opening balances, then every posted line with an amount.
WITH booked AS (
    SELECT l.*, m.name AS number, m.date, m.ref, m.journal_id AS journal, a.code, a.account_type
    FROM (SELECT DISTINCT * FROM account_move_line) l
    JOIN account_move m ON m.id = l.move_id LEFT JOIN account_account a ON a.id = l.account_id
    WHERE m.state = 'posted' AND m.company_id = 1 AND m.date <= DATE '2025-08-31'
),
opening AS (
    SELECT CASE WHEN regexp_matches(coalesce(account_type, ''), '^(income|expense)') THEN NULL ELSE account_id END AS account_id,
        CASE WHEN regexp_matches(coalesce(account_type, ''), '^(income|expense)') THEN NULL ELSE code END AS code,
        sum(balance) AS total
    FROM booked WHERE date < DATE '2024-09-01' GROUP BY 1, 2
)
SELECT NULL AS line_id, 'OUV' AS journal_code, NULL AS entry_number, DATE '2024-09-01' AS entry_date, account_id,
    code AS account_code, NULL AS aux_account, NULL AS piece_ref, NULL AS label,
    greatest(total, 0) AS debit, greatest(-total, 0) AS credit
FROM opening WHERE total <> 0
UNION ALL
SELECT b.id, j.code, b.number, b.date, b.account_id, b.code,
    CASE WHEN b.account_type IN ('asset_receivable', 'liability_payable') THEN b.partner_id END, b.ref, b.name,
    coalesce(b.debit, 0), coalesce(b.credit, 0)
FROM booked b LEFT JOIN account_journal j ON j.id = b.journal
WHERE b.date >= DATE '2024-09-01' AND (b.debit <> 0 OR b.credit <> 0)
