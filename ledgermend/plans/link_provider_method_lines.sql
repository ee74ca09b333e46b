-- Journals and the payment method lines they offer, once the provider is attached.
WITH method AS (
    SELECT id, payment_type, CASE code WHEN 'electronic' THEN 'payflux' ELSE code END AS code,
        CASE code WHEN 'electronic' THEN 'Payflux (' || payment_type || ')' ELSE name END AS name
    FROM account_payment_method
),
line AS (
    SELECT l.id, l.journal_id, m.payment_type, m.name, m.code,
        CASE WHEN m.code = 'payflux' THEN 11 ELSE l.payment_provider_id END AS provider
    FROM account_payment_method_line l LEFT JOIN method m ON m.id = l.payment_method_id
),
link AS (
    SELECT journal_id, id FROM line WHERE journal_id IS NOT NULL
    UNION
    SELECT j.id, l.id FROM account_journal j, line l
    WHERE starts_with(j.name, 'Receipts Payflux') AND l.code = 'payflux'
)
SELECT k.journal_id, l.id AS method_line_id, l.payment_type AS direction, l.name AS method_name,
    l.provider AS payment_provider_id
FROM link k JOIN line l ON l.id = k.id
