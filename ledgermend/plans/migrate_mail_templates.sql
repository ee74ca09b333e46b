-- Mail templates after the upgrade, one row per template and language of its name or body.
WITH kept AS (
    SELECT id, CAST(name AS JSON) AS name, CAST(coalesce(body_html, '{}') AS JSON) AS body, partner_to, active
    FROM mail_template
    WHERE coalesce(CAST(name AS JSON) ->> '$.en_US', '') <> 'Payment issue warning'
),
original AS (SELECT body ->> '$.en_US' AS body, partner_to FROM kept WHERE id = 5),
texts AS (
    SELECT k.id, l.lang, k.name ->> ('$.' || l.lang) AS name, k.body ->> ('$.' || l.lang) AS body,
        k.body ->> '$.fr_FR' AS french, k.partner_to, k.active,
        k.id <> 5 AND contains(coalesce(k.name ->> '$.en_US', ''), '[Rentaloop] NPS')
            AND EXISTS (SELECT 1 FROM original) AS is_copy
    FROM kept k, (VALUES ('en_US'), ('fr_FR'), ('de_DE')) l(lang)
),
reset AS (
    SELECT id, lang, name, french, active,
        CASE WHEN is_copy THEN (SELECT partner_to FROM original) ELSE partner_to END AS partner_to,
        CASE WHEN is_copy AND lang = 'en_US' THEN coalesce((SELECT body FROM original), body) ELSE body END AS body
    FROM texts
),
copied AS (
    SELECT id, lang, name, partner_to, active,
        CASE WHEN id IN (7, 12) AND lang = 'en_US' THEN coalesce(french, body) ELSE body END AS body
    FROM reset
)
SELECT id, lang, name,
    CASE WHEN lang IN ('en_US', 'de_DE') THEN regexp_replace(body, 'object\.user_id([^A-Za-z0-9_]|$)',
        'object.user_ids and object.user_ids[0]\1', 'g') ELSE body END AS body,
    partner_to, active AND id NOT IN (21, 33, 48) AS active
FROM copied WHERE name IS NOT NULL OR body IS NOT NULL
