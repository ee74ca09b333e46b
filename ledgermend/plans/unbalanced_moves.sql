-- Migrated moves (a line has old_invoice_line_id) whose summed balance, rounded
-- half away from zero to the company currency's decimal places, is not zero.
WITH line AS (
    SELECT DISTINCT id, move_id, balance, debit, credit, old_invoice_line_id
    FROM account_move_line
),
per_move AS (
    SELECT move_id, SUM(balance) AS balance, SUM(debit) AS debit, SUM(credit) AS credit
    FROM line
    GROUP BY move_id
    HAVING bool_or(old_invoice_line_id IS NOT NULL)
),
placed AS (
    SELECT p.*, cur.decimal_places AS places
    FROM per_move p
    JOIN account_move m ON m.id = p.move_id
    JOIN res_company co ON co.id = m.company_id
    JOIN res_currency cur ON cur.id = co.currency_id
),
rounded AS (
    SELECT move_id,
        CASE places WHEN 0 THEN CAST(ROUND(balance, 0) AS DECIMAL(18,4))
                    WHEN 1 THEN CAST(ROUND(balance, 1) AS DECIMAL(18,4))
                    WHEN 2 THEN CAST(ROUND(balance, 2) AS DECIMAL(18,4))
                    WHEN 3 THEN CAST(ROUND(balance, 3) AS DECIMAL(18,4))
                    ELSE CAST(balance AS DECIMAL(18,4)) END AS balance,
        CASE places WHEN 0 THEN CAST(ROUND(debit, 0) AS DECIMAL(18,4))
                    WHEN 1 THEN CAST(ROUND(debit, 1) AS DECIMAL(18,4))
                    WHEN 2 THEN CAST(ROUND(debit, 2) AS DECIMAL(18,4))
                    WHEN 3 THEN CAST(ROUND(debit, 3) AS DECIMAL(18,4))
                    ELSE CAST(debit AS DECIMAL(18,4)) END AS debit,
        CASE places WHEN 0 THEN CAST(ROUND(credit, 0) AS DECIMAL(18,4))
                    WHEN 1 THEN CAST(ROUND(credit, 1) AS DECIMAL(18,4))
                    WHEN 2 THEN CAST(ROUND(credit, 2) AS DECIMAL(18,4))
                    WHEN 3 THEN CAST(ROUND(credit, 3) AS DECIMAL(18,4))
                    ELSE CAST(credit AS DECIMAL(18,4)) END AS credit
    FROM placed
)
SELECT move_id, debit, credit FROM rounded WHERE balance <> 0
