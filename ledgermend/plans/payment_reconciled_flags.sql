-- A payment is reconciled when its move has residual lines whose residuals, rounded to cents, sum to zero.
WITH line AS (SELECT DISTINCT id, move_id, amount_residual FROM account_move_line),
per_move AS (
    SELECT move_id, count(*) AS n, sum(round(amount_residual, 2)) AS residual
    FROM line WHERE amount_residual IS NOT NULL GROUP BY move_id
)
SELECT p.id, p.move_id, coalesce(m.n > 0 AND m.residual = 0, false) AS is_reconciled
FROM account_payment p LEFT JOIN per_move m ON m.move_id = p.move_id
