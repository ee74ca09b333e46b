-- Runs of missing numbers and numbers held twice, in every series with a payment's entry.
WITH entry AS (
    SELECT journal_id, sequence_prefix, sequence_number AS n,
        id IN (SELECT move_id FROM account_payment WHERE move_id IS NOT NULL) AS paid
    FROM account_move WHERE sequence_number IS NOT NULL
),
held AS (
    SELECT journal_id, sequence_prefix, n, count(*) AS entries, bool_or(paid) AS paid,
        bool_or(bool_or(paid)) OVER (PARTITION BY journal_id, sequence_prefix) AS checked,
        lead(n) OVER (PARTITION BY journal_id, sequence_prefix ORDER BY n) AS following
    FROM entry GROUP BY journal_id, sequence_prefix, n
)
SELECT journal_id, sequence_prefix, 'missing' AS issue, n + 1 AS first_number,
    following - 1 AS last_number, 0 AS entries
FROM held WHERE checked AND following > n + 1
UNION ALL
SELECT journal_id, sequence_prefix, 'repeated', n, n, entries FROM held WHERE entries > 1 AND paid
