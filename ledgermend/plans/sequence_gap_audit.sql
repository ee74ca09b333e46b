-- Continuity of posted entry numbers per journal and prefix.
SELECT journal_id, sequence_prefix,
    min(sequence_number) AS first, max(sequence_number) AS last,
    count(DISTINCT sequence_number) AS used,
    max(sequence_number) - min(sequence_number) + 1 - count(DISTINCT sequence_number) AS missing,
    count(*) - count(DISTINCT sequence_number) AS repeated
FROM account_move
WHERE state = 'posted' AND sequence_number IS NOT NULL
GROUP BY journal_id, sequence_prefix
