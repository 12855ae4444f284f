-- Snapshot rows without an account.
SELECT cycle_type, particulars, count(*) AS null_code_rows,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr
FROM journal_snapshot
WHERE code_number IS NULL
GROUP BY ALL
