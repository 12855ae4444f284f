-- Committed attempts that were flagged as unbalanced.
SELECT audit_id, batch_id, submission_date, total_dr, total_cr,
    CAST(abs(total_dr - total_cr) AS DECIMAL(18, 4)) AS imbalance
FROM batch_audit
WHERE status = 'COMMITTED' AND NOT is_balanced
