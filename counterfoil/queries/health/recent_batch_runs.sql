-- The ten attempts that started last.
SELECT audit_id, batch_id, submission_date, cycle_start, cycle_end, staging_rows, original_rows,
    reversal_rows, correction_delta_rows, restatement_rows, committed_rows,
    CAST(round(total_dr, 2) AS DECIMAL(18, 2)) AS total_dr,
    CAST(round(total_cr, 2) AS DECIMAL(18, 2)) AS total_cr,
    is_balanced, status, started_at, committed_at, error_message
FROM batch_audit
ORDER BY started_at DESC NULLS LAST, audit_id DESC
LIMIT 10
