-- Attempts that failed or never finished.
SELECT audit_id, batch_id, status, started_at, committed_at, error_message
FROM batch_audit
WHERE status IN ('FAILED', 'IN_PROGRESS')
