-- The tables and views of a loaded installation.
SELECT 'batch_control' AS object_name, 'table' AS object_kind, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'journal_snapshot', 'table', count(*) FROM journal_snapshot
UNION ALL SELECT 'submissions', 'table', count(*) FROM submissions
UNION ALL SELECT 'delta_state', 'table', count(*) FROM delta_state
UNION ALL SELECT 'batch_audit', 'table', count(*) FROM batch_audit
UNION ALL SELECT 'batch_summary', 'view', count(*) FROM batch_summary
UNION ALL SELECT 'corrections_detail', 'view', count(*) FROM corrections_detail
UNION ALL SELECT 'reversals_history', 'view', count(*) FROM reversals_history
UNION ALL SELECT 'period_totals', 'view', count(*) FROM period_totals
UNION ALL SELECT 'pending_changes', 'view', count(*) FROM pending_changes
UNION ALL SELECT 'outbound_entries', 'view', count(*) FROM outbound_entries
