-- The number of findings of each check.
SELECT *, findings = 0 AS passed
FROM (
    SELECT 'snapshot_freshness' AS check_name, count(*) AS findings
    FROM snapshot_freshness WHERE NOT is_fresh
    UNION ALL
    SELECT 'state_balance_by_cycle', count(*) FROM state_balance_by_cycle WHERE imbalance > 0.01
    UNION ALL SELECT 'snapshot_unbalanced', count(*) FROM snapshot_unbalanced
    UNION ALL SELECT 'snapshot_null_codes', count(*) FROM snapshot_null_codes
    UNION ALL SELECT 'failed_or_stuck_batches', count(*) FROM failed_or_stuck_batches
    UNION ALL SELECT 'unbalanced_committed_batches', count(*) FROM unbalanced_committed_batches
    UNION ALL SELECT 'state_history_drift', count(*) FROM state_history_drift
)
