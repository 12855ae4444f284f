-- Identities that occur more than once in a store.
SELECT table_name, code_number, city_id, vertical, cycle_type, start_date, end_date,
    organization_id,
    coalesce(store_id, '') AS store_id, batch_id, row_type, correction_period, count(*) AS row_count
FROM (
    SELECT 'journal_snapshot' AS table_name, * FROM journal_snapshot
    UNION ALL BY NAME SELECT 'delta_state' AS table_name, * FROM delta_state
    UNION ALL BY NAME SELECT 'submissions' AS table_name, * FROM submissions
)
GROUP BY ALL
HAVING row_count > 1
