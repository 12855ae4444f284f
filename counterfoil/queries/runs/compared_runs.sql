-- For each trial run, the snapshot rows (is_current) and the state rows that it compares.
-- 'stored' takes both as given, 'refreshed' takes today's journal as its snapshot, and the runs of
-- 'late' and 'quarterly' take the journal of their date against that of the run before.
WITH series AS (
    SELECT trial, run_date, lag(run_date) OVER (PARTITION BY trial ORDER BY run_date) AS previous
    FROM (
        SELECT 'late' AS trial, unnest([DATE '2025-10-06', DATE '2026-01-12']) AS run_date
        UNION ALL
        SELECT 'quarterly', CAST(DATE '2025-01-01' + to_months(3 * unnest([0, 1, 2, 3, 4])) AS DATE)
    )
), today AS (
    SELECT 'stored' AS trial, true AS is_current, * FROM journal_snapshot
    UNION ALL BY NAME
    SELECT 'refreshed' AS trial, true AS is_current, * FROM snapshot_refresh
    UNION ALL BY NAME
    SELECT unnest(['stored', 'refreshed']) AS trial, false AS is_current, cum_dr AS dr,
        cum_cr AS cr, *
    FROM delta_state
)
SELECT DATE '2026-01-12' AS run_date, (SELECT batch_id FROM next_batch_id) AS batch_id, * FROM today
UNION ALL BY NAME
SELECT s.trial, s.run_date, strftime(s.run_date, 'B_%Y%m%d_001') AS batch_id,
    j.run_date = s.run_date AS is_current,
    if(j.run_date = s.previous, strftime(s.previous, 'B_%Y%m%d_001'), NULL) AS last_batch_id,
    j.* EXCLUDE (run_date)
FROM series s
JOIN journals_as_of j ON j.run_date IN (s.run_date, s.previous)
