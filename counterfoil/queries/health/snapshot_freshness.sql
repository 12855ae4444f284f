-- The last refresh against the run date.
SELECT max(refreshed_at) AS last_refresh, DATE '2026-01-12' AS run_date,
    coalesce(CAST(last_refresh AS DATE) = run_date, false) AS is_fresh, count(*) AS total_rows
FROM journal_snapshot
