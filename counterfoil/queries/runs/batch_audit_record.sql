-- The audit record of the commit.
SELECT batch_id, submission_date, cycle_start, cycle_end,
    (SELECT count(*) FROM journal_snapshot) AS staging_rows,
    count(*) FILTER (is_sent) AS preview_rows,
    count(*) FILTER (row_type = 'ORIGINAL') AS original_rows,
    count(*) FILTER (row_type = 'REVERSAL') AS reversal_rows,
    count(*) FILTER (row_type = 'RESTATEMENT') AS restatement_rows,
    count(*) FILTER (row_type = 'CORRECTION_DELTA') AS correction_delta_rows,
    (SELECT count(*) FROM committed_rows) AS committed_rows,
    CAST(coalesce(sum(dr) FILTER (is_sent), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr) FILTER (is_sent), 0) AS DECIMAL(28, 4)) AS total_cr,
    abs(total_dr - total_cr) < 0.01 AS is_balanced,
    TIMESTAMP '2026-01-12 06:00:00' AS started_at, TIMESTAMP '2026-01-12 06:00:00' AS committed_at,
    'COMMITTED' AS status
FROM (SELECT *, row_type <> 'RESTATEMENT' AS is_sent FROM batch_preview)
GROUP BY batch_id, submission_date, cycle_start, cycle_end
