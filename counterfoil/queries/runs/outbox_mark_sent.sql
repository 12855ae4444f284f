-- Every queued batch, after those of past years were confirmed.
SELECT batch_id, if(max(submission_date) < DATE '2026-01-01', 'SENT', 'QUEUED') AS status,
    if(status = 'SENT', TIMESTAMP '2026-01-12 06:00:00', NULL) AS sent_at,
    count(*) AS row_count,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr,
    if(status = 'SENT', 0, row_count) AS waiting_rows
FROM submissions
WHERE row_type IN ('ORIGINAL', 'REVERSAL', 'CORRECTION_DELTA')
GROUP BY batch_id
