-- The ten newest batches.
SELECT batch_id, submission_date,
    count(nullif(row_type = 'ORIGINAL', false)) AS original_count,
    count(nullif(row_type = 'REVERSAL', false)) AS reversal_count,
    count(nullif(row_type = 'CORRECTION_DELTA', false)) AS correction_delta_count,
    count(nullif(row_type = 'RESTATEMENT', false)) AS restatement_count,
    CAST(round(sum(sent * coalesce(dr, 0)), 2) AS DECIMAL(28, 2)) AS sent_dr,
    CAST(round(sum(sent * coalesce(cr, 0)), 2) AS DECIMAL(28, 2)) AS sent_cr
FROM (SELECT *, if(row_type = 'RESTATEMENT', NULL, 1) AS sent FROM submissions)
GROUP BY batch_id, submission_date
ORDER BY (submission_date, batch_id) DESC
LIMIT 10
