-- Counts and totals per batch.
SELECT batch_id, submission_date, cycle_start, cycle_end,
    count(*) FILTER (row_type = 'ORIGINAL') AS original_count,
    count(*) FILTER (row_type = 'REVERSAL') AS reversal_count,
    count(*) FILTER (row_type = 'RESTATEMENT') AS restatement_count,
    count(*) FILTER (row_type = 'CORRECTION_DELTA') AS correction_delta_count,
    count(*) AS total_rows,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr,
    CAST(coalesce(sum(dr), 0) - coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS imbalance
FROM submissions
GROUP BY ALL
