-- The periods, counts and totals of the next batch.
SELECT min(cycle_start) AS cycle_start, max(cycle_end) AS cycle_end,
    coalesce(max(start_date) FILTER (row_type = 'ORIGINAL'), DATE '2026-01-12') AS delta_start,
    coalesce(max(end_date) FILTER (row_type = 'ORIGINAL'), DATE '2026-01-12') AS delta_end,
    count(*) AS preview_rows,
    count(*) FILTER (row_type = 'ORIGINAL') AS original_rows,
    count(*) FILTER (row_type = 'REVERSAL') AS reversal_rows,
    count(*) FILTER (row_type = 'CORRECTION_DELTA') AS restatement_rows,
    count(*) FILTER (row_type = 'CORRECTION_DELTA') AS correction_delta_rows,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr,
    abs(total_dr - total_cr) < 0.01 AS is_balanced
FROM batch_preview
WHERE row_type <> 'RESTATEMENT'
