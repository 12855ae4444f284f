-- The control totals of everything that was sent, per batch.
SELECT batch_id, count(*) AS row_count,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr,
    abs(total_dr - total_cr) < 0.01 AS is_balanced
FROM submissions
WHERE row_type IN ('ORIGINAL', 'REVERSAL', 'CORRECTION_DELTA')
GROUP BY batch_id
