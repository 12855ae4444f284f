-- Count and totals of the next batch per kind of sent row.
SELECT row_type, count(*) AS row_count,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr
FROM batch_preview
WHERE row_type <> 'RESTATEMENT'
GROUP BY ALL
