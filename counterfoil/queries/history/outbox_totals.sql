-- Control totals of the newest upload.
SELECT row_type, count(*) AS row_count,
    CAST(round(coalesce(sum(dr), 0), 2) AS DECIMAL(28, 2)) AS total_dr,
    CAST(round(coalesce(sum(cr), 0), 2) AS DECIMAL(28, 2)) AS total_cr
FROM batch_outbox
GROUP BY ALL
