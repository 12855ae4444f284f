-- Totals per batch, row type, cycle type and vertical.
SELECT batch_id, row_type, cycle_type, vertical, count(*) AS row_count,
    CAST(round(coalesce(sum(dr), 0), 2) AS DECIMAL(28, 2)) AS total_dr,
    CAST(round(coalesce(sum(cr), 0), 2) AS DECIMAL(28, 2)) AS total_cr
FROM submissions
GROUP BY ALL
