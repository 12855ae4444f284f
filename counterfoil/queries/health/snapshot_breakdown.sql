-- The snapshot per cycle type and vertical.
SELECT cycle_type, vertical, count(*) AS row_count,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr,
    CAST(abs(coalesce(sum(dr), 0) - coalesce(sum(cr), 0)) AS DECIMAL(28, 4)) AS imbalance
FROM journal_snapshot
GROUP BY ALL
