-- The totals of snapshot and state, and their difference.
WITH sides AS (
    SELECT 'Staging total' AS source, 1 AS factor,
        coalesce(sum(dr), 0) AS dr, coalesce(sum(cr), 0) AS cr
    FROM journal_snapshot
    UNION ALL
    SELECT 'State total (last committed)', -1, coalesce(sum(cum_dr), 0), coalesce(sum(cum_cr), 0)
    FROM delta_state
)
SELECT source, CAST(round(dr, 2) AS DECIMAL(28, 2)) AS total_dr,
    CAST(round(cr, 2) AS DECIMAL(28, 2)) AS total_cr
FROM (
    SELECT source, dr, cr FROM sides
    UNION ALL SELECT 'Difference (pending next batch)', sum(factor * dr), sum(factor * cr)
    FROM sides
)
