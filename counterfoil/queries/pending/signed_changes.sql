-- The changed keys, with the change of each side and the delta that the standard rule sends.
SELECT *,
    CASE WHEN delta_dr > 0 THEN delta_dr WHEN delta_cr < 0 THEN -delta_cr END AS sent_dr,
    CASE WHEN delta_cr > 0 THEN delta_cr WHEN delta_dr < 0 THEN -delta_dr END AS sent_cr
FROM (
    SELECT *,
        CAST(coalesce(cur_dr, 0) - coalesce(old_dr, 0) AS DECIMAL(18, 4)) AS delta_dr,
        CAST(coalesce(cur_cr, 0) - coalesce(old_cr, 0) AS DECIMAL(18, 4)) AS delta_cr
    FROM snapshot_state_diff
    WHERE action <> 'UNCHANGED'
)
