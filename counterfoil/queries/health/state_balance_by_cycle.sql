-- The state per cycle type.
SELECT cycle_type, count(*) AS state_rows,
    CAST(sum(cum_dr) AS DECIMAL(28, 4)) AS total_dr,
    CAST(sum(cum_cr) AS DECIMAL(28, 4)) AS total_cr,
    CAST(abs(sum(cum_dr - cum_cr)) AS DECIMAL(28, 4)) AS imbalance
FROM delta_state
GROUP BY ALL
