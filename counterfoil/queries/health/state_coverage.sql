-- The state in one row.
SELECT count(*) AS state_rows,
    count(DISTINCT cycle_type) AS distinct_cycle_types,
    count(DISTINCT city_name) AS distinct_cities,
    min(start_date) AS earliest_date, max(start_date) AS latest_date,
    max(updated_at) AS last_updated,
    CAST(sum(cum_dr) AS DECIMAL(28, 4)) AS total_dr,
    CAST(sum(cum_cr) AS DECIMAL(28, 4)) AS total_cr,
    CAST(abs(sum(cum_dr - cum_cr)) AS DECIMAL(28, 4)) AS imbalance
FROM delta_state
