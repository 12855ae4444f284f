-- Net amounts sent against net amounts held.
SELECT code_number, city_id, vertical, cycle_type, organization_id,
    coalesce(store_id, '') AS store_id,
    if(row_type = 'CORRECTION_DELTA' AND correction_period IS NOT NULL, correction_period,
        start_date)
        AS period_start,
    CAST(coalesce(sum(dr), 0) - coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS sent_net,
    CAST(coalesce(sum(cum_dr - cum_cr), 0) AS DECIMAL(28, 4)) AS state_net,
    CAST(sent_net - state_net AS DECIMAL(28, 4)) AS difference
FROM (
    SELECT * FROM submissions WHERE row_type IN ('ORIGINAL', 'REVERSAL', 'CORRECTION_DELTA')
    UNION ALL BY NAME SELECT * FROM delta_state
)
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING abs(difference) > 0.01
