-- One row per key of the state.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id,
    max(particulars) AS particulars, max(city_name) AS city_name,
    max(organization_email_id) AS organization_email_id, max(remarks) AS remarks,
    CAST(sum(cum_dr) AS DECIMAL(18, 4)) AS cum_dr, CAST(sum(cum_cr) AS DECIMAL(18, 4)) AS cum_cr,
    max(last_batch_id) AS last_batch_id, min(created_at) AS created_at
FROM delta_state
GROUP BY ALL
