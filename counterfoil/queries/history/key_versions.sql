-- What each batch says about each key, exact copies counting once.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id,
    coalesce(store_id, '') AS store_id,
    max(particulars) FILTER (is_stated) AS particulars,
    max(city_name) FILTER (is_stated) AS city_name,
    max(organization_email_id) FILTER (is_stated) AS organization_email_id,
    max(remarks) FILTER (is_stated) AS remarks,
    CAST(coalesce(sum(dr) FILTER (is_stated), 0) AS DECIMAL(18, 4)) AS cum_dr,
    CAST(coalesce(sum(cr) FILTER (is_stated), 0) AS DECIMAL(18, 4)) AS cum_cr,
    submission_date, batch_id,
    bool_or(NOT is_stated) AS is_reversed, bool_or(is_stated) AS sets_amount
FROM (SELECT DISTINCT *, row_type <> 'REVERSAL' AS is_stated FROM submissions)
WHERE row_type IN ('ORIGINAL', 'RESTATEMENT', 'REVERSAL')
GROUP BY ALL
