-- The state after the newest batch: deletes first, then updates and inserts.
WITH distinct_rows AS (
    SELECT * REPLACE (coalesce(store_id, '') AS store_id) FROM (SELECT DISTINCT * FROM newest_batch)
), kept AS (
    SELECT * FROM delta_state
    ANTI JOIN (SELECT * FROM distinct_rows WHERE row_type = 'REVERSAL')
    USING (
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id
    )
), stated AS (
    SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id,
        store_id,
        max(particulars) AS particulars, max(city_name) AS city_name,
        max(organization_email_id) AS organization_email_id, max(remarks) AS remarks,
        CAST(coalesce(sum(dr), 0) AS DECIMAL(18, 4)) AS cum_dr,
        CAST(coalesce(sum(cr), 0) AS DECIMAL(18, 4)) AS cum_cr,
        batch_id, bool_or(row_type = 'ORIGINAL') AS is_original
    FROM distinct_rows
    WHERE row_type IN ('ORIGINAL', 'RESTATEMENT')
    GROUP BY ALL
), earlier AS (
    SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id,
        store_id,
        min(created_at) AS created_at, true AS is_stored
    FROM kept
    GROUP BY ALL
)
SELECT * FROM kept
ANTI JOIN stated
    USING (
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id
    )
UNION ALL
SELECT s.* EXCLUDE (is_original),
    if(is_stored, e.created_at, TIMESTAMP '2026-01-12 06:00:00'), TIMESTAMP '2026-01-12 06:00:00'
FROM stated s
LEFT JOIN earlier e
    USING (
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id
    )
WHERE is_original OR is_stored
