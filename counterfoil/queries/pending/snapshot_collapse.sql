-- One row per sendable key of the snapshot.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id,
    coalesce(store_id, '') AS store_id,
    max(particulars) AS particulars, max(city_name) AS city_name,
    max(organization_email_id) AS organization_email_id, max(remarks) AS remarks,
    CAST(sum(dr) AS DECIMAL(18, 4)) AS dr, CAST(sum(cr) AS DECIMAL(18, 4)) AS cr,
    count(*) AS source_rows
FROM journal_snapshot
WHERE code_number IS NOT NULL AND city_id IS NOT NULL AND vertical IS NOT NULL
    AND cycle_type IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND organization_id IS NOT NULL
GROUP BY ALL
