-- The 200 newest rows. DuckDB sorts nulls last in both directions.
SELECT code_number, particulars, dr, cr, city_name, cycle_type, vertical, start_date, store_id,
    organization_id
FROM journal_snapshot
ORDER BY start_date DESC, city_name, cycle_type, code_number, vertical, organization_id, store_id,
    particulars, dr, cr
LIMIT 200
