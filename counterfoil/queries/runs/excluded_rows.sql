-- Snapshot rows with a null in a required key column.
SELECT * EXCLUDE (refreshed_at), concat_ws(',',
    if(code_number IS NULL, 'code_number', NULL), if(city_id IS NULL, 'city_id', NULL),
    if(vertical IS NULL, 'vertical', NULL), if(cycle_type IS NULL, 'cycle_type', NULL),
    if(start_date IS NULL, 'start_date', NULL), if(end_date IS NULL, 'end_date', NULL),
    if(organization_id IS NULL, 'organization_id', NULL)
) AS missing_columns
FROM journal_snapshot
WHERE missing_columns <> ''
