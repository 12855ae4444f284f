-- The amounts of the state that the whole log implies.
SELECT * EXCLUDE (particulars, city_name, organization_email_id, remarks, created_at, updated_at)
FROM state_rebuild
