-- The events of live recognitions.
SELECT * EXCLUDE (document, created_at, updated_at, is_withdrawn)
FROM recognition_history
WHERE NOT is_withdrawn
