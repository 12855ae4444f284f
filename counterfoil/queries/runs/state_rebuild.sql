-- The latest version of each key, unless it is a reversal.
SELECT * EXCLUDE (submission_date, batch_id, is_reversed, sets_amount), batch_id AS last_batch_id,
    TIMESTAMP '2026-01-12 06:00:00' AS created_at, TIMESTAMP '2026-01-12 06:00:00' AS updated_at
FROM key_versions
QUALIFY NOT is_reversed AND 1 = row_number() OVER (
    PARTITION BY code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id,
        store_id
    ORDER BY (submission_date, batch_id) DESC
)
