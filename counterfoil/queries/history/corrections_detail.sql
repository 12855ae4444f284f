-- Each delta with its earlier and its later partners.
WITH entries AS (
    SELECT *,
        (code_number, city_id, vertical, cycle_type, organization_id, coalesce(store_id, ''))
            AS entry
    FROM submissions
)
SELECT d.batch_id AS correction_batch_id, d.submission_date AS correction_date,
    d.code_number, d.city_name, d.vertical, d.cycle_type,
    d.correction_period AS original_period, d.start_date AS posted_to_period,
    d.dr AS delta_dr, d.cr AS delta_cr, d.reference_batch_id AS original_batch_id,
    earlier.dr AS original_dr, earlier.cr AS original_cr,
    later.dr AS restated_dr, later.cr AS restated_cr
FROM entries d
LEFT JOIN entries earlier
    ON earlier.entry = d.entry AND earlier.start_date = d.correction_period
    AND earlier.batch_id = d.reference_batch_id AND earlier.row_type IN ('ORIGINAL', 'RESTATEMENT')
LEFT JOIN entries later
    ON later.entry = d.entry AND later.start_date = d.correction_period
    AND later.batch_id = d.batch_id AND later.row_type = 'RESTATEMENT'
WHERE d.row_type = 'CORRECTION_DELTA'
