-- The same batch, with the net amounts in its deltas.
WITH header AS (
    SELECT DISTINCT row_type, start_date, end_date, batch_id, submission_date, cycle_start,
        cycle_end
    FROM batch_preview
    WHERE row_type = 'CORRECTION_DELTA'
)
SELECT * FROM batch_preview WHERE row_type <> 'CORRECTION_DELTA'
UNION ALL BY NAME
SELECT h.*, code_number, particulars, city_name, cycle_type, vertical, city_id, store_id,
    organization_id, organization_email_id, remarks,
    CAST(nullif(greatest(delta_dr - delta_cr, 0), 0) AS DECIMAL(15, 4)) AS dr,
    CAST(nullif(greatest(delta_cr - delta_dr, 0), 0) AS DECIMAL(15, 4)) AS cr,
    last_batch_id AS reference_batch_id, c.start_date AS correction_period
FROM signed_changes c
JOIN header h ON h.row_type = c.action || '_DELTA'
