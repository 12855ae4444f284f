-- All reversals.
SELECT batch_id, submission_date, code_number, city_name, vertical, cycle_type, start_date,
    dr AS reversal_dr, cr AS reversal_cr, reference_batch_id AS original_batch_id
FROM submissions
WHERE row_type = 'REVERSAL'
