-- One batch in full.
SELECT row_type, code_number, particulars, dr, cr, city_name, cycle_type, vertical, start_date,
    reference_batch_id, correction_period
FROM submissions
WHERE batch_id = 'B_20260105_001'
