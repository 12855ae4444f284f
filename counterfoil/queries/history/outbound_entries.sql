-- All sent rows, without their batch columns.
SELECT * EXCLUDE (
    batch_id, submission_date, cycle_start, cycle_end, row_type, reference_batch_id,
    correction_period
)
FROM submissions
WHERE row_type IN ('ORIGINAL', 'REVERSAL', 'CORRECTION_DELTA')
