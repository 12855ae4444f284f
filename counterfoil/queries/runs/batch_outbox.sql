-- The sent rows of the newest batch.
SELECT batch_id, row_type, * EXCLUDE (batch_id, row_type, submission_date, cycle_start, cycle_end)
FROM newest_batch
WHERE row_type IN ('ORIGINAL', 'REVERSAL', 'CORRECTION_DELTA')
