-- The negative rows of the snapshot, of the next batch and of what was sent.
SELECT found_in, batch_id, row_type,
    code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id,
    CAST(dr AS DECIMAL(15, 4)) AS dr, CAST(cr AS DECIMAL(15, 4)) AS cr
FROM (
    SELECT 'snapshot' AS found_in, * FROM journal_snapshot
    UNION ALL BY NAME SELECT 'next_batch' AS found_in, * FROM batch_preview
    UNION ALL BY NAME SELECT 'sent' AS found_in, * FROM submissions
)
WHERE least(dr, cr) < 0
    AND (found_in = 'snapshot' OR row_type IN ('ORIGINAL', 'REVERSAL', 'CORRECTION_DELTA'))
