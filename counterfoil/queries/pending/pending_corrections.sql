-- Corrected keys, with the snapshot's own texts.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id,
    s.particulars, s.city_name, state_dr, state_cr, staging_dr, staging_cr, delta_dr, delta_cr
FROM pending_changes
JOIN snapshot_collapse s
    USING (
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id
    )
WHERE expected_action = 'CORRECTION'
