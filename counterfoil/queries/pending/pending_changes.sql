-- The keys that the next batch touches.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id,
    city_name, cur_dr AS staging_dr, cur_cr AS staging_cr, old_dr AS state_dr, old_cr AS state_cr,
    delta_dr, delta_cr, replace(action, '_ONLY', '') AS expected_action
FROM signed_changes
