-- Every key of the snapshot or the state, with its action.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id,
    coalesce(s.particulars, t.particulars) AS particulars,
    coalesce(s.city_name, t.city_name) AS city_name,
    coalesce(s.organization_email_id, t.organization_email_id) AS organization_email_id,
    coalesce(s.remarks, t.remarks) AS remarks,
    s.dr AS cur_dr, s.cr AS cur_cr, t.cum_dr AS old_dr, t.cum_cr AS old_cr, t.last_batch_id,
    CASE
        WHEN t.last_batch_id IS NULL THEN 'ORIGINAL'
        WHEN s.source_rows IS NULL THEN 'REVERSAL_ONLY'
        WHEN coalesce(s.dr, 0) = t.cum_dr AND coalesce(s.cr, 0) = t.cum_cr THEN 'UNCHANGED'
        ELSE 'CORRECTION'
    END AS action
FROM snapshot_collapse s
FULL JOIN state_per_key t
    USING (
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id
    )
