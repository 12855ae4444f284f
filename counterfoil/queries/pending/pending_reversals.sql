-- State rows without a snapshot row.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id,
    particulars, city_name, cum_dr, cum_cr, last_batch_id
FROM delta_state
ANTI JOIN snapshot_collapse
    USING (
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id
    )
