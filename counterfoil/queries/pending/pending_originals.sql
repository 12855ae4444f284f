-- Snapshot rows without a state row.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id,
    spelt AS store_id, particulars, city_name, dr, cr,
    code_number IS NOT NULL AND city_id IS NOT NULL AND vertical IS NOT NULL
    AND cycle_type IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND organization_id IS NOT NULL AS is_sendable
FROM (SELECT s.* REPLACE (coalesce(s.store_id, '') AS store_id), s.store_id AS spelt
      FROM journal_snapshot s)
ANTI JOIN delta_state
    USING (
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id
    )
