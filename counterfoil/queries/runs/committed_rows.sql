-- The preview rows that the given log doesn't know.
SELECT p.*
FROM batch_preview p
ANTI JOIN submissions s
    ON (s.batch_id, s.row_type, s.correction_period, s.code_number, s.city_id, s.vertical,
        s.cycle_type, s.start_date, s.end_date, s.organization_id, coalesce(s.store_id, ''))
    IS NOT DISTINCT FROM
       (p.batch_id, p.row_type, p.correction_period, p.code_number, p.city_id, p.vertical,
        p.cycle_type, p.start_date, p.end_date, p.organization_id, p.store_id)
