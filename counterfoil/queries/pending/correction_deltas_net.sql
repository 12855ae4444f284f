-- Corrections as net amounts, beside the standard deltas.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id,
    CAST(nullif(greatest(delta_dr - delta_cr, 0), 0) AS DECIMAL(18, 4)) AS net_dr,
    CAST(nullif(greatest(delta_cr - delta_dr, 0), 0) AS DECIMAL(18, 4)) AS net_cr,
    sent_dr, sent_cr,
    coalesce(sent_dr, 0) - coalesce(sent_cr, 0) <> delta_dr - delta_cr AS misstated
FROM signed_changes
WHERE action = 'CORRECTION'
