-- Daily totals per run.
SELECT e.run_date, e.city_id, dispatch_fc_id, organization_id, store_id, organization_email_id,
    vertical, recognised_date, cycle_type, cgst_code, sgst_code, igst_code, is_b2b,
    c.name AS city_name,
    CAST(sum(taxable_amount + coalesce(ncemi_amount, 0)) AS DECIMAL(18, 2)) AS taxable_total,
    CAST(coalesce(sum(cgst_amount), 0) AS DECIMAL(18, 2)) AS cgst_total,
    CAST(coalesce(sum(sgst_amount), 0) AS DECIMAL(18, 2)) AS sgst_total,
    CAST(coalesce(sum(igst_amount), 0) AS DECIMAL(18, 2)) AS igst_total,
    CAST(coalesce(sum(post_tax_amount), 0) + coalesce(sum(ncemi_amount), 0) AS DECIMAL(18, 2))
        AS gross_total,
    cgst_name, sgst_name, igst_name
FROM events_as_of e
LEFT JOIN cities c ON c.id = e.city_id
GROUP BY ALL
