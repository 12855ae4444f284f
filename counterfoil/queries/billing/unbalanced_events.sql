-- Events whose stated total is more than a cent from the sum of its parts.
SELECT *, CAST(stated_total - computed_total AS DECIMAL(18, 2)) AS gap
FROM (
    SELECT source_kind, source_id, city_id, vertical, cycle_type, recognised_date,
        coalesce(post_tax_amount, 0) AS stated_total,
        CAST(list_sum([0, taxable_amount, cgst_amount, sgst_amount, igst_amount]) AS DECIMAL(18, 2))
            AS computed_total
    FROM financial_events
)
WHERE abs(stated_total - computed_total) > 0.01
