-- Weekly totals of all recognition events.
SELECT CAST(date_trunc('week', recognised_date) AS DATE) AS week_start_date,
    city_id, vertical, cycle_type, count(*) AS event_count,
    CAST(sum(taxable_amount + coalesce(ncemi_amount, 0)) AS DECIMAL(28, 2)) AS revenue_total,
    CAST(sum(list_sum([0, cgst_amount, sgst_amount, igst_amount])) AS DECIMAL(28, 2)) AS tax_total,
    CAST(sum(list_sum([0, post_tax_amount, ncemi_amount])) AS DECIMAL(28, 2)) AS receivable_total
FROM recognition_events
GROUP BY ALL
