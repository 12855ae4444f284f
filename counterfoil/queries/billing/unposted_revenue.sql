-- Every recognition under the first reason that keeps it out of the ledger.
SELECT CAST(date_trunc('month', r.start_date) AS DATE) AS month,
    CASE
        WHEN coalesce(r.state, 'CANCELLED') IN ('CANCELLED', 'INVALIDATED') THEN 'not_live'
        WHEN NOT coalesce(r.start_date >= DATE '2024-04-01', false) THEN 'before_cutoff'
        WHEN e.entity_id IS NULL THEN 'no_entity'
        WHEN e.vertical IS NULL THEN 'no_vertical'
        WHEN e.organizations = 0 THEN 'no_organization'
        WHEN r.city_id IS NULL THEN 'no_city'
        ELSE 'posted'
    END AS outcome,
    count(*) AS recognition_count,
    CAST(sum(coalesce(m.taxable_amount, 0)) AS DECIMAL(28, 2)) AS taxable_total
FROM revenue_recognitions r
LEFT JOIN money_documents m ON m.document = r.monetary_components
LEFT JOIN (
    SELECT entity_id, entity_type, vertical, count(organization_id) AS organizations
    FROM billable_entities GROUP BY ALL
) e ON e.entity_id = r.accountable_entity_id AND e.entity_type = r.accountable_entity_type
GROUP BY ALL
