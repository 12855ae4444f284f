-- The events of recognitions in any state, with their arrival and withdrawal.
SELECT 'RECOGNITION' AS source_kind, r.id AS source_id, r.city_id, e.vertical, e.is_b2b,
    CASE
        WHEN r.external_reference_type = 'SWAP' THEN 'Swap'
        WHEN e.entity_type = 'VALUE_ADDED_SERVICE' AND r.external_reference_type IS NOT NULL
            THEN 'VAS'
        WHEN s.settlement_id IS NOT NULL THEN 'MTP'
        WHEN r.external_reference_type IN ('RETURN', 'PLAN_CANCELLATION') THEN 'MTP'
        WHEN e.entity_type = 'PENALTY' THEN 'Penalty'
        WHEN e.entity_type = 'VALUE_ADDED_SERVICE' THEN e.entity_type
        ELSE 'Normal_billing_cycle'
    END AS cycle_type,
    CASE
        WHEN coalesce(e.vertical, 'RENTAL') IN ('RENTAL', 'SUBSCRIPTION')
            THEN least(r.start_date, CAST(r.recognised_at + INTERVAL 330 MINUTE AS DATE))
        ELSE r.start_date
    END AS recognised_date,
    r.start_date AS billing_start_date, r.end_date AS billing_end_date,
    m.* EXCLUDE (document),
    e.dispatch_fc_id, e.organization_id, e.store_id, e.organization_email_id,
    m.document, r.created_at, r.updated_at, r.state IN ('CANCELLED', 'INVALIDATED') AS is_withdrawn
FROM revenue_recognitions r
JOIN billable_entities e
    ON e.entity_id = r.accountable_entity_id AND e.entity_type = r.accountable_entity_type
LEFT JOIN money_documents m ON m.document = r.monetary_components
LEFT JOIN settlement_products s
    ON s.settlement_id = if(r.external_reference_type = 'SETTLEMENT', r.external_reference_id, NULL)
    AND s.product_entity_id = e.entity_id AND s.product_entity_type = e.entity_type
    AND s.settlement_category = 'MIN_TENURE_PENALTY'
WHERE r.start_date >= DATE '2024-04-01'
