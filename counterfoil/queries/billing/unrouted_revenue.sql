-- Live revenue of entities without an organization, by where they were delivered.
WITH stranded AS (
    SELECT entity_id, entity_type FROM billable_entities
    GROUP BY ALL HAVING count(organization_id) = 0
), located AS (
    SELECT s.*, o.pincode, if(h.entity_type = 'PLAN', 'SUBSCRIPTION', h.vertical) AS route_vertical
    FROM stranded s
    JOIN order_entities e ON e.id = s.entity_id AND e.entity_type = s.entity_type
    LEFT JOIN order_entities h
        ON h.id = if(e.entity_type IN ('ITEM', 'ATTACHMENT', 'PLAN'), e.id, e.parent_id)
        AND h.entity_type = CASE
            WHEN e.entity_type IN ('ITEM', 'ATTACHMENT', 'PLAN') THEN e.entity_type
            WHEN e.entity_type = 'VALUE_ADDED_SERVICE' THEN e.parent_type
            WHEN e.vertical = 'RENTAL' AND e.parent_type IN ('ITEM', 'ATTACHMENT')
                THEN e.parent_type
            WHEN e.vertical = 'SUBSCRIPTION' AND e.parent_type = 'PLAN' THEN e.parent_type
        END
    LEFT JOIN customer_orders o ON o.id = h.order_id
)
SELECT l.pincode, l.route_vertical,
    CASE
        WHEN l.pincode IS NULL THEN 'no_pincode'
        WHEN p.pincode IS NULL THEN 'no_route'
        ELSE 'no_organization'
    END AS reason,
    count(*) AS recognition_count,
    CAST(coalesce(sum(taxable_amount + coalesce(ncemi_amount, 0)), 0) AS DECIMAL(28, 2))
        AS revenue_total,
    min(r.start_date) AS first_billed, max(r.start_date) AS last_billed
FROM revenue_recognitions r
JOIN located l
    ON l.entity_id = r.accountable_entity_id AND l.entity_type = r.accountable_entity_type
LEFT JOIN money_documents m ON m.document = r.monetary_components
LEFT JOIN (SELECT DISTINCT pincode, vertical FROM pincode_routes) p
    ON p.pincode = l.pincode AND p.vertical = l.route_vertical
WHERE r.state NOT IN ('CANCELLED', 'INVALIDATED') AND r.start_date >= DATE '2024-04-01'
GROUP BY ALL
