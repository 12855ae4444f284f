-- Live penalties, routed through a parent that suits their vertical.
SELECT p.id AS entity_id, p.entity_type, p.vertical, false AS is_b2b,
    r.* EXCLUDE (pincode, vertical)
FROM order_entities p
LEFT JOIN order_entities u
    ON u.id = p.parent_id AND u.entity_type = p.parent_type
    AND p.vertical = CASE
        WHEN u.entity_type = 'PLAN' THEN 'SUBSCRIPTION'
        WHEN u.entity_type IN ('ITEM', 'ATTACHMENT') THEN 'RENTAL'
    END
LEFT JOIN customer_orders o ON o.id = u.order_id
LEFT JOIN known_routes r
    ON r.pincode = o.pincode AND r.vertical = if(p.vertical = 'RENTAL', u.vertical, 'SUBSCRIPTION')
WHERE p.entity_type = 'PENALTY' AND p.state <> 'CANCELLED'
    AND p.vertical IN ('RENTAL', 'SUBSCRIPTION')
