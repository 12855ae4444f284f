-- Live items, attachments and plans, once per route.
SELECT u.id AS entity_id, u.entity_type,
    CASE
        WHEN u.entity_type = 'PLAN' THEN 'SUBSCRIPTION'
        WHEN u.vertical = 'RENTAL' THEN 'RENTAL'
        WHEN o.is_business THEN 'Sale-B2B'
        ELSE if(u.line_of_product = 'BUY_NEW', 'New Sales', 'Refurb Sales') || CASE
            WHEN o.source IN ('ANDROID', 'IOS', 'MWEB', 'WEB') THEN ' - D2C'
            WHEN o.source = 'OFFLINE_STORE' THEN ' - Store'
        END
    END AS vertical,
    u.entity_type <> 'PLAN' AND u.vertical = 'SALE' AND o.is_business AS is_b2b,
    r.* EXCLUDE (pincode, vertical)
FROM order_entities u
LEFT JOIN delivered_orders o ON o.id = u.order_id
LEFT JOIN known_routes r
    ON r.pincode = o.pincode AND r.vertical = if(u.entity_type = 'PLAN', 'SUBSCRIPTION', u.vertical)
WHERE u.state <> 'CANCELLED' AND u.entity_type IN ('ITEM', 'ATTACHMENT', 'PLAN') AND (
    u.entity_type = 'PLAN'
    OR u.vertical = 'RENTAL'
    OR (u.vertical = 'SALE' AND o.id IS NOT NULL
        AND u.line_of_product IN ('BUY_NEW', 'BUY_REFURBISHED'))
)
