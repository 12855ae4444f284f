-- Live services, once per row of their billable parent.
SELECT s.id AS entity_id, s.entity_type, u.* EXCLUDE (entity_id, entity_type)
FROM order_entities s
JOIN billable_units u ON u.entity_id = s.parent_id AND u.entity_type = s.parent_type
WHERE s.entity_type = 'VALUE_ADDED_SERVICE' AND s.state <> 'CANCELLED'
