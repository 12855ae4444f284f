-- Each billable entity once, with the accounts of its vertical.
SELECT DISTINCT e.entity_id, e.entity_type, a.*
FROM billable_entities e
JOIN vertical_accounts a ON a.vertical IS NOT DISTINCT FROM e.vertical
