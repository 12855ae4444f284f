-- Recognitions with more than one event.
SELECT v.source_id, v.event_count, r.copies, e.routes,
    CAST((v.event_count - 1) * v.revenue AS DECIMAL(28, 2)) AS overstated_amount
FROM (
    SELECT source_id, taxable_amount + coalesce(ncemi_amount, 0) AS revenue, count(*) AS event_count
    FROM recognition_events GROUP BY ALL
) v
JOIN (
    SELECT id, accountable_entity_id, accountable_entity_type, count(*) AS copies
    FROM revenue_recognitions GROUP BY ALL
) r ON r.id = v.source_id
JOIN (SELECT entity_id, entity_type, count(*) AS routes FROM billable_entities GROUP BY ALL) e
    ON e.entity_id = r.accountable_entity_id AND e.entity_type = r.accountable_entity_type
WHERE v.event_count > 1
