-- Destinations with more than one route.
SELECT r.*, (SELECT count(*) FROM customer_orders o WHERE o.pincode = r.pincode) AS order_count
FROM (
    SELECT pincode, vertical, count(*) AS route_rows, count(DISTINCT dispatch_fc_id) AS centre_count
    FROM pincode_routes GROUP BY ALL
) r
WHERE r.route_rows > 1 AND r.pincode IS NOT NULL AND r.vertical IS NOT NULL
