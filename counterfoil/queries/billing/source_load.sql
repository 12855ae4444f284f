-- Nulls and empty strings per column of each extract.
WITH counted AS (
    SELECT 'revenue_recognitions' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) AS "filled:\0", count(nullif(COLUMNS(*)::VARCHAR, '')) AS "written:\0"
    FROM revenue_recognitions
    UNION ALL BY NAME
    SELECT 'billing_lines' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) AS "filled:\0", count(nullif(COLUMNS(*)::VARCHAR, '')) AS "written:\0"
    FROM billing_lines
    UNION ALL BY NAME
    SELECT 'credit_notes' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) AS "filled:\0", count(nullif(COLUMNS(*)::VARCHAR, '')) AS "written:\0"
    FROM credit_notes
    UNION ALL BY NAME
    SELECT 'settlement_products' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) AS "filled:\0", count(nullif(COLUMNS(*)::VARCHAR, '')) AS "written:\0"
    FROM settlement_products
    UNION ALL BY NAME
    SELECT 'order_entities' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) AS "filled:\0", count(nullif(COLUMNS(*)::VARCHAR, '')) AS "written:\0"
    FROM order_entities
    UNION ALL BY NAME
    SELECT 'customer_orders' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) AS "filled:\0", count(nullif(COLUMNS(*)::VARCHAR, '')) AS "written:\0"
    FROM customer_orders
    UNION ALL BY NAME
    SELECT 'pincode_routes' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) AS "filled:\0", count(nullif(COLUMNS(*)::VARCHAR, '')) AS "written:\0"
    FROM pincode_routes
    UNION ALL BY NAME
    SELECT 'cities' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) AS "filled:\0", count(nullif(COLUMNS(*)::VARCHAR, '')) AS "written:\0"
    FROM cities
)
SELECT table_name, split_part(measure, ':', 2) AS column_name, row_count,
    row_count - max(cells) AS null_count, max(cells) - min(cells) AS empty_count
FROM (UNPIVOT counted ON COLUMNS(':') INTO NAME measure VALUE cells)
GROUP BY 1, 2, 3
