-- The least-squares line through each city's and vertical's revenue, from whole-number sums.
-- They pass through text, by which DuckDB rounds a large integer to the nearest double.
WITH points AS (
    SELECT city_id, vertical, CAST(start_date - DATE '2024-04-01' AS HUGEINT) AS x,
        CAST((coalesce(sum(cr), 0) - coalesce(sum(dr), 0)) * 10000 AS HUGEINT) AS y
    FROM journal_snapshot
    WHERE code_number LIKE '1001%'
        AND city_id IS NOT NULL AND vertical IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT city_id, vertical, count(*) AS point_count,
        count(*) * sum(x * y) - sum(x) * sum(y) AS rise,
        sum(y) * sum(x * x) - sum(x) * sum(x * y) AS level,
        (10000 * (count(*) * sum(x * x) - sum(x) * sum(x)))::VARCHAR::DOUBLE AS spread
    FROM points
    GROUP BY city_id, vertical
)
SELECT city_id, vertical, point_count,
    (7 * rise)::VARCHAR::DOUBLE / spread AS slope,
    level::VARCHAR::DOUBLE / spread AS intercept,
    (level + 93 * 7 * rise)::VARCHAR::DOUBLE / spread AS forecast
FROM fitted
WHERE point_count >= 3
