-- Monthly movements and balances of deferred revenue, with a row for every quiet month.
WITH moves AS (
    SELECT city_id, vertical, CAST(date_trunc('month', recognised_date) AS DATE) AS month,
        deferred_amount AS added, 0 AS taken
    FROM deferral_split
    UNION ALL
    SELECT city_id, vertical, release_date, 0, deferred_amount FROM deferral_split
), calendar AS (
    SELECT city_id, vertical,
        CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE), 0, 0
    FROM moves GROUP BY city_id, vertical
), monthly AS (
    SELECT city_id, vertical, month, sum(added) AS added, sum(taken) AS taken
    FROM (SELECT * FROM moves UNION ALL SELECT * FROM calendar) GROUP BY ALL
)
SELECT city_id, vertical, month,
    CAST(sum(added - taken) OVER so_far - added + taken AS DECIMAL(28, 2)) AS opening_balance,
    CAST(added AS DECIMAL(28, 2)) AS deferred,
    CAST(taken AS DECIMAL(28, 2)) AS released,
    CAST(sum(added - taken) OVER so_far AS DECIMAL(28, 2)) AS closing_balance
FROM monthly
WINDOW so_far AS (PARTITION BY city_id, vertical ORDER BY month)
