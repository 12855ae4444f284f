-- The weekly journal of each run, and today's journal for every other period too.
WITH dated AS (
    SELECT *, CAST(date_trunc(period_type, recognised_date) AS DATE) AS start_date
    FROM (
        SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS period_type
        FROM postings_as_of
    )
    WHERE run_date IS NULL OR period_type = 'week'
)
SELECT run_date, row_order, sub_order, period_type, code_number, particulars,
    CAST(sum(dr) AS DECIMAL(18, 2)) AS dr, CAST(sum(cr) AS DECIMAL(18, 2)) AS cr,
    city_name, cycle_type, vertical, city_id, store_id, organization_id, organization_email_id,
    start_date, CAST(start_date + CAST('1 ' || period_type AS INTERVAL) AS DATE) - 1 AS end_date,
    lower(vertical) || strftime(start_date, ', %b-%Y') AS remarks
FROM dated
GROUP BY ALL
