-- Totals per period and kind of row.
SELECT start_date, vertical, city_name, cycle_type,
    CAST(coalesce(COLUMNS('_[dc]r$'), 0) AS DECIMAL(28, 4))
FROM (
    SELECT start_date, vertical, city_name, cycle_type,
        sum(dr) FILTER (row_type IN ('ORIGINAL', 'RESTATEMENT')) AS gross_dr,
        sum(cr) FILTER (row_type IN ('ORIGINAL', 'RESTATEMENT')) AS gross_cr,
        sum(dr) FILTER (row_type = 'CORRECTION_DELTA') AS correction_dr,
        sum(cr) FILTER (row_type = 'CORRECTION_DELTA') AS correction_cr,
        sum(dr) FILTER (row_type = 'REVERSAL') AS reversal_dr,
        sum(cr) FILTER (row_type = 'REVERSAL') AS reversal_cr
    FROM submissions
    GROUP BY ALL
)
