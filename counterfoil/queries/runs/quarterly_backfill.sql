-- Each quarterly run's batch, and the state that it leaves.
WITH sent AS (
    SELECT submission_date AS run_date, row_type, dr, cr
    FROM trial_batches
    WHERE trial = 'quarterly' AND row_type <> 'RESTATEMENT'
), held AS (
    SELECT run_date, 'STATE' AS row_type, sum(dr) AS cum_dr, sum(cr) AS cum_cr
    FROM compared_runs
    WHERE trial = 'quarterly' AND is_current
        AND code_number IS NOT NULL AND city_id IS NOT NULL AND vertical IS NOT NULL
        AND cycle_type IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
        AND organization_id IS NOT NULL
    GROUP BY run_date, code_number, city_id, vertical, cycle_type, start_date, end_date,
        organization_id,
        coalesce(store_id, '')
), every_run AS (
    SELECT CAST(DATE '2025-01-01' + to_months(3 * unnest([0, 1, 2, 3, 4])) AS DATE) AS run_date
)
SELECT run_date,
    count(*) FILTER (row_type = 'ORIGINAL') AS original_rows,
    count(*) FILTER (row_type = 'REVERSAL') AS reversal_rows,
    count(*) FILTER (row_type = 'CORRECTION_DELTA') AS correction_delta_rows,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr,
    count(*) FILTER (row_type = 'STATE') AS state_rows,
    CAST(coalesce(sum(cum_dr), 0) AS DECIMAL(28, 4)) AS state_dr,
    CAST(coalesce(sum(cum_cr), 0) AS DECIMAL(28, 4)) AS state_cr
FROM (
    SELECT * FROM sent
    UNION ALL BY NAME SELECT * FROM held
    UNION ALL BY NAME SELECT * FROM every_run
)
GROUP BY run_date
