-- The batch of each trial run.
WITH keyed AS (
    SELECT trial, run_date, batch_id,
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id,
        coalesce(store_id, '') AS store_id,
        coalesce(max(particulars) FILTER (is_current), max(particulars)) AS particulars,
        coalesce(max(city_name) FILTER (is_current), max(city_name)) AS city_name,
        coalesce(max(organization_email_id) FILTER (is_current), max(organization_email_id))
            AS organization_email_id,
        coalesce(max(remarks) FILTER (is_current), max(remarks)) AS remarks,
        sum(dr) FILTER (is_current) AS new_dr, sum(cr) FILTER (is_current) AS new_cr,
        coalesce(sum(if(is_current, dr, -dr)), 0) AS dr_rise,
        coalesce(sum(if(is_current, cr, -cr)), 0) AS cr_rise,
        max(last_batch_id) AS last_batch_id, bool_or(is_current) AS is_present
    FROM compared_runs
    WHERE code_number IS NOT NULL AND city_id IS NOT NULL AND vertical IS NOT NULL
        AND cycle_type IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
        AND organization_id IS NOT NULL
    GROUP BY ALL
), typed AS (
    SELECT *, unnest(CASE
        WHEN last_batch_id IS NULL THEN ['ORIGINAL']
        WHEN NOT is_present THEN ['REVERSAL']
        WHEN dr_rise <> 0 OR cr_rise <> 0 THEN ['RESTATEMENT', 'CORRECTION_DELTA']
    END) AS row_type
    FROM keyed
), dated AS (
    SELECT *, row_type = 'CORRECTION_DELTA' AS is_delta,
        coalesce(max(start_date) FILTER (row_type = 'ORIGINAL') OVER run, run_date) AS open_start,
        coalesce(max(end_date) FILTER (row_type = 'ORIGINAL') OVER run, run_date) AS open_end,
        min(start_date) OVER run AS cycle_start, max(start_date) OVER run AS cycle_end
    FROM typed
    WINDOW run AS (PARTITION BY trial, run_date)
)
SELECT trial, code_number, particulars,
    CAST(CASE
        WHEN row_type = 'REVERSAL' THEN -cr_rise
        WHEN NOT is_delta THEN new_dr
        WHEN dr_rise > 0 THEN dr_rise
        WHEN cr_rise < 0 THEN -cr_rise
    END AS DECIMAL(15, 4)) AS dr,
    CAST(CASE
        WHEN row_type = 'REVERSAL' THEN -dr_rise
        WHEN NOT is_delta THEN new_cr
        WHEN cr_rise > 0 THEN cr_rise
        WHEN dr_rise < 0 THEN -dr_rise
    END AS DECIMAL(15, 4)) AS cr,
    city_name, cycle_type, vertical, city_id, store_id, organization_id, organization_email_id,
    if(is_delta, open_start, d.start_date) AS start_date,
    if(is_delta, open_end, d.end_date) AS end_date,
    remarks, batch_id, run_date AS submission_date, cycle_start, cycle_end, row_type,
    last_batch_id AS reference_batch_id, if(is_delta, d.start_date, NULL) AS correction_period
FROM dated d
