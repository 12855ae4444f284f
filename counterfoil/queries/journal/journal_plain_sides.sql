-- Today's weekly journal without mirror rows, and with credit notes turned back.
SELECT j.* EXCLUDE (run_date, row_order, sub_order, period_type) REPLACE (
    if(cycle_type = 'Credit_Note', j.cr, j.dr) AS dr,
    if(cycle_type = 'Credit_Note', j.dr, j.cr) AS cr
)
FROM journals_as_of j
WHERE run_date IS NULL AND period_type = 'week' AND sub_order < 5
