-- Today's weekly journal.
SELECT * EXCLUDE (run_date, row_order, sub_order, period_type) FROM journals_as_of
WHERE run_date IS NULL AND period_type = 'week'
