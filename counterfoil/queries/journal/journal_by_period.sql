-- Today's journal for the other periods.
SELECT * EXCLUDE (run_date, row_order, sub_order) FROM journals_as_of WHERE period_type <> 'week'
