-- Today's deferral postings.
SELECT * EXCLUDE (run_date) FROM postings_as_of WHERE run_date IS NULL AND row_order = 2
