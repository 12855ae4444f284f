-- Today's mirror rows.
SELECT * EXCLUDE (run_date) FROM postings_as_of WHERE run_date IS NULL AND sub_order >= 5
