-- Today's cycles that defer revenue.
SELECT * EXCLUDE (run_date) FROM splits_as_of WHERE run_date IS NULL
