-- Today's postings of charges and credit notes.
SELECT * EXCLUDE (run_date) FROM postings_as_of
WHERE run_date IS NULL AND row_order = 1 AND sub_order < 5
