-- Today's daily totals.
SELECT * EXCLUDE (run_date, cgst_name, sgst_name, igst_name) FROM ledger_as_of
WHERE run_date IS NULL
