-- The log after the commit.
SELECT * FROM submissions UNION ALL SELECT * FROM committed_rows
