-- The weekly journal as a stored snapshot.
SELECT * REPLACE (CAST(dr AS DECIMAL(15, 4)) AS dr, CAST(cr AS DECIMAL(15, 4)) AS cr),
    TIMESTAMP '2026-01-12 06:00:00' AS refreshed_at
FROM journal_weekly
