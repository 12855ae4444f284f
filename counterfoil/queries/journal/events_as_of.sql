-- The events of today, with a null run date, and as each past run saw them.
SELECT runs.run_date, e.*, t.* EXCLUDE (document, cgst_rate, sgst_rate, igst_rate)
FROM (
    SELECT * FROM recognition_history
    UNION ALL SELECT *, NULL, false FROM credit_note_history
) e
LEFT JOIN tax_accounts t ON t.document = e.document
JOIN (
    SELECT unnest(CAST([
        NULL, '2025-01-01', '2025-04-01', '2025-07-01', '2025-10-01', '2025-10-06', '2026-01-01',
        '2026-01-12'
    ] AS DATE[])) AS run_date
) runs
    ON coalesce(e.created_at < runs.run_date, true)
    AND (NOT e.is_withdrawn OR (e.is_withdrawn AND e.updated_at >= runs.run_date))
