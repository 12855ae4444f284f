-- The last COMMITTED record of each batch against its rows in the log.
WITH audited AS (
    SELECT batch_id, audit_id, CAST(committed_rows AS BIGINT) AS audited_rows,
        CAST(total_dr AS DECIMAL(28, 4)) AS audited_dr,
        CAST(total_cr AS DECIMAL(28, 4)) AS audited_cr
    FROM batch_audit
    WHERE status = 'COMMITTED'
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY batch_id)
), logged AS (
    SELECT batch_id, count(*) AS logged_rows,
        CAST(coalesce(sum(dr) FILTER (is_sent), 0) AS DECIMAL(28, 4)) AS sent_dr,
        CAST(coalesce(sum(cr) FILTER (is_sent), 0) AS DECIMAL(28, 4)) AS sent_cr
    FROM (SELECT *, row_type IN ('ORIGINAL', 'REVERSAL', 'CORRECTION_DELTA') AS is_sent
        FROM submissions)
    GROUP BY ALL
)
SELECT batch_id,
    CASE
        WHEN audit_id IS NULL THEN 'not_committed'
        WHEN logged_rows IS NULL THEN 'not_logged'
        WHEN audited_rows IS DISTINCT FROM logged_rows THEN 'rows_differ'
        WHEN (audited_dr, audited_cr) IS DISTINCT FROM (sent_dr, sent_cr) THEN 'totals_differ'
        ELSE 'agrees'
    END AS finding,
    audited_rows, logged_rows, audited_dr, audited_cr, sent_dr, sent_cr
FROM audited
FULL JOIN logged USING (batch_id)
