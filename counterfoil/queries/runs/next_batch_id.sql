-- The first number of the run date that no attempt has used.
SELECT printf('B_20260112_%03d', batch_seq) AS batch_id, DATE '2026-01-12' AS batch_date, batch_seq
FROM (
    SELECT coalesce(max(CAST(substr(batch_id, 12) AS INTEGER)), 0) + 1 AS batch_seq
    FROM batch_audit
    WHERE regexp_full_match(batch_id, 'B_20260112_[0-9]{3,9}')
)
