-- For every batch, the versions that are in force once it is applied.
WITH spans AS (
    SELECT *, (submission_date, batch_id) AS since,
        lead((submission_date, batch_id), 1, (DATE '9999-12-31', '')) OVER (
            PARTITION BY code_number, city_id, vertical, cycle_type, start_date, end_date,
                organization_id, store_id
            ORDER BY submission_date, batch_id
        ) AS replaced
    FROM key_versions
), in_force AS (
    SELECT b.submission_date, b.batch_id, s.cum_dr AS dr, s.cum_cr AS cr
    FROM (SELECT DISTINCT submission_date, batch_id FROM submissions) b
    LEFT JOIN spans s
        ON NOT s.is_reversed AND s.since <= (b.submission_date, b.batch_id)
        AND (b.submission_date, b.batch_id) < s.replaced
)
SELECT submission_date, batch_id, count(dr) AS live_keys,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS total_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS total_cr
FROM in_force
GROUP BY ALL
