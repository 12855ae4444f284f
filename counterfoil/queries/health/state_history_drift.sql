-- Keys whose state differs from their last stated amount.
SELECT code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id,
    l.city_name,
    CAST(round(l.cum_dr, 2) AS DECIMAL(18, 2)) AS logged_dr,
    CAST(round(l.cum_cr, 2) AS DECIMAL(18, 2)) AS logged_cr,
    CAST(round(s.cum_dr, 2) AS DECIMAL(18, 2)) AS state_dr,
    CAST(round(s.cum_cr, 2) AS DECIMAL(18, 2)) AS state_cr
FROM (
    SELECT * FROM key_versions
    WHERE sets_amount
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code_number, city_id, vertical, cycle_type, start_date, end_date,
            organization_id, store_id
        ORDER BY (submission_date, batch_id) DESC
    )
) l
JOIN state_per_key s
    USING (
        code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id, store_id
    )
WHERE (l.cum_dr, l.cum_cr) <> (s.cum_dr, s.cum_cr)
