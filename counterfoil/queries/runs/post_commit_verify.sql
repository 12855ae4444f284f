-- The committed log per account.
SELECT code_number, particulars, city_name, cycle_type, vertical,
    CAST(coalesce(sum(dr), 0) AS DECIMAL(28, 4)) AS net_dr,
    CAST(coalesce(sum(cr), 0) AS DECIMAL(28, 4)) AS net_cr
FROM batch_commit
GROUP BY ALL
