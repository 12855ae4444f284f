-- Accounts whose sent sides differ.
SELECT code_number, particulars, city_name, cycle_type, vertical,
    CAST(round(coalesce(sum(dr), 0), 2) AS DECIMAL(28, 2)) AS net_dr,
    CAST(round(coalesce(sum(cr), 0), 2) AS DECIMAL(28, 2)) AS net_cr,
    CAST(abs(coalesce(sum(dr), 0) - coalesce(sum(cr), 0)) AS DECIMAL(28, 4)) AS imbalance
FROM submissions
WHERE row_type <> 'RESTATEMENT'
GROUP BY ALL
HAVING imbalance > 0.01
