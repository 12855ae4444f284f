-- Monthly movements and running balances of what was sent.
SELECT organization_id, code_number, month,
    CAST(coalesce(sum(dr - cr) OVER earlier, 0) AS DECIMAL(28, 4)) AS opening_balance,
    CAST(dr AS DECIMAL(28, 4)) AS month_dr, CAST(cr AS DECIMAL(28, 4)) AS month_cr,
    CAST(opening_balance + dr - cr AS DECIMAL(28, 4)) AS closing_balance
FROM (
    SELECT organization_id, code_number, CAST(date_trunc('month', start_date) AS DATE) AS month,
        coalesce(sum(dr), 0) AS dr, coalesce(sum(cr), 0) AS cr
    FROM outbound_entries
    GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY organization_id, code_number
    ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
