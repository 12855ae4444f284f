-- Tax charged or refunded at rates that the chart of accounts doesn't list.
SELECT tax, rate, coalesce(stated, 0) = 0 AS is_derived, count(*) AS event_count,
    CAST(sum(if(is_refund, 0, amount)) AS DECIMAL(28, 2)) AS charged_total,
    CAST(sum(if(is_refund, amount, 0)) AS DECIMAL(28, 2)) AS refunded_total
FROM (
    SELECT e.cycle_type = 'Credit_Note' AS is_refund,
        unnest(['cgst', 'sgst', 'igst']) AS tax,
        unnest([t.cgst_rate, t.sgst_rate, t.igst_rate]) AS rate,
        unnest([e.cgst_rate, e.sgst_rate, e.igst_rate]) AS stated,
        unnest([cgst_amount, sgst_amount, igst_amount]) AS amount,
        unnest([cgst_code, sgst_code, igst_code]) AS code
    FROM (
        SELECT * FROM recognition_history WHERE NOT is_withdrawn
        UNION ALL BY NAME SELECT * FROM credit_note_history
    ) e
    JOIN tax_accounts t USING (document)
)
WHERE code IS NULL AND amount > 0
GROUP BY ALL
