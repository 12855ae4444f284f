-- All postings per run: charges and credit notes, deferrals, and B2B mirrors.
WITH parked AS (
    SELECT run_date, c.name AS city_name, city_id, organization_email_id, store_id, organization_id,
        vertical, recognised_date, release_date,
        CAST(sum(deferred_amount) AS DECIMAL(18, 2)) AS amount
    FROM splits_as_of s
    LEFT JOIN cities c ON c.id = s.city_id
    GROUP BY ALL
), legs AS (
    SELECT run_date, city_name, city_id, organization_email_id, store_id, organization_id,
        l.vertical, cycle_type, recognised_date,
        unnest([receivable_code, revenue_code, cgst_code, sgst_code, igst_code]) AS code_number,
        unnest([receivable_name, revenue_name, cgst_name, sgst_name, igst_name]) AS particulars,
        unnest([gross_total, taxable_total, cgst_total, sgst_total, igst_total]) AS amount,
        unnest([true, false, false, false, false]) <> (cycle_type = 'Credit_Note') AS is_debit,
        1 AS row_order, unnest([0, 1, 2, 3, 4]) AS sub_order
    FROM ledger_as_of l
    JOIN vertical_accounts a ON a.vertical IS NOT DISTINCT FROM l.vertical
    UNION ALL
    SELECT run_date, city_name, city_id, organization_email_id, store_id, organization_id,
        p.vertical, 'Deferral',
        unnest([recognised_date, recognised_date, release_date, release_date]),
        unnest([revenue_code, '4006020', '4006020', revenue_code]),
        unnest([revenue_name, 'Deferred Revenue', 'Deferred Revenue', revenue_name]),
        amount, unnest([true, false, true, false]), 2, unnest([0, 1, 2, 3])
    FROM parked p
    JOIN vertical_accounts a ON a.vertical IS NOT DISTINCT FROM p.vertical
), posted AS (
    SELECT * EXCLUDE (amount, is_debit, row_order, sub_order),
        if(is_debit, amount, NULL) AS dr, if(is_debit, NULL, amount) AS cr, row_order, sub_order
    FROM legs
    WHERE row_order = 2 OR sub_order < 2 OR amount > 0
)
SELECT * FROM posted
UNION ALL
SELECT p.* REPLACE (p.cr AS dr, p.dr AS cr, p.sub_order + 5 AS sub_order)
FROM posted p
WHERE vertical = 'Sale-B2B' AND row_order = 1 AND cycle_type <> 'Credit_Note'
