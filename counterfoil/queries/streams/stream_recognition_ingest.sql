-- Every recognition once, with the reason for rejecting it if there is one.
SELECT DISTINCT id, city_id, accountable_entity_id, accountable_entity_type, state, start_date,
    taxable_amount, post_tax_amount,
    CASE
        WHEN accountable_entity_id IS NULL OR accountable_entity_type IS NULL THEN 'no_entity'
        WHEN start_date IS NULL THEN 'no_start_date'
        WHEN taxable_amount IS NULL OR post_tax_amount IS NULL THEN 'no_amount'
    END AS reject_reason
FROM revenue_recognitions r
LEFT JOIN money_documents m ON m.document = r.monetary_components
