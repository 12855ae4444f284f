-- The repaired rates and tax accounts of every recognition.
SELECT r.id, t.* EXCLUDE (document)
FROM revenue_recognitions r
LEFT JOIN tax_accounts t ON t.document = r.monetary_components
