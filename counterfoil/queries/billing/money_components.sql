-- The money of every recognition.
SELECT r.id, m.* EXCLUDE (document)
FROM revenue_recognitions r
LEFT JOIN money_documents m ON m.document = r.monetary_components
