-- The distinct events of credit notes, with their arrival.
WITH pairs AS (
    SELECT l.*, n.id AS note_id, n.issue_date, n.created_at
    FROM billing_lines l JOIN credit_notes n USING (invoice_id)
    WHERE l.line_kind = 'INVOICE_CYCLE' AND l.state = 'INVALIDATED'
        AND l.revenue_recognition_type = 'DEFERRAL' AND l.start_date >= DATE '2024-04-01'
    UNION ALL
    SELECT l.*, n.id, n.issue_date, n.created_at
    FROM billing_lines l JOIN credit_notes n ON n.id = l.credit_note_id
    WHERE l.line_kind = 'OUTSTANDING_SETTLEMENT' AND n.issue_date >= DATE '2024-04-01'
)
SELECT p.line_kind AS source_kind, p.note_id AS source_id, p.city_id, e.vertical, e.is_b2b,
    'Credit_Note' AS cycle_type, p.issue_date AS recognised_date,
    CAST(NULL AS DATE) AS billing_start_date, CAST(NULL AS DATE) AS billing_end_date,
    m.* EXCLUDE (document) REPLACE (CAST(NULL AS DECIMAL(18, 2)) AS ncemi_amount),
    e.dispatch_fc_id, e.organization_id, e.store_id, e.organization_email_id,
    min(m.document) AS document, p.created_at
FROM pairs p
JOIN billable_entities e
    ON e.entity_id = p.accountable_entity_id AND e.entity_type = p.accountable_entity_type
LEFT JOIN money_documents m ON m.document = p.monetary_components
GROUP BY ALL
