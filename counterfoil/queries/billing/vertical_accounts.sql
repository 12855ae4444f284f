-- The receivable and revenue account of each vertical, the unknown one included.
SELECT vertical,
    receivable_code, 'Trade Receivables - ' || receivable AS receivable_name,
    revenue_code, 'Revenue - ' || revenue AS revenue_name
FROM (VALUES
    ('RENTAL', '3004010', 'Rental', '1001010', 'Rental'),
    ('SUBSCRIPTION', '3004080', 'Subscription', '1001020', 'Subscription'),
    ('Sale-B2B', '3004020', 'B2B', '1001150', 'B2B Sales'),
    ('New Sales - D2C', '3004030', 'New Sales', '1001050', 'New Sales - D2C'),
    ('New Sales - Store', '3004030', 'New Sales', '1001030', 'New Sales - Store'),
    ('Refurb Sales - D2C', '3004040', 'Refurb Sales', '1001060', 'Refurb Sales - D2C'),
    ('Refurb Sales - Store', '3004040', 'Refurb Sales', '1001040', 'Refurb Sales - Store'),
    (NULL, '0000000', 'Unknown', '0000000', 'Unknown')
) chart(vertical, receivable_code, receivable, revenue_code, revenue)
