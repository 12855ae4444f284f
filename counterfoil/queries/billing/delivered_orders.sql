-- Orders, with whether the business customer placed them.
SELECT id, source, pincode,
    coalesce(
        json_extract_string(CASE WHEN json_valid(user_details) THEN user_details END, '$.displayId')
            = 'CUS-CORP-0042',
        false
    ) AS is_business
FROM customer_orders
