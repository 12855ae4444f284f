-- The nine values of every distinct well-formed money document.
SELECT document,
    try_cast(j ->> '$.taxableAmount' AS DECIMAL(18, 2)) AS taxable_amount,
    try_cast(j ->> '$.postTaxAmount' AS DECIMAL(18, 2)) AS post_tax_amount,
    try_cast(CASE 'NCEMI'
        WHEN (j ->> '$.discounts[0].code') THEN (j ->> '$.discounts[0].amount')
        WHEN (j ->> '$.discounts[1].code') THEN (j ->> '$.discounts[1].amount')
        WHEN (j ->> '$.discounts[2].code') THEN (j ->> '$.discounts[2].amount')
        WHEN (j ->> '$.discounts[3].code') THEN (j ->> '$.discounts[3].amount')
    END AS DECIMAL(18, 2)) AS ncemi_amount,
    try_cast(j ->> '$.tax.breakup.cgst.rate' AS DECIMAL(18, 6)) AS cgst_rate,
    try_cast(j ->> '$.tax.breakup.sgst.rate' AS DECIMAL(18, 6)) AS sgst_rate,
    try_cast(j ->> '$.tax.breakup.igst.rate' AS DECIMAL(18, 6)) AS igst_rate,
    try_cast(j ->> '$.tax.breakup.cgst.amount' AS DECIMAL(18, 2)) AS cgst_amount,
    try_cast(j ->> '$.tax.breakup.sgst.amount' AS DECIMAL(18, 2)) AS sgst_amount,
    try_cast(j ->> '$.tax.breakup.igst.amount' AS DECIMAL(18, 2)) AS igst_amount
FROM (
    SELECT document, CASE WHEN json_valid(document) THEN document END AS j
    FROM (
        SELECT monetary_components AS document FROM revenue_recognitions
        UNION SELECT monetary_components FROM billing_lines
    )
)
