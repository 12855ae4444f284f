-- Repaired rates and their accounts for every money document. DuckDB divides decimals as floats,
-- so percentages are worked out in whole cents.
WITH stated AS (
    SELECT document, CAST(taxable_amount * 100 AS HUGEINT) AS base,
        unnest(['CGST', 'SGST', 'IGST']) AS tax,
        unnest([cgst_rate, sgst_rate, igst_rate]) AS rate,
        CAST(unnest([cgst_amount, sgst_amount, igst_amount]) * 100 AS HUGEINT) AS amount
    FROM money_documents
), repaired AS (
    SELECT document, tax, coalesce(nullif(rate, 0), try_cast(
        sign(amount) * sign(base) * ((200 * abs(amount) + abs(base)) // (2 * nullif(abs(base), 0)))
            * 0.01 AS DECIMAL(18, 6)
    )) AS rate
    FROM stated
), listed AS (
    SELECT tax, unnest(percents) AS percent, unnest(codes) AS code
    FROM (VALUES
        ('CGST', ['2.5', '6', '9', '14'], ['3006250', '3006260', '3006270', '3006280']),
        ('SGST', ['2.5', '6', '9', '14'], ['3006290', '3006300', '3006310', '3006320']),
        ('IGST', ['5', '12', '18', '28'], ['3006330', '3006340', '3006350', '3006360'])
    ) chart(tax, percents, codes)
), mapped AS (
    SELECT r.*, l.code, 'Output ' || l.tax || ' ' || l.percent || '%' AS title
    FROM repaired r
    LEFT JOIN listed l ON l.tax = r.tax AND CAST(l.percent AS DECIMAL(4, 1)) * 0.01 = r.rate
)
SELECT document,
    max(rate) FILTER (tax = 'CGST') AS cgst_rate,
    max(rate) FILTER (tax = 'SGST') AS sgst_rate,
    max(rate) FILTER (tax = 'IGST') AS igst_rate,
    max(code) FILTER (tax = 'CGST') AS cgst_code,
    max(code) FILTER (tax = 'SGST') AS sgst_code,
    max(code) FILTER (tax = 'IGST') AS igst_code,
    max(title) FILTER (tax = 'CGST') AS cgst_name,
    max(title) FILTER (tax = 'SGST') AS sgst_name,
    max(title) FILTER (tax = 'IGST') AS igst_name
FROM mapped
GROUP BY document
