-- The cycles that defer revenue, per run. Shares are worked out in whole cents and half days.
WITH cycles AS (
    SELECT *,
        CAST(taxable_amount + coalesce(ncemi_amount, 0) AS DECIMAL(18, 2)) AS base_amount,
        2 * (billing_end_date - billing_start_date + 1)
            + [-1, 5, -1, 1, -1, 1, -1, -1, 1, -1, 1, -1][month(billing_start_date)] AS half_days,
        CAST((taxable_amount + coalesce(ncemi_amount, 0)) * 100 AS HUGEINT)
            * (63 - 2 * day(billing_start_date)) AS earned
    FROM events_as_of
    WHERE cycle_type = 'Normal_billing_cycle'
        AND date_trunc('month', billing_end_date) > date_trunc('month', billing_start_date)
), shares AS (
    SELECT run_date, source_id, city_id, vertical, recognised_date,
        CAST(date_trunc('month', billing_end_date) AS DATE) AS release_date,
        dispatch_fc_id, organization_id, store_id, organization_email_id,
        CAST(half_days * 0.5 AS DECIMAL(10, 1)) AS total_days,
        base_amount,
        CAST(
            sign(earned) * ((2 * abs(earned) + half_days) // (2 * half_days)) * 0.01
            AS DECIMAL(18, 2)
        ) AS current_amount
    FROM cycles
)
SELECT *, CAST(base_amount - current_amount AS DECIMAL(18, 2)) AS deferred_amount
FROM shares
WHERE base_amount <> current_amount
