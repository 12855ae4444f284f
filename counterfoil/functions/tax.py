"""Infer tax rates that are missing from billing data."""


def stated_or_implied_rate(tax: str) -> str:
    """Return the stated tax rate or, if it is null or 0, the rate implied by the amounts.

    An implied rate is rounded to a whole percent, so a missing 2.5% becomes 3%, matches no
    account and is flagged by the health check. Every charge lacks one or two of the three taxes,
    so zero amounts short-circuit to skip the division.
    """
    return f"""CASE
        WHEN {tax}_rate <> 0 THEN {tax}_rate
        WHEN taxable_amount <> 0 AND {tax}_amount = 0 THEN 0
        WHEN taxable_amount <> 0
            THEN try_cast(round({tax}_amount / taxable_amount, 2) AS DECIMAL(18, 6))
    END"""
