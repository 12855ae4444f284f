"""Exact decimal arithmetic on debits and credits."""

from counterfoil.model import BALANCE_TOLERANCE

IMBALANCE = "CAST(abs(total_dr - total_cr) AS DECIMAL(28, 4))"
IS_BALANCED = f"abs(total_dr - total_cr) < {BALANCE_TOLERANCE}"


def total(amount: str, where: str | None = None, places: int = 4) -> str:
    """Sum an amount for a report, rounding after aggregation. Nulls and empty input count as 0."""
    term = amount if where is None else f"IF({where}, {amount}, NULL)"
    return f"CAST(coalesce(sum({term}), 0) AS DECIMAL(28, {places}))"


def debit_credit_totals(
    dr: str = "dr", cr: str = "cr", where: str | None = None, places: int = 4
) -> dict[str, str]:
    """Build the `total_dr` and `total_cr` aggregate expressions."""
    return {"total_dr": total(dr, where, places), "total_cr": total(cr, where, places)}


def difference(left: str, right: str) -> str:
    """Subtract `right` from `left`, treating null (an unused debit or credit side) as 0."""
    return f"(coalesce({left}, 0) - coalesce({right}, 0))"


def first_positive(*amounts: str) -> str:
    """Return the first positive amount, or null if there is none."""
    branches = " ".join(f"WHEN {amount} > 0 THEN {amount}" for amount in amounts)
    return f"CAST(CASE {branches} END AS DECIMAL(18, 4))"


def count_row_type(row_type: str) -> str:
    """Count the batch rows of the given type."""
    return f"count_if(row_type = '{row_type}')"
