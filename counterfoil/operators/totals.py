"""Daily totals: the only large aggregation between billing records and the journal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from counterfoil.functions.accounts import tax_code
from counterfoil.functions.expressions import aliased_columns
from counterfoil.functions.money import RECEIVABLE, REVENUE
from counterfoil.functions.tax import stated_or_implied_rate
from counterfoil.model import ROUTE_COLUMNS, TAXES
from counterfoil.operators.deferrals import CROSSES_MONTH_END, with_deferral_split

LEDGER_GRAIN = (
    "city_id",
    *ROUTE_COLUMNS,
    "vertical",
    "recognised_date",
    "cycle_type",
    *(f"{tax}_code" for tax in TAXES),
)

# Maps each ledger total to the per-event SQL expression it sums.
LEDGER_TOTALS = {
    "taxable_total": REVENUE,
    **{f"{tax}_total": f"coalesce({tax}_amount, 0)" for tax in TAXES},
    "gross_total": RECEIVABLE,
}

IS_DEFERRAL = "(cycle_type = 'Deferral')"

_GRAIN = (*LEDGER_GRAIN, "release_date")
_TOTALS = (*LEDGER_TOTALS, "deferred_total")


def aggregate_daily_totals(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate events by day, centre, vertical, cycle type, tax accounts and the `by` columns.

    Deferred revenue is computed in the same pass, as rows of cycle type Deferral with a
    `release_date` and a `deferred_total`, so billing is read and shuffled only once. Amounts are
    summed as integer cents, which is as exact as high-precision decimals and much cheaper.
    """
    entries = with_deferral_split(events).selectExpr(
        "*",
        f"explode(IF({CROSSES_MONTH_END}, array(false, true), array(false))) AS defers",
    )
    entries_in_cents = entries.selectExpr(
        *by,
        "city_id",
        "IF(defers, NULL, dispatch_fc_id) AS dispatch_fc_id",
        "organization_id",
        "store_id",
        "organization_email_id",
        "vertical",
        "recognised_date",
        "IF(defers, 'Deferral', cycle_type) AS cycle_type",
        *(
            f"IF(defers, NULL, {tax_code(tax, stated_or_implied_rate(tax))}) AS {tax}_code"
            for tax in TAXES
        ),
        "IF(defers, release_date, NULL) AS release_date",
        *(
            f"IF(defers, NULL, {_weighted_cents_expr(expr)}) AS {name}"
            for name, expr in LEDGER_TOTALS.items()
        ),
        f"IF(defers AND deferred_amount <> 0, {_weighted_cents_expr('deferred_amount')}, NULL) AS deferred_total",
    )
    sum_exprs = {
        name: f"CAST(sum({name}) * 0.01 AS DECIMAL(18, 2))" for name in _TOTALS
    }
    return entries_in_cents.groupBy(*by, *_GRAIN).agg(*aliased_columns(**sum_exprs))


def reaggregate_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up finer-grained totals to the daily grain plus the `by` columns."""
    sum_exprs = {name: f"CAST(sum({name}) AS DECIMAL(18, 2))" for name in _TOTALS}
    return totals.groupBy(*by, *_GRAIN).agg(*aliased_columns(**sum_exprs))


def _weighted_cents_expr(amount: str) -> str:
    return f"CAST({amount} * 100 AS BIGINT) * weight"
