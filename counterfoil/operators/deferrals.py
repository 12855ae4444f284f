"""Deferred revenue: amounts billed in one month and earned in a later one."""

from pyspark.sql import DataFrame

from counterfoil.functions.amounts import total
from counterfoil.functions.expressions import aliased_columns
from counterfoil.functions.money import REVENUE

CROSSES_MONTH_END = "cycle_type = 'Normal_billing_cycle' AND billing_end_date > last_day(billing_start_date)"

# Day-count convention: months are normalized to one length; February has 28 days in leap years too.
STANDARD_MONTH_DAYS = "30.5"
_FIRST_MONTH_DAYS = (
    "IF(month(billing_start_date) = 2, 28, day(last_day(billing_start_date)))"
)


def with_deferral_split(events: DataFrame) -> DataFrame:
    """Prorate each cycle's revenue by days into `current_amount` and `deferred_amount`.

    Only the current portion is rounded, so the two always sum to `base_amount`. Both are null
    for an event that doesn't cross a month end.
    """
    billed_days = "datediff(billing_end_date, billing_start_date) + 1"
    total_days = f"{billed_days} - {_FIRST_MONTH_DAYS} + {STANDARD_MONTH_DAYS}"
    current_days = (
        f"CAST(1 - day(billing_start_date) + {STANDARD_MONTH_DAYS} AS DECIMAL(3, 1))"
    )
    return (
        events.selectExpr(
            "*",
            "trunc(billing_end_date, 'month') AS release_date",
            f"IF({CROSSES_MONTH_END}, CAST({total_days} AS DECIMAL(10, 1)), NULL) AS total_days",
            f"CAST({REVENUE} AS DECIMAL(18, 2)) AS base_amount",
        )
        .selectExpr(
            "*",
            f"CAST(base_amount * {current_days} / total_days AS DECIMAL(18, 2)) AS current_amount",
        )
        .selectExpr(
            "*",
            "CAST(base_amount - current_amount AS DECIMAL(18, 2)) AS deferred_amount",
        )
    )


def get_deferred_cycles(events: DataFrame) -> DataFrame:
    """Return the events with non-zero deferred revenue, including their deferral split."""
    return with_deferral_split(events).where("deferred_amount <> 0")


def build_roll_forward(cycles: DataFrame) -> DataFrame:
    """Roll forward the deferred revenue liability per city, vertical and month.

    Months with no activity are included. The windows run over monthly totals, so each window
    partition has at most one row per month.
    """
    movements = cycles.selectExpr(
        "city_id",
        "vertical",
        "deferred_amount * weight AS amount",
        """stack(
            2, trunc(recognised_date, 'month'), false, release_date, true
        ) AS (month, is_release)""",
    )
    monthly = movements.groupBy("city_id", "vertical", "month").agg(
        *aliased_columns(
            deferred=total("amount", where="NOT is_release", places=2),
            released=total("amount", where="is_release", places=2),
        )
    )
    window = "(PARTITION BY city_id, vertical ORDER BY month)"
    month_number = "year(month) * 12 + month(month)"
    return (
        monthly.selectExpr(
            "*",
            f"CAST(sum(deferred - released) OVER {window} AS DECIMAL(28, 2)) AS closing_balance",
            f"coalesce(lead({month_number}) OVER {window} - ({month_number}), 1) AS span",
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS months_on")
        .selectExpr(
            "city_id",
            "vertical",
            "add_months(month, months_on) AS month",
            "IF(months_on = 0, deferred, 0) AS deferred",
            "IF(months_on = 0, released, 0) AS released",
            "closing_balance",
        )
        .selectExpr(
            "city_id",
            "vertical",
            "month",
            "CAST(closing_balance - deferred + released AS DECIMAL(28, 2)) AS opening_balance",
            "deferred",
            "released",
            "closing_balance",
        )
    )
