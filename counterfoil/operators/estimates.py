"""Statistical estimates that give batch approvers a baseline for comparison."""

from datetime import date

from pyspark.sql import DataFrame

from counterfoil.functions.accounts import REVENUE_PREFIX
from counterfoil.functions.amounts import difference
from counterfoil.functions.expressions import aliased_columns
from counterfoil.operators.events import filter_active_recognitions
from counterfoil.rules import DEFAULT_RULES, JournalRules

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

_MIN_TREND_POINTS = 3

# Multiplying a stored amount by this factor gives an exact integer.
_FIXED_POINT_SCALE = 10_000


def estimate_distinct_billed_entities(
    recognitions: DataFrame, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct entities billed per city and month.

    Only fixed-size sketches are shuffled, whereas an exact count would shuffle every entity.
    """
    return (
        filter_active_recognitions(recognitions, rules)
        .where(
            "accountable_entity_id IS NOT NULL AND accountable_entity_type IS NOT NULL"
        )
        .selectExpr(
            "city_id",
            "trunc(start_date, 'month') AS month",
            "xxhash64(accountable_entity_id, accountable_entity_type) AS entity",
        )
        .groupBy("city_id", "month")
        .agg(
            *aliased_columns(
                recognition_count="count(*)",
                sketch=f"hll_sketch_agg(entity, {_SKETCH_BITS})",
            )
        )
        # Union the sketch with itself to make the estimate independent of input order.
        .selectExpr(
            "*", "hll_sketch_estimate(hll_union(sketch, sketch)) AS entity_estimate"
        )
        .drop("sketch")
    )


def estimate_correction_quantiles(submissions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute correction amounts per vertical and cycle type."""
    quantiles = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}
    scaled_amount = (
        f"CAST(abs({difference('dr', 'cr')}) * {_FIXED_POINT_SCALE} AS BIGINT)"
    )
    probabilities = f"array({', '.join(quantiles.values())})"
    return (
        submissions.where("row_type = 'CORRECTION_DELTA'")
        .groupBy("vertical", "cycle_type")
        .agg(
            *aliased_columns(
                delta_count="count(*)",
                sizes=f"approx_percentile({scaled_amount}, {probabilities}, {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "vertical",
            "cycle_type",
            "delta_count",
            *(
                f"CAST(sizes[{index}] / {_FIXED_POINT_SCALE}BD AS DECIMAL(18, 4)) AS {name}"
                for index, name in enumerate(quantiles)
            ),
        )
    )


def fit_revenue_trend(
    snapshot: DataFrame, origin: date, forecast_date: date
) -> DataFrame:
    """Fit a least-squares linear trend to per-period revenue for each city and vertical.

    `slope` is the change per week and `intercept` is the fitted value at `origin`. Sums use exact
    integer arithmetic until the final division, so the result is independent of row order.
    """
    points = (
        snapshot.where(f"startswith(code_number, '{REVENUE_PREFIX}')")
        .dropna(subset=["city_id", "vertical", "start_date"])
        .groupBy("city_id", "vertical", "start_date")
        .agg(
            *aliased_columns(
                y=f"CAST(sum({difference('cr', 'dr')}) * {_FIXED_POINT_SCALE} AS DECIMAL(30, 0))"
            )
        )
        .selectExpr(
            "*", f"CAST(datediff(start_date, DATE '{origin}') AS DECIMAL(7, 0)) AS x"
        )
    )
    sums = points.groupBy("city_id", "vertical").agg(
        *aliased_columns(
            n="count(*)", sx="sum(x)", sy="sum(y)", sxx="sum(x * x)", sxy="sum(x * y)"
        )
    )
    slope_numerator = "(n * sxy - sx * sy)"
    intercept_numerator = "(sy * sxx - sx * sxy)"
    denominator = f"(n * sxx - sx * sx) * {_FIXED_POINT_SCALE}"
    days_ahead = (forecast_date - origin).days
    return sums.where(f"n >= {_MIN_TREND_POINTS}").selectExpr(
        "city_id",
        "vertical",
        "n AS point_count",
        f"double(7 * {slope_numerator}) / double({denominator}) AS slope",
        f"double({intercept_numerator}) / double({denominator}) AS intercept",
        f"double({intercept_numerator} + {days_ahead} * {slope_numerator}) / double({denominator}) AS forecast",
    )
