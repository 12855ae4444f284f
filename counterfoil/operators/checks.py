"""Data-quality checks on the snapshot, the state and the extracts."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.functions.amounts import IMBALANCE, debit_credit_totals
from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import (
    BUSINESS_KEY,
    IS_NEGATIVE,
    IS_SENT,
    LOG_IDENTITY,
    NORMALIZED_KEY,
    BALANCE_TOLERANCE,
)


def snapshot_freshness(snapshot: DataFrame, run_date: date) -> DataFrame:
    """One row that says whether the snapshot was refreshed on the run date."""
    return snapshot.agg(
        *aliased_columns(last_refresh="max(refreshed_at)", total_rows="count(*)")
    ).selectExpr(
        "last_refresh",
        f"DATE '{run_date}' AS run_date",
        f"CAST(last_refresh AS DATE) <=> DATE '{run_date}' AS is_fresh",
        "total_rows",
    )


def summarize_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return the row count, totals and imbalance per cycle type and vertical."""
    return (
        snapshot.groupBy("cycle_type", "vertical")
        .agg(*aliased_columns(row_count="count(*)", **debit_credit_totals()))
        .selectExpr("*", f"{IMBALANCE} AS imbalance")
    )


def find_snapshot_imbalances(snapshot: DataFrame) -> DataFrame:
    """Find the city, period and cycle type groups whose debits and credits don't balance."""
    return (
        snapshot.groupBy("city_name", "start_date", "cycle_type")
        .agg(*aliased_columns(**debit_credit_totals()))
        .selectExpr("*", f"{IMBALANCE} AS imbalance")
        .where(f"imbalance > {BALANCE_TOLERANCE}")
    )


def snapshot_null_codes(snapshot: DataFrame) -> DataFrame:
    """Summarize amounts with a null account code, usually caused by an unknown tax rate."""
    return (
        snapshot.where("code_number IS NULL")
        .groupBy("cycle_type", "particulars")
        .agg(*aliased_columns(null_code_rows="count(*)", **debit_credit_totals()))
    )


def get_latest_snapshot_rows(snapshot: DataFrame, count: int = 200) -> DataFrame:
    """Return the latest rows, breaking ties on every output column for a deterministic result."""
    projected = snapshot.selectExpr(
        "code_number",
        "particulars",
        "dr",
        "cr",
        "city_name",
        "cycle_type",
        "vertical",
        "start_date",
        "store_id",
        "organization_id",
    )
    sort_cols = ("city_name", "cycle_type", "code_number")
    tiebreakers = ("vertical", "organization_id", "store_id", "particulars", "dr", "cr")
    order = (
        F.desc_nulls_last("start_date"),
        *map(F.asc_nulls_last, (*sort_cols, *tiebreakers)),
    )
    return projected.orderBy(*order).limit(count)


def summarize_state_coverage(state: DataFrame) -> DataFrame:
    """Return one row with the state's row count, coverage and balance.

    Multiple distinct counts expand their input, so rows are pre-aggregated by cycle type and city.
    """
    per_cycle_and_city = state.groupBy("cycle_type", "city_name").agg(
        *aliased_columns(
            row_count="count(*)",
            earliest="min(start_date)",
            latest="max(start_date)",
            updated="max(updated_at)",
            dr="sum(cum_dr)",
            cr="sum(cum_cr)",
        )
    )
    return per_cycle_and_city.agg(
        *aliased_columns(
            state_rows="coalesce(sum(row_count), 0)",
            distinct_cycle_types="count(DISTINCT cycle_type)",
            distinct_cities="count(DISTINCT city_name)",
            earliest_date="min(earliest)",
            latest_date="max(latest)",
            last_updated="max(updated)",
            total_dr="CAST(sum(dr) AS DECIMAL(28, 4))",
            total_cr="CAST(sum(cr) AS DECIMAL(28, 4))",
        )
    ).selectExpr("*", f"{IMBALANCE} AS imbalance")


def summarize_state_by_cycle(state: DataFrame) -> DataFrame:
    """Return the state's row count, totals and imbalance per cycle type."""
    return (
        state.groupBy("cycle_type")
        .agg(
            *aliased_columns(
                state_rows="count(*)", **debit_credit_totals("cum_dr", "cum_cr")
            )
        )
        .selectExpr("*", f"{IMBALANCE} AS imbalance")
    )


def find_duplicate_keys(
    snapshot: DataFrame, state: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Find keys that should be unique within a table but occur more than once."""
    keys = (
        snapshot.selectExpr("'journal_snapshot' AS table_name", *NORMALIZED_KEY)
        .unionByName(state.selectExpr("'delta_state' AS table_name", *NORMALIZED_KEY))
        .unionByName(
            submissions.selectExpr(
                "'submissions' AS table_name", *NORMALIZED_KEY, *LOG_IDENTITY
            ),
            allowMissingColumns=True,
        )
    )
    return (
        keys.groupBy("table_name", *BUSINESS_KEY, *LOG_IDENTITY)
        .agg(*aliased_columns(row_count="count(*)"))
        .where("row_count > 1")
    )


def negative_amounts(
    snapshot: DataFrame, next_batch: DataFrame, log: DataFrame
) -> DataFrame:
    """Find rows with a negative debit or credit, tagged with their source.

    Restatements are excluded because they are never sent.
    """
    null_batch_cols = aliased_columns(
        batch_id="CAST(NULL AS STRING)", row_type="CAST(NULL AS STRING)"
    )
    sources = {
        "snapshot": snapshot.select("*", *null_batch_cols),
        "next_batch": next_batch.where(IS_SENT),
        "sent": log.where(IS_SENT),
    }
    amount_cols = [f"CAST({side} AS DECIMAL(15, 4)) AS {side}" for side in ("dr", "cr")]
    violations = (
        df.where(IS_NEGATIVE).selectExpr(
            f"'{source}' AS found_in",
            "batch_id",
            "row_type",
            *BUSINESS_KEY,
            *amount_cols,
        )
        for source, df in sources.items()
    )
    return reduce(DataFrame.union, violations)


def find_route_fanout(
    pincode_routes: DataFrame, customer_orders: DataFrame
) -> DataFrame:
    """Find destinations with multiple routes, where join fan-out would duplicate revenue."""
    duplicate_routes = (
        pincode_routes.where("pincode IS NOT NULL AND vertical IS NOT NULL")
        .groupBy("pincode", "vertical")
        .agg(
            *aliased_columns(
                route_rows="count(*)", centre_count="count(DISTINCT dispatch_fc_id)"
            )
        )
        .where("route_rows > 1")
    )
    order_counts = customer_orders.groupBy("pincode").agg(
        *aliased_columns(order_count="count(*)")
    )
    return duplicate_routes.join(order_counts, "pincode", "left").fillna(
        0, "order_count"
    )


def profile_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and empty strings in every column, scanning each table once."""
    profiles = (_profile_table_completeness(name, df) for name, df in tables.items())
    return reduce(DataFrame.unionByName, profiles)


def _profile_table_completeness(table_name: str, df: DataFrame) -> DataFrame:
    def column_profile_expr(column: str, dtype: str) -> str:
        empty_count = f"count_if({column} = '')" if dtype == "string" else "0L"
        return f"""struct(
            '{table_name}' AS table_name,
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            {empty_count} AS empty_count
        )"""

    columns = ", ".join(
        column_profile_expr(column, dtype) for column, dtype in df.dtypes
    )
    return df.selectExpr(f"array({columns}) AS profile").selectExpr("inline(profile)")
