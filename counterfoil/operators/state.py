"""Build and update the compacted state table from batch rows.

A *version* is the aggregate of one key's rows in one batch. Partial aggregation reduces a hot key's
rows before the shuffle, and the result has at most one row per key and batch.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.functions.amounts import IMBALANCE, debit_credit_totals
from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import (
    BUSINESS_KEY,
    CHANGES_STATE,
    DESCRIPTION_COLUMNS,
    SETS_AMOUNT,
)
from counterfoil.operators.diff import aggregate_state_by_key
from counterfoil.operators.joins import skew_aware_join
from counterfoil.operators.partitioning import repartition_unless_skewed
from counterfoil.sources.ledger import STATE

# Order batches by date first, since batch ids may not sort chronologically.
BATCH_ORDER = ("submission_date", "batch_id")


def get_key_versions(
    log_rows: DataFrame, batch: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """Aggregate to one row per key and batch, after dropping exact duplicates left by retries."""
    return _sum_versions(
        repartition_unless_skewed(
            _normalize_state_changes(log_rows), BUSINESS_KEY
        ).distinct(),
        batch,
    )


def get_latest_versions(log_rows: DataFrame, *columns: str) -> DataFrame:
    """Return the batch and the given columns of each key's latest version."""
    return (
        get_key_versions(log_rows)
        .groupBy(*BUSINESS_KEY)
        .agg(
            *aliased_columns(
                latest=f"max(struct({', '.join((*BATCH_ORDER, *columns))}))"
            )
        )
        .selectExpr(*BUSINESS_KEY, "latest.*")
    )


def rebuild_from_log(submissions: DataFrame, run_time: datetime) -> DataFrame:
    """Rebuild the state from each key's latest version, excluding versions that are reversals."""
    latest_versions = get_latest_versions(
        submissions, "is_reversed", "cum_dr", "cum_cr", *DESCRIPTION_COLUMNS
    )
    return _to_state_schema(latest_versions.where("NOT is_reversed"), run_time)


def get_latest_rows(log_rows: DataFrame) -> DataFrame:
    """Return the distinct rows of each key's latest batch, which suffice for `rebuild_from_log`."""
    changes = _normalize_state_changes(log_rows).selectExpr(
        "*", f"struct({', '.join(BATCH_ORDER)}) AS batch"
    )
    latest_batches = changes.groupBy(*BUSINESS_KEY).agg(
        *aliased_columns(latest="max(batch)")
    )
    return (
        skew_aware_join(changes, latest_batches, BUSINESS_KEY)
        # An equality predicate would become a join key and reshuffle `latest_batches`.
        .where("batch >= latest")
        .drop("batch", "latest")
        .distinct()
        .withColumn("store_id", F.col("spelt_store_id"))
        .select(log_rows.columns)
    )


def split_by_keys(
    log_rows: DataFrame, reference_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split state-changing log rows into those whose key is in `reference_rows` and the rest."""
    keys = (
        _normalize_state_changes(reference_rows)
        .selectExpr(*BUSINESS_KEY, "true AS is_named")
        .distinct()
    )
    flagged_rows = skew_aware_join(
        _normalize_state_changes(log_rows), keys, BUSINESS_KEY, "left"
    )
    flagged_rows = flagged_rows.withColumn("store_id", F.col("spelt_store_id"))
    return (
        flagged_rows.where("is_named").select(log_rows.columns),
        flagged_rows.where("is_named IS NULL").select(log_rows.columns),
    )


def merge_latest_rows(
    state: DataFrame, latest_rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge the output of `get_latest_rows` into a state that has one row per key."""
    active_versions = _sum_versions(
        _normalize_state_changes(latest_rows), BATCH_ORDER
    ).where("NOT is_reversed")
    existing = state.selectExpr(*BUSINESS_KEY, "created_at AS first_created_at")
    upserts = active_versions.join(existing, list(BUSINESS_KEY), "left")
    new_rows = _to_state_schema(
        upserts, run_time, is_known="first_created_at IS NOT NULL"
    )
    changed_keys = (
        _normalize_state_changes(latest_rows).select(*BUSINESS_KEY).distinct()
    )
    return new_rows.unionByName(
        state.join(changed_keys, list(BUSINESS_KEY), "left_anti")
    )


def merge_logged_batch(
    state: DataFrame, batch: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge a logged batch into the state, even if it was computed against a different state.

    Reversed keys are deleted first. Existing keys are then updated, and missing keys are inserted
    if the batch has an ORIGINAL row for them.
    """
    changes = get_key_versions(batch, batch=("batch_id",))
    existing = aggregate_state_by_key(state).select(
        *BUSINESS_KEY, "state_rows", "first_created_at"
    )
    is_known = "(state_rows IS NOT NULL AND NOT is_reversed)"
    upserts = changes.join(existing, list(BUSINESS_KEY), "left").where(
        f"is_original OR {is_known}"
    )
    return _replace_keys(state, changes, _to_state_schema(upserts, run_time, is_known))


def merge_preview(
    state: DataFrame, preview: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge a preview into the state it was computed against. Assumes one version per key."""
    upserts = preview.where(SETS_AMOUNT).selectExpr(
        "*", "coalesce(dr, 0) AS cum_dr", "coalesce(cr, 0) AS cum_cr"
    )
    new_rows = _to_state_schema(upserts, run_time, is_known="row_type = 'RESTATEMENT'")
    return _replace_keys(state, preview.where(CHANGES_STATE), new_rows)


def compute_state_balance(state: DataFrame) -> DataFrame:
    """Return one row with the state's row count, debit and credit totals, and imbalance."""
    return state.agg(
        *aliased_columns(
            state_rows="count(*)", **debit_credit_totals("cum_dr", "cum_cr")
        )
    ).selectExpr("*", f"{IMBALANCE} AS imbalance")


def build_state_timeline(submissions: DataFrame) -> DataFrame:
    """Compute the state's key count and totals after each batch, without rebuilding it each time.

    Each version contributes its delta from the key's previous version. Deltas are summed per batch
    first, so the unpartitioned running total processes only one row per batch.
    """
    order_by = ", ".join(BATCH_ORDER)
    key_window = f"(PARTITION BY {', '.join(BUSINESS_KEY)} ORDER BY {order_by})"
    measure_types = {
        "live_keys": "BIGINT",
        "total_dr": "DECIMAL(28, 4)",
        "total_cr": "DECIMAL(28, 4)",
    }
    version_measures = get_key_versions(submissions).selectExpr(
        *BUSINESS_KEY,
        *BATCH_ORDER,
        "IF(is_reversed, 0, 1) AS live_keys",
        "IF(is_reversed, 0, cum_dr) AS total_dr",
        "IF(is_reversed, 0, cum_cr) AS total_cr",
    )
    deltas = version_measures.selectExpr(
        *BATCH_ORDER,
        *(
            f"{name} - lag({name}, 1, 0) OVER {key_window} AS {name}"
            for name in measure_types
        ),
    )
    noop_rows = submissions.where(f"NOT {CHANGES_STATE}").select(*BATCH_ORDER)
    return (
        deltas.unionByName(noop_rows, allowMissingColumns=True)
        .groupBy(*BATCH_ORDER)
        .agg(
            *aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in measure_types}
            )
        )
        .selectExpr(
            *BATCH_ORDER,
            *(
                f"CAST(sum({name}) OVER (ORDER BY {order_by}) AS {data_type}) AS {name}"
                for name, data_type in measure_types.items()
            ),
        )
    )


def _normalize_state_changes(log_rows: DataFrame) -> DataFrame:
    """Filter to state-changing rows and normalize a null `store_id` to ''.

    The raw value is kept in `spelt_store_id`, since rows that differ in it are not duplicates.
    """
    changes = log_rows.where(CHANGES_STATE).withColumnRenamed(
        "store_id", "spelt_store_id"
    )
    return changes.selectExpr("*", "coalesce(spelt_store_id, '') AS store_id")


def _sum_versions(changes: DataFrame, batch: Sequence[str]) -> DataFrame:
    def null_unless_sets_amount(column: str) -> str:
        return f"IF({SETS_AMOUNT}, {column}, NULL)"

    return changes.groupBy(*BUSINESS_KEY, *batch).agg(
        *aliased_columns(
            **{
                name: f"max({null_unless_sets_amount(name)})"
                for name in DESCRIPTION_COLUMNS
            },
            cum_dr=f"CAST(coalesce(sum({null_unless_sets_amount('dr')}), 0) AS DECIMAL(18, 4))",
            cum_cr=f"CAST(coalesce(sum({null_unless_sets_amount('cr')}), 0) AS DECIMAL(18, 4))",
            is_reversed="bool_or(row_type = 'REVERSAL')",
            is_original="bool_or(row_type = 'ORIGINAL')",
        )
    )


def _to_state_schema(
    rows: DataFrame, run_time: datetime, is_known: str | None = None
) -> DataFrame:
    run_timestamp = f"TIMESTAMP_NTZ '{run_time}'"
    created_at = (
        f"IF({is_known}, first_created_at, {run_timestamp})"
        if is_known
        else run_timestamp
    )
    metadata_columns = aliased_columns(
        last_batch_id="batch_id", created_at=created_at, updated_at=run_timestamp
    )
    return rows.select("*", *metadata_columns).selectExpr(*STATE.columns)


def _replace_keys(
    state: DataFrame, changes: DataFrame, new_rows: DataFrame
) -> DataFrame:
    unchanged_rows = skew_aware_join(
        state, changes.select(*BUSINESS_KEY), BUSINESS_KEY, "left_anti"
    )
    return new_rows.unionByName(unchanged_rows)
