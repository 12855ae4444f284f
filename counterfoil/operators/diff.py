"""Compare the expected ledger contents (snapshot) with the actual contents (state).

Both sides are aggregated to one row per business key before the join. Partial aggregation combines
duplicate keys map-side, and the join reuses the partitioning, so each side is shuffled once. The
submission log is never read.
"""

from pyspark.sql import DataFrame

from counterfoil.functions.amounts import difference
from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import (
    BUSINESS_KEY,
    DESCRIPTION_COLUMNS,
    NORMALIZED_KEY,
    REQUIRED_KEY,
)
from counterfoil.operators.joins import skew_aware_join
from counterfoil.sources.ledger import JOURNAL_COLUMNS

IS_SENDABLE = f"({' AND '.join(f'{name} IS NOT NULL' for name in REQUIRED_KEY)})"

DR_CHANGE = difference("cur_dr", "old_dr")
CR_CHANGE = difference("cur_cr", "old_cr")

# If a key's rows have conflicting descriptions, max() picks one regardless of row order.
DESCRIPTION_AGGS = {name: f"max({name})" for name in DESCRIPTION_COLUMNS}

_COMPARISON_AMOUNTS = {
    "staging_dr": "cur_dr",
    "staging_cr": "cur_cr",
    "state_dr": "old_dr",
    "state_cr": "old_cr",
    "delta_dr": f"CAST({DR_CHANGE} AS DECIMAL(18, 4))",
    "delta_cr": f"CAST({CR_CHANGE} AS DECIMAL(18, 4))",
}


def excluded_rows(snapshot: DataFrame) -> DataFrame:
    """Return rows with null required key columns, listing those columns in `missing_columns`."""
    missing_column_exprs = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in REQUIRED_KEY
    )
    return snapshot.where(f"NOT {IS_SENDABLE}").selectExpr(
        *JOURNAL_COLUMNS, f"concat_ws(',', {missing_column_exprs}) AS missing_columns"
    )


def aggregate_snapshot_by_key(snapshot: DataFrame) -> DataFrame:
    """Aggregate sendable rows by key. Debits and credits are summed separately, never netted."""
    return (
        snapshot.where(IS_SENDABLE)
        .selectExpr(*NORMALIZED_KEY, *DESCRIPTION_COLUMNS, "dr", "cr")
        .groupBy(*BUSINESS_KEY)
        .agg(
            *aliased_columns(
                **DESCRIPTION_AGGS,
                dr="CAST(sum(dr) AS DECIMAL(18, 4))",
                cr="CAST(sum(cr) AS DECIMAL(18, 4))",
                source_rows="count(*)",
            )
        )
    )


def aggregate_state_by_key(state: DataFrame) -> DataFrame:
    """Aggregate state by key. Older installations store a key's debit and credit as two rows."""
    return state.groupBy(*BUSINESS_KEY).agg(
        *aliased_columns(
            **DESCRIPTION_AGGS,
            cum_dr="CAST(sum(cum_dr) AS DECIMAL(18, 4))",
            cum_cr="CAST(sum(cum_cr) AS DECIMAL(18, 4))",
            last_batch_id="max(last_batch_id)",
            first_created_at="min(created_at)",
            state_rows="count(*)",
        )
    )


def compare_snapshot_to_state(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return the current amounts, previous amounts and `action` for each key in either input.

    ORIGINAL: never sent. REVERSAL_ONLY: sent, but no longer in the snapshot. CORRECTION: sent with
    different amounts. UNCHANGED: no action needed, even if the descriptions have changed.
    """
    return _join_snapshot_and_state(snapshot, state).selectExpr(
        *BUSINESS_KEY,
        *(f"coalesce({name}, old_{name}) AS {name}" for name in DESCRIPTION_COLUMNS),
        "cur_dr",
        "cur_cr",
        "old_dr",
        "old_cr",
        "last_batch_id",
        "first_created_at",
        "action",
    )


def get_changed_keys(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return the rows of `compare_snapshot_to_state` that the next batch must process."""
    return compare_snapshot_to_state(snapshot, state).where("action <> 'UNCHANGED'")


def count_keys_by_action(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Count the keys per action."""
    actions = compare_snapshot_to_state(snapshot, state).selectExpr(
        "action AS next_batch_action"
    )
    return actions.groupBy("next_batch_action").agg(
        *aliased_columns(row_count="count(*)")
    )


def pending_changes(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return each key the next batch will change, with its signed debit and credit deltas."""
    return get_changed_keys(snapshot, state).select(
        *BUSINESS_KEY,
        "city_name",
        *aliased_columns(
            **_COMPARISON_AMOUNTS,
            expected_action="IF(action = 'REVERSAL_ONLY', 'REVERSAL', action)",
        ),
    )


def get_pending_corrections(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return previously sent keys whose amounts changed, with descriptions from the snapshot."""
    amount_columns = (
        "state_dr",
        "state_cr",
        "staging_dr",
        "staging_cr",
        "delta_dr",
        "delta_cr",
    )
    return (
        _join_snapshot_and_state(snapshot, state)
        .where("action = 'CORRECTION'")
        .select(
            *BUSINESS_KEY,
            "particulars",
            "city_name",
            *aliased_columns(
                **{name: _COMPARISON_AMOUNTS[name] for name in amount_columns}
            ),
        )
    )


def get_pending_reversals(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return state rows whose key is no longer in the snapshot."""
    snapshot_keys = snapshot.selectExpr(*NORMALIZED_KEY).distinct()
    return skew_aware_join(state, snapshot_keys, BUSINESS_KEY, "left_anti").select(
        *BUSINESS_KEY, "particulars", "city_name", "cum_dr", "cum_cr", "last_batch_id"
    )


def get_pending_originals(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return snapshot rows whose key is not in the state, with an `is_sendable` flag."""
    detail_columns = ("particulars", "city_name", "dr", "cr")
    normalized = snapshot.selectExpr(
        *NORMALIZED_KEY, "store_id AS spelt_store_id", *detail_columns
    )
    state_keys = state.select(*BUSINESS_KEY).distinct()
    return skew_aware_join(
        normalized, state_keys, BUSINESS_KEY, "left_anti"
    ).selectExpr(
        *REQUIRED_KEY,
        "spelt_store_id AS store_id",
        *detail_columns,
        f"{IS_SENDABLE} AS is_sendable",
    )


def _join_snapshot_and_state(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    current = aggregate_snapshot_by_key(snapshot).withColumnsRenamed(
        {"dr": "cur_dr", "cr": "cur_cr"}
    )
    previous = aggregate_state_by_key(state).withColumnsRenamed(
        {
            "cum_dr": "old_dr",
            "cum_cr": "old_cr",
            **{name: f"old_{name}" for name in DESCRIPTION_COLUMNS},
        }
    )
    return current.join(previous, list(BUSINESS_KEY), "full").selectExpr(
        "*",
        f"""CASE
            WHEN state_rows IS NULL THEN 'ORIGINAL'
            WHEN source_rows IS NULL THEN 'REVERSAL_ONLY'
            WHEN {DR_CHANGE} <> 0 OR {CR_CHANGE} <> 0 THEN 'CORRECTION'
            ELSE 'UNCHANGED'
        END AS action""",
    )
