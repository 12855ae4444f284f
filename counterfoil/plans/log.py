"""Jobs that append to the submission log and derive the state from it.

Each committed batch has its own partition, labelled with its id. Rows loaded or appended in bulk
go to unpartitioned folders. This keeps the cost of processing a batch from growing with the number
of earlier batches.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row

from counterfoil.operators import history, state
from counterfoil.plans.preview import BatchError
from counterfoil.session import run_concurrently
from counterfoil.sources.ledger import STATE, SUBMISSIONS
from counterfoil.sources.store import UNPARTITIONED, Parts, Store

logger = logging.getLogger(__name__)


class StateNotEmpty(RuntimeError):
    """Raised when a rebuild would overwrite a non-empty state table."""


def read_logged_batch(store: Store, batch_id: str) -> DataFrame:
    """Read one batch's rows from the submission log."""
    labels = [
        label for label in store.parts(SUBMISSIONS) if label.startswith(UNPARTITIONED)
    ]
    return history.filter_by_batch(
        store.read(SUBMISSIONS, [*labels, batch_id]), batch_id
    )


def with_new_part(store: Store, new_part: Parts) -> Parts:
    """Return the log's parts plus `new_part`, relabelled as unpartitioned on a label collision."""
    parts = store.parts(SUBMISSIONS)
    [(label, folder)] = new_part.items()
    return parts | {f"{UNPARTITIONED}{len(parts)}" if label in parts else label: folder}


def list_merged_batches(store: Store) -> list[str]:
    """Return the ids of the batches that this store has merged into its state."""
    return store.note("merged_batches") or []


def append_rows(store: Store, incoming_df: DataFrame) -> tuple[DataFrame, int]:
    """Append incoming rows that are not already in the log; return them and their count."""
    unlogged_df = history.find_unlogged_rows(incoming_df, store.read(SUBMISSIONS))
    parts = store.write(SUBMISSIONS, unlogged_df)
    appended_df = store.read_parts(SUBMISSIONS, parts)
    count = appended_df.count()
    if count:
        store.publish({SUBMISSIONS: with_new_part(store, parts)})
    logger.info("%d rows appended to the log", count)
    return appended_df, count


def merge_batch(store: Store, batch_id: str, run_time: datetime) -> None:
    """Merge a logged but unmerged batch into the state. This operation is idempotent.

    Raises `BatchError` if the batch is not in the log or the state already includes a later batch.
    """
    if batch_id in list_merged_batches(store):
        return
    logged_ids = history.list_batch_ids(store.read(SUBMISSIONS))
    if batch_id not in logged_ids:
        raise BatchError(f"the log has no rows of {batch_id}")
    if later_ids := logged_ids[logged_ids.index(batch_id) + 1 :]:
        state_batches = store.read(STATE).select("last_batch_id").distinct().collect()
        merged_ids = {
            *list_merged_batches(store),
            *(row.last_batch_id for row in state_batches),
        }
        if conflicting_ids := [
            later_id for later_id in later_ids if later_id in merged_ids
        ]:
            raise BatchError(
                f"merging {batch_id} would undo the later {conflicting_ids[-1]}"
            )
    merged = state.merge_logged_batch(
        store.read(STATE), read_logged_batch(store, batch_id), run_time
    )
    store.publish(
        {STATE: store.write(STATE, merged)},
        merged_batches=[*list_merged_batches(store), batch_id],
    )


def rebuild_state(store: Store, run_time: datetime, replace: bool = False) -> Row:
    """Rebuild the state from the full log, and return its size and balance.

    Use this for migration or, with `replace`, for repair. All logged batches are marked as merged.
    """
    if not replace and not store.read(STATE).isEmpty():
        raise StateNotEmpty("the state already holds rows; ask for them to be replaced")
    log = store.read(SUBMISSIONS)
    state_parts, batch_ids = run_concurrently(
        store.spark,
        lambda: store.write(STATE, state.rebuild_from_log(log, run_time)),
        lambda: history.list_batch_ids(log),
    )
    store.publish({STATE: state_parts}, merged_batches=batch_ids)
    balance = state.compute_state_balance(store.read(STATE)).first()
    logger.info("state rebuilt: %s", balance.asDict())
    return balance
