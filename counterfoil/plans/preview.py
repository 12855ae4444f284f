"""Compute the next batch and stage it for approval.

A store has at most one *open batch*. Its rows are in the preview table and its audit record is in
a store metadata entry. Every commit step replaces that entry, so two jobs can never both advance
the same batch.
"""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, Row

from counterfoil.operators import audit, batch, checks, diff
from counterfoil.session import run_concurrently
from counterfoil.sources.files import scratch_table
from counterfoil.sources.ledger import (
    AUDIT,
    CONTROL,
    EXCLUDED,
    PREVIEW,
    SNAPSHOT,
    STATE,
)
from counterfoil.sources.store import Parts, Store
from counterfoil.sources.tables import Table

logger = logging.getLogger(__name__)


class BatchError(RuntimeError):
    """Raised when a batch is not in a valid state for the requested operation."""


@dataclass(frozen=True)
class Batch:
    """Metadata that tracks a batch from preview to commit.

    Attributes:
        record: The audit record. Dates and amounts are strings when read back from a store.
        is_fresh: Whether the snapshot was refreshed on the batch's date.
        excluded_rows: The number of snapshot rows that can't be sent.
        compared_state: The version of the state table that the batch was diffed against.
        lock: The lock token of the commit that is processing the batch.
        log_rows: The batch's submission log parts, once a commit has written them.
    """

    record: dict[str, Any]
    is_fresh: bool
    excluded_rows: int
    compared_state: Parts
    lock: str | None = None
    log_rows: Parts | None = None

    @property
    def batch_id(self) -> str:
        return self.record["batch_id"]

    @property
    def status(self) -> str:
        return self.record["status"]

    @property
    def is_empty(self) -> bool:
        return self.record["preview_rows"] == 0

    def updated(self, **values: Any) -> "Batch":
        """Return a copy with the given audit record fields updated."""
        return replace(self, record=self.record | values)

    def write_audit(self, store: Store) -> Parts:
        """Write the audit log (one row per attempt) with this record upserted by `audit_id`."""
        other_records = store.read(AUDIT).where(
            f"audit_id <> {self.record['audit_id']}"
        )
        records = other_records.union(AUDIT.one_row(store.spark, self.record))
        return store.write(AUDIT, records.hint("rebalance"))

    def keep_open(self, store: Store, tables: dict[Table, Parts]) -> None:
        """Publish this as the open batch, together with the given tables."""
        store.publish(tables, open_batch=asdict(self))


def get_open_batch(store: Store) -> Batch | None:
    """Return the store's open batch, or None if no batch is open."""
    metadata = store.note("open_batch")
    return Batch(**metadata) if metadata else None


def close_batch(store: Store, tables: dict[Table, Parts], **metadata: Any) -> None:
    """Atomically discard the open batch and its preview, and publish the tables and metadata."""
    store.publish(tables | {PREVIEW: {}}, open_batch=None, **metadata)


def allocate_batch_id(store: Store, run_time: datetime) -> str:
    """Allocate the run date's next sequence number, and return the batch id."""
    batch_id = _get_next_sequence_numbers(store, run_time.date()).batch_id
    store.publish({CONTROL: _write_counter(store, run_time, batch_id)})
    return batch_id


def get_last_allocation(store: Store) -> DataFrame:
    """Return the last allocated batch id with its date and sequence number; empty if none."""
    return audit.last_allocation(store.read(CONTROL))


def preview_batch(
    store: Store, run_time: datetime, delta_rule: str = batch.DEFAULT_DELTA_RULE
) -> Batch:
    """Diff the snapshot against the state, and store the result as the open batch (PENDING).

    Replaces any previous preview, leaving its audit record unchanged, and refreshes the excluded
    rows report. The log and state are not modified. An empty batch consumes an id, but is neither
    kept open nor recorded in the audit log.
    """
    previous_batch = get_open_batch(store)
    if previous_batch and previous_batch.status == "IN_PROGRESS":
        raise BatchError(
            f"{previous_batch.batch_id} is being committed; resume it or roll it back"
        )
    changed_keys = diff.get_changed_keys(store.read(SNAPSHOT), store.read(STATE))
    with scratch_table(changed_keys, "changed-keys") as changes:
        batch_df = batch.expand_changes(changes, delta_rule)
        new_batch, header, excluded_parts = _prepare_batch(store, batch_df, run_time)
        write_tasks = {
            CONTROL: lambda: _write_counter(store, run_time, new_batch.batch_id)
        }
        if not new_batch.is_empty:
            preview_df = batch.apply_batch_header(batch_df, header)
            write_tasks[PREVIEW] = lambda: store.write(
                PREVIEW, preview_df, new_batch.batch_id
            )
            write_tasks[AUDIT] = lambda: new_batch.write_audit(store)
        tables = dict(
            zip(write_tasks, run_concurrently(store.spark, *write_tasks.values()))
        )
    if new_batch.is_empty:
        close_batch(store, tables | {EXCLUDED: excluded_parts})
    else:
        new_batch.keep_open(store, tables | {EXCLUDED: excluded_parts})
    return new_batch


def _prepare_batch(
    store: Store, batch_df: DataFrame, run_time: datetime
) -> tuple[Batch, batch.BatchHeader, Parts]:
    """Compute a new batch's ids and summary metrics, and write the excluded rows report."""
    run_date = run_time.date()
    snapshot = store.read(SNAPSHOT)

    def write_excluded_rows() -> tuple[Parts, int]:
        parts = store.write(EXCLUDED, diff.excluded_rows(snapshot))
        return parts, store.read_parts(EXCLUDED, parts).count()

    metrics, next_ids, freshness, (excluded_parts, excluded_count) = run_concurrently(
        store.spark,
        lambda: batch.summarize_batch(batch_df, run_date).first().asDict(),
        lambda: _get_next_sequence_numbers(store, run_date),
        lambda: checks.snapshot_freshness(snapshot, run_date).first(),
        write_excluded_rows,
    )
    header = batch.BatchHeader(
        batch_id=next_ids.batch_id,
        submission_date=run_date,
        cycle_start=metrics["cycle_start"],
        cycle_end=metrics["cycle_end"],
        delta_start=metrics.pop("delta_start"),
        delta_end=metrics.pop("delta_end"),
    )
    record = metrics | {
        "audit_id": next_ids.audit_id,
        "batch_id": next_ids.batch_id,
        "submission_date": run_date,
        "staging_rows": freshness.total_rows,
        "started_at": run_time,
        "status": "PENDING",
    }
    new_batch = Batch(record, freshness.is_fresh, excluded_count, store.parts(STATE))
    _log_preview(new_batch, freshness)
    return new_batch, header, excluded_parts


def _get_next_sequence_numbers(store: Store, run_date: date) -> Row:
    return audit.get_next_ids(store.read(AUDIT), store.read(CONTROL), run_date).first()


def _write_counter(store: Store, run_time: datetime, batch_id: str) -> Parts:
    counter = {
        "last_batch_date": run_time.date(),
        "last_batch_seq": int(batch_id.rpartition("_")[2]),
        "updated_at": run_time,
    }
    return store.write(CONTROL, CONTROL.one_row(store.spark, counter))


def _log_preview(new_batch: Batch, freshness: Row) -> None:
    logger.info(
        "%s has %d rows to send", new_batch.batch_id, new_batch.record["preview_rows"]
    )
    if new_batch.is_fresh:
        logger.info("the snapshot is fresh: refreshed at %s", freshness.last_refresh)
    else:
        logger.warning("the snapshot is stale: refreshed at %s", freshness.last_refresh)
    if new_batch.excluded_rows:
        logger.warning(
            "%d snapshot rows lack part of their key", new_batch.excluded_rows
        )
