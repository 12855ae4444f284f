"""Commit the open batch, recover an interrupted commit, and verify the result."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row

from counterfoil.model import IS_SENT
from counterfoil.operators import audit, history, state
from counterfoil.plans.log import read_logged_batch, list_merged_batches, with_new_part
from counterfoil.plans.preview import Batch, BatchError, close_batch, get_open_batch
from counterfoil.session import run_concurrently
from counterfoil.sources.ledger import AUDIT, OUTBOX, PREVIEW, STATE, SUBMISSIONS
from counterfoil.sources.store import ConcurrentModificationError, Store

logger = logging.getLogger(__name__)


class Commit:
    """A transaction that writes the open batch to the log, the state and the outbox.

    The IN_PROGRESS status acts as a lock against concurrent commits. The batch is invisible to
    readers until `finish` publishes all tables atomically, so a rollback has nothing to undo.
    """

    def __init__(self, store: Store, batch: Batch, run_time: datetime) -> None:
        self._store = store
        self._run_time = run_time
        self.batch = batch

    @classmethod
    def begin(cls, store: Store, batch: Batch, run_time: datetime) -> "Commit":
        """Acquire the lock. Any previous lock holder fails at its next step."""
        started_batch = batch.updated(status="IN_PROGRESS", committed_at=run_time)
        locked_batch = replace(started_batch, lock=uuid.uuid4().hex)
        locked_batch.keep_open(store, {AUDIT: locked_batch.write_audit(store)})
        return cls(store, locked_batch, run_time)

    def run(self) -> Batch:
        """Run the remaining steps, rolling back on error, and return the committed batch."""
        with self.rollback_on_error():
            self.prepare_log_rows()
            self.finish()
        return self.batch

    def prepare_log_rows(self) -> None:
        """Stage the preview rows missing from the log, unless an earlier attempt already did.

        Usually the log has no rows for the batch, so the preview files are reused unchanged.
        """
        self._check_lock()
        if self.batch.log_rows is not None:
            return
        store, record = self._store, self.batch.record
        logged_rows = read_logged_batch(store, self.batch.batch_id)
        if logged_rows.isEmpty():
            parts = store.parts(PREVIEW)
            added_count = record["preview_rows"] + record["restatement_rows"]
        else:
            unlogged_rows = history.find_unlogged_rows(store.read(PREVIEW), logged_rows)
            parts = store.write(SUBMISSIONS, unlogged_rows, self.batch.batch_id)
            added_count = store.read_parts(SUBMISSIONS, parts).count()
        self.batch = replace(
            self.batch.updated(committed_rows=added_count), log_rows=parts
        )
        self.batch.keep_open(store, {})

    def finish(self) -> None:
        """Merge the state and publish it with the log rows, outbox rows and final audit record."""
        self._check_lock()
        store = self._store
        batch = self.batch.updated(status="COMMITTED")
        if store.parts(STATE) != batch.compared_state:
            raise BatchError(
                f"the state has changed since {batch.batch_id} was previewed"
            )
        preview = store.read(PREVIEW)
        state_parts, outbox_parts, audit_parts = run_concurrently(
            store.spark,
            lambda: store.write(
                STATE, state.merge_preview(store.read(STATE), preview, self._run_time)
            ),
            lambda: store.write(OUTBOX, preview.where(IS_SENT), batch.batch_id),
            lambda: batch.write_audit(store),
        )
        tables = {
            SUBMISSIONS: with_new_part(store, batch.log_rows),
            STATE: state_parts,
            OUTBOX: store.parts(OUTBOX) | outbox_parts,
            AUDIT: audit_parts,
        }
        close_batch(
            store, tables, merged_batches=[*list_merged_batches(store), batch.batch_id]
        )
        self.batch = batch
        logger.info(
            "%s committed: %d rows logged",
            batch.batch_id,
            batch.record["committed_rows"],
        )

    @contextmanager
    def rollback_on_error(self) -> Iterator[None]:
        """Roll back and re-raise if the block raises an exception."""
        try:
            yield
        except Exception as error:
            self._check_lock()
            roll_back(self._store, self._run_time, str(error) or type(error).__name__)
            raise

    def _check_lock(self) -> None:
        self._store.reload()
        open_batch = get_open_batch(self._store)
        if open_batch is None or open_batch.lock != self.batch.lock:
            raise ConcurrentModificationError(
                f"another job has taken over {self.batch.batch_id}"
            )


def commit_batch(store: Store, run_time: datetime) -> Batch | None:
    """Commit the preview exactly as stored and return the batch, or None if no batch is open."""
    batch = get_open_batch(store)
    if batch is None:
        return None
    if batch.status != "PENDING":
        hint = (
            "force its commit"
            if batch.status == "SKIPPED"
            else "resume it or roll it back"
        )
        raise BatchError(f"{batch.batch_id} is {batch.status}; {hint}")
    return Commit.begin(store, batch, run_time).run()


def resume_commit(store: Store, run_time: datetime) -> Batch | None:
    """Resume an interrupted commit under its original batch id, or return None if there is none."""
    batch = get_open_batch(store)
    if batch is None or batch.status != "IN_PROGRESS":
        return None
    return Commit.begin(store, batch, run_time).run()


def force_commit(store: Store, batch_id: str, run_time: datetime) -> Batch:
    """Commit a batch skipped by an unattended run, keeping the skip reason in its audit record."""
    batch = get_open_batch(store)
    if batch is None or (batch.batch_id, batch.status) != (batch_id, "SKIPPED"):
        raise BatchError(
            f"{batch_id} is not a skipped batch whose preview is still stored"
        )
    reason = f"forced although {batch.record['error_message']}"
    return Commit.begin(store, batch.updated(error_message=reason), run_time).run()


def roll_back(store: Store, run_time: datetime, reason: str) -> None:
    """Mark the open batch FAILED and discard its preview. The log and state were never modified."""
    batch = get_open_batch(store)
    if batch is None:
        raise BatchError("no batch is open")
    failed_batch = batch.updated(
        status="FAILED",
        committed_rows=None,
        committed_at=run_time,
        error_message=reason,
    )
    close_batch(store, {AUDIT: failed_batch.write_audit(store)})
    logger.warning(
        "%s rolled back: %s", batch.batch_id, failed_batch.record["error_message"]
    )


@dataclass(frozen=True)
class VerificationReport:
    """Account totals, state balance and recent runs for post-commit review."""

    account_totals: DataFrame
    state_balance: Row
    newest_runs: list[Row]


def verify_commit(store: Store) -> VerificationReport:
    """Report the log totals per account, the state balance and the five most recent runs."""
    store.reload()
    balance, runs = run_concurrently(
        store.spark,
        state.compute_state_balance(store.read(STATE)).first,
        audit.recent_runs(store.read(AUDIT), count=5).collect,
    )
    logger.info("state: %s", balance.asDict())
    for run in runs:
        logger.info("audit record %d: %s is %s", run.audit_id, run.batch_id, run.status)
    return VerificationReport(
        history.account_totals(store.read(SUBMISSIONS)), balance, runs
    )
