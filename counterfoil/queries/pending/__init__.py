"""Read-only reports on the next batch. They do not allocate ids or persist data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators import batch, diff, reconcile
from counterfoil.queries.trial import RUN_DATE
from counterfoil.sources.books import Books, read_books
from counterfoil.sources.ledger import SNAPSHOT, STATE


def snapshot_collapse(spark: SparkSession, books: Books) -> DataFrame:
    """Aggregate the snapshot to one row per business key, as used in the diff against the state."""
    return diff.aggregate_snapshot_by_key(read_books(spark, books, SNAPSHOT))


def snapshot_state_diff(spark: SparkSession, books: Books) -> DataFrame:
    """Return each business key with its current amounts, last sent amounts and required action."""
    return diff.compare_snapshot_to_state(*_read_snapshot_and_state(spark, books)).drop(
        "first_created_at"
    )


def next_batch_actions(spark: SparkSession, books: Books) -> DataFrame:
    """Count the keys that the next batch would add, reverse, correct or leave unchanged."""
    return diff.count_keys_by_action(*_read_snapshot_and_state(spark, books))


def pending_changes(spark: SparkSession, books: Books) -> DataFrame:
    """Return each key that the next batch will change, with its signed delta."""
    return diff.pending_changes(*_read_snapshot_and_state(spark, books))


def pending_originals(spark: SparkSession, books: Books) -> DataFrame:
    """Return the snapshot rows whose keys are not yet in the state."""
    return diff.get_pending_originals(*_read_snapshot_and_state(spark, books))


def pending_reversals(spark: SparkSession, books: Books) -> DataFrame:
    """Return the state rows that are no longer in the snapshot and will be reversed."""
    return diff.get_pending_reversals(*_read_snapshot_and_state(spark, books))


def pending_corrections(spark: SparkSession, books: Books) -> DataFrame:
    """Return the keys whose amounts have changed since they were sent."""
    return diff.get_pending_corrections(*_read_snapshot_and_state(spark, books))


def pending_totals(spark: SparkSession, books: Books) -> DataFrame:
    """Compare snapshot and state totals to show the amounts still to be sent."""
    return reconcile.pending_totals(*_read_snapshot_and_state(spark, books))


def correction_deltas_net(spark: SparkSession, books: Books) -> DataFrame:
    """Return each pending correction's net amount and whether the standard rule misstates it."""
    return batch.net_corrections(snapshot_state_diff(spark, books))


def preview_summary(spark: SparkSession, books: Books) -> DataFrame:
    """Return the next batch's row count and control totals by outbound row type."""
    changes = diff.get_changed_keys(*_read_snapshot_and_state(spark, books))
    return batch.control_totals(batch.expand_changes(changes))


def next_batch_figures(
    spark: SparkSession, books: Books, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize the next batch's periods, size and balance without allocating a batch id."""
    changes = diff.get_changed_keys(*_read_snapshot_and_state(spark, books))
    return batch.summarize_batch(batch.expand_changes(changes), run_date)


def _read_snapshot_and_state(
    spark: SparkSession, books: Books
) -> tuple[DataFrame, DataFrame]:
    return read_books(spark, books, SNAPSHOT), read_books(spark, books, STATE)
