"""Historical reports on the submission log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators import batch, chains, history, reconcile, state
from counterfoil.sources.books import Books, read_books
from counterfoil.sources.ledger import SUBMISSIONS


def outbound_entries(spark: SparkSession, books: Books) -> DataFrame:
    """Return all entries sent to the external ledger, in its 14-column schema."""
    return history.outbound_entries(read_books(spark, books, SUBMISSIONS))


def outbox_totals(spark: SparkSession, books: Books) -> DataFrame:
    """Compute control totals by row type for the latest batch's upload."""
    log = read_books(spark, books, SUBMISSIONS)
    return batch.control_totals(
        history.filter_by_batch(log, history.get_latest_batch_id(log)), places=2
    )


def batch_detail(
    spark: SparkSession, books: Books, batch_id: str = "B_20260105_001"
) -> DataFrame:
    """Return all rows of one batch for auditing."""
    return history.batch_detail(read_books(spark, books, SUBMISSIONS), batch_id)


def batch_summary(spark: SparkSession, books: Books) -> DataFrame:
    """Return the row counts, totals and imbalance of every logged batch."""
    return history.batch_summary(read_books(spark, books, SUBMISSIONS))


def batch_breakdown(spark: SparkSession, books: Books) -> DataFrame:
    """Aggregate the full log by batch, row type, cycle type and vertical."""
    return history.get_batch_breakdown(read_books(spark, books, SUBMISSIONS))


def recent_batches(spark: SparkSession, books: Books) -> DataFrame:
    """Return the latest ten logged batches, with their row counts and sent totals."""
    return history.summarize_recent_batches(read_books(spark, books, SUBMISSIONS))


def history_by_row_type(spark: SparkSession, books: Books) -> DataFrame:
    """Summarise the full log by row type."""
    return history.summarize_by_row_type(read_books(spark, books, SUBMISSIONS))


def period_totals(
    spark: SparkSession,
    books: Books,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Compute gross, correction and reversal totals per period, vertical, city and cycle type."""
    log = read_books(spark, books, SUBMISSIONS)
    if since:
        log = log.where(f"start_date >= DATE '{since}'")
    if until:
        log = log.where(f"start_date <= DATE '{until}'")
    return history.period_totals(log)


def reversals_history(spark: SparkSession, books: Books) -> DataFrame:
    """Return all entries that were reversed because they no longer appeared in the journal."""
    return history.reversals_history(read_books(spark, books, SUBMISSIONS))


def corrections_detail(spark: SparkSession, books: Books) -> DataFrame:
    """Return each correction with its previous and corrected amounts."""
    return history.corrections_detail(read_books(spark, books, SUBMISSIONS))


def correction_chains(spark: SparkSession, books: Books) -> DataFrame:
    """Trace the lineage of each stated amount back to the batch that first sent its key."""
    return chains.correction_chains(read_books(spark, books, SUBMISSIONS))


def account_lifetime_balance(spark: SparkSession, books: Books) -> DataFrame:
    """Find accounts whose sent debits and credits differ over the full history."""
    return history.find_accounts_with_balance(read_books(spark, books, SUBMISSIONS))


def trial_balance(spark: SparkSession, books: Books) -> DataFrame:
    """Build a monthly trial balance per organization and account from all sent entries."""
    return reconcile.trial_balance(read_books(spark, books, SUBMISSIONS))


def state_timeline(spark: SparkSession, books: Books) -> DataFrame:
    """Compute the expected size and totals of the state after each batch."""
    return state.build_state_timeline(read_books(spark, books, SUBMISSIONS))
