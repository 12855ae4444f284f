"""Health checks on the snapshot, the state and the audit log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators import audit, batch, checks, diff, reconcile
from counterfoil.plans.health import check_health
from counterfoil.queries.trial import RUN_DATE, create_sandbox_store
from counterfoil.session import work_folder
from counterfoil.sources.books import Books, read_books
from counterfoil.sources.ledger import AUDIT, CONTROL, SNAPSHOT, STATE, SUBMISSIONS
from counterfoil.sources.store import Store


def health_check_report(
    spark: SparkSession,
    books: Books,
    run_date: date = RUN_DATE,
    report_folder: str | None = None,
) -> DataFrame:
    """Return a pass/fail result per health check, and write failing rows to `report_folder`."""
    report_folder = report_folder or work_folder(spark, "health")
    store = books if isinstance(books, Store) else create_sandbox_store(spark, books)
    return check_health(store, run_date, report_folder)


def snapshot_freshness(
    spark: SparkSession, books: Books, run_date: date = RUN_DATE
) -> DataFrame:
    """Whether the snapshot was refreshed on the run date."""
    return checks.snapshot_freshness(read_books(spark, books, SNAPSHOT), run_date)


def snapshot_breakdown(spark: SparkSession, books: Books) -> DataFrame:
    """Summarise the snapshot's row counts, totals and imbalance by cycle type and vertical."""
    return checks.summarize_snapshot(read_books(spark, books, SNAPSHOT))


def snapshot_unbalanced(spark: SparkSession, books: Books) -> DataFrame:
    """Find the cities, periods and cycle types whose debits and credits don't balance."""
    return checks.find_snapshot_imbalances(read_books(spark, books, SNAPSHOT))


def snapshot_null_codes(spark: SparkSession, books: Books) -> DataFrame:
    """Return the count and amounts of snapshot rows with a null account code."""
    return checks.snapshot_null_codes(read_books(spark, books, SNAPSHOT))


def snapshot_latest_rows(spark: SparkSession, books: Books) -> DataFrame:
    """Return the latest 200 snapshot rows for spot checks."""
    return checks.get_latest_snapshot_rows(read_books(spark, books, SNAPSHOT))


def state_coverage(spark: SparkSession, books: Books) -> DataFrame:
    """Summarise the state table's size, coverage and overall balance."""
    return checks.summarize_state_coverage(read_books(spark, books, STATE))


def state_balance_by_cycle(spark: SparkSession, books: Books) -> DataFrame:
    """Check whether the state balances within each cycle type."""
    return checks.summarize_state_by_cycle(read_books(spark, books, STATE))


def state_history_drift(spark: SparkSession, books: Books) -> DataFrame:
    """Find keys whose amount in the state differs from their latest amount in the log."""
    return reconcile.state_history_drift(
        read_books(spark, books, SUBMISSIONS), read_books(spark, books, STATE)
    )


def sent_vs_state(spark: SparkSession, books: Books) -> DataFrame:
    """Find mismatches between the state and the net amounts sent to the ledger."""
    return reconcile.sent_vs_state(
        read_books(spark, books, SUBMISSIONS), read_books(spark, books, STATE)
    )


def audit_vs_log(spark: SparkSession, books: Books) -> DataFrame:
    """Reconcile each batch's audit record with its row counts and totals in the submission log."""
    return reconcile.audit_vs_log(
        read_books(spark, books, AUDIT), read_books(spark, books, SUBMISSIONS)
    )


def duplicate_keys(spark: SparkSession, books: Books) -> DataFrame:
    """Find duplicate keys in the snapshot, the state and the submission log."""
    tables = (
        read_books(spark, books, table) for table in (SNAPSHOT, STATE, SUBMISSIONS)
    )
    return checks.find_duplicate_keys(*tables)


def negative_amounts(
    spark: SparkSession, books: Books, run_date: date = RUN_DATE
) -> DataFrame:
    """Find negative amounts in the snapshot, next batch or log; the external ledger rejects them."""
    snapshot, state, log, audit_log, counter = (
        read_books(spark, books, table)
        for table in (SNAPSHOT, STATE, SUBMISSIONS, AUDIT, CONTROL)
    )
    batch_id = (
        audit.get_next_ids(audit_log, counter, run_date).select("batch_id").scalar()
    )
    next_batch = batch.expand_changes(
        diff.get_changed_keys(snapshot, state)
    ).withColumn("batch_id", batch_id)
    return checks.negative_amounts(snapshot, next_batch, log)


def recent_batch_runs(spark: SparkSession, books: Books) -> DataFrame:
    """Return the latest ten batch attempts."""
    return audit.recent_runs(read_books(spark, books, AUDIT))


def failed_or_stuck_batches(spark: SparkSession, books: Books) -> DataFrame:
    """Find batch attempts that failed or never finished."""
    return audit.failed_or_stuck_runs(read_books(spark, books, AUDIT))


def unbalanced_committed_batches(spark: SparkSession, books: Books) -> DataFrame:
    """Find batches that were committed despite being unbalanced."""
    return audit.unbalanced_commits(read_books(spark, books, AUDIT))
