"""Queries that run a write job against a sandbox store and read back the result."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterfoil.functions.amounts import total
from counterfoil.operators.audit import get_next_ids
from counterfoil.operators.batch import DEFAULT_DELTA_RULE, sort_for_listing
from counterfoil.operators.history import get_latest_batch_id
from counterfoil.plans import commit, cycle, log, outbox, preview, refresh, setup
from counterfoil.plans.backfill import backfill
from counterfoil.queries.reports import run_report
from counterfoil.queries.trial import (
    RUN_DATE,
    RUN_TIME,
    create_empty_store,
    create_sandbox_store,
)
from counterfoil.sources.billing import read_checked_billing
from counterfoil.sources.ledger import (
    AUDIT,
    CONTROL,
    JOURNAL_COLUMNS,
    OUTBOX,
    PREVIEW,
    SNAPSHOT,
    STATE,
    SUBMISSIONS,
)
from counterfoil.sources.store import Store

QUARTER_START_DATES = (
    *(date(2025, month, 1) for month in (1, 4, 7, 10)),
    date(2026, 1, 1),
)

# Reports that reflect a commit, mapped to the SQL expression summed for each control total.
_CONTROL_AMOUNTS = {
    "batch_summary": "total_dr",
    "corrections_detail": "restated_dr",
    "reversals_history": "reversal_dr",
    "period_totals": "gross_dr",
    "pending_changes": "delta_dr",
    "outbound_entries": "dr",
    "trial_balance": "closing_balance",
    "sent_vs_state": "difference",
    "pending_totals": "IF(startswith(source, 'Difference'), total_dr, 0)",
    "batch_detail": "dr",
    "snapshot_freshness": "CAST(is_fresh AS INT)",
}
_VIEW_PREFIX = "trial_"


def ledger_store_setup(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Create the tables and views, load an exported installation, and return their row counts."""
    store = create_empty_store(spark)
    setup.create_stores(store, run_time)
    setup.load_installation(store, data_dir)
    return setup.build_inventory(store)


def snapshot_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replace the stored snapshot with a recomputed journal and return the new snapshot."""
    store = create_empty_store(spark)
    store.publish({SNAPSHOT: store.link(SNAPSHOT.path(data_dir))})
    refresh.refresh_snapshot(store, read_checked_billing(spark, data_dir), run_time)
    return store.read(SNAPSHOT)


def excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the snapshot rows that cannot be sent, so their amounts remain visible."""
    return refresh.report_excluded(create_sandbox_store(spark, data_dir))


def next_batch_id(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Allocate the next batch id for the run date and read it back from the stored counter."""
    store = create_sandbox_store(spark, data_dir)
    preview.allocate_batch_id(store, run_time)
    return preview.get_last_allocation(store)


def batch_preview(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    delta_rule: str = DEFAULT_DELTA_RULE,
) -> DataFrame:
    """Compute and stage the next batch, and return its rows for approval."""
    store = create_sandbox_store(spark, data_dir)
    preview.preview_batch(store, run_time, delta_rule)
    return sort_for_listing(store.read(PREVIEW).selectExpr(*SUBMISSIONS.columns))


def batch_preview_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next batch with each correction as one net amount, which avoids misstatement."""
    return batch_preview(spark, data_dir, delta_rule="net")


def batch_commit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Preview and commit the next batch, then return the full submission log."""
    store, _ = _commit_in_sandbox(spark, data_dir, run_time)
    return store.read(SUBMISSIONS)


def batch_audit_record(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Commit the next batch and return its counts, totals and status from the audit log."""
    store, batch = _commit_in_sandbox(spark, data_dir, run_time)
    return _read_audit_record(store, batch).drop("audit_id", "error_message")


def post_commit_verify(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Commit and verify the next batch, then return the submission log totals per account."""
    store, _ = _commit_in_sandbox(spark, data_dir, run_time)
    return commit.verify_commit(store).account_totals


def batch_auto_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run a batch unattended and return its audit record: COMMITTED, or SKIPPED with a reason."""
    store = create_sandbox_store(spark, data_dir)
    return _read_audit_record(store, cycle.run_unattended(store, run_time))


def batch_force_commit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run a batch, force-commit it if skipped and non-empty, and return its audit record."""
    store = create_sandbox_store(spark, data_dir)
    batch = cycle.run_unattended(store, run_time)
    if batch.status == "SKIPPED" and not batch.is_empty:
        commit.force_commit(store, batch.batch_id, run_time)
    return _read_audit_record(store, batch)


def refresh_and_submit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full cycle from billing records to a committed batch and return the outbound rows."""
    billing = read_checked_billing(spark, data_dir)
    return cycle.refresh_and_submit(
        create_sandbox_store(spark, data_dir), billing, run_time
    )


def late_correction_run(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2025, 10, 6), RUN_DATE),
) -> DataFrame:
    """Run an initial batch, then one for late and withdrawn billing records, and return the log."""
    store = _create_installation(spark, run_dates)
    backfill(store, read_checked_billing(spark, data_dir), run_dates)
    return store.read(SUBMISSIONS)


def quarterly_backfill(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = QUARTER_START_DATES
) -> DataFrame:
    """Backfill a new installation quarter by quarter and return a summary of each run."""
    store = _create_installation(spark, run_dates)
    return backfill(store, read_checked_billing(spark, data_dir), run_dates)


def state_rebuild(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the state table from the full submission log and return the stored result."""
    store = create_empty_store(spark)
    store.publish({SUBMISSIONS: store.link(SUBMISSIONS.path(data_dir))})
    log.rebuild_state(store, run_time)
    return store.read(STATE)


def state_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the latest logged batch into the state table and return the stored result."""
    store = create_sandbox_store(spark, data_dir)
    batch_id = get_latest_batch_id(store.read(SUBMISSIONS))
    if batch_id is not None:
        log.merge_batch(store, batch_id, run_time)
    return store.read(STATE)


def batch_outbox(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Write a batch (the latest by default) to the outbox and return the stored rows."""
    store = create_sandbox_store(spark, data_dir)
    if batch_id is None:
        batch_id = get_latest_batch_id(store.read(SUBMISSIONS))
    if batch_id is not None:
        outbox.write_upload(store, batch_id)
    return store.read(OUTBOX).selectExpr(
        "batch_id",
        "row_type",
        *JOURNAL_COLUMNS,
        "reference_batch_id",
        "correction_period",
    )


def outbox_mark_sent(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    batch_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Queue the log, mark batches sent (default: prior years), retry, and return upload status."""
    store = create_empty_store(spark)
    submissions = SUBMISSIONS.read(spark, data_dir)
    outbox.queue_rows(store, submissions)
    if batch_ids is None:
        batch_ids = outbox.list_queued_batches_before(store, date(run_time.year, 1, 1))
    outbox.mark_sent(store, batch_ids, run_time)
    outbox.queue_rows(store, submissions)
    return outbox.get_upload_status(store)


def live_store_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return row counts and control totals of eleven reports before a commit and the day after."""
    store = create_sandbox_store(spark, data_dir)
    today = run_time.date()
    setup.publish_views(store, _VIEW_PREFIX)
    batch_id = (
        get_next_ids(store.read(AUDIT), store.read(CONTROL), today).first().batch_id
    )
    before = _compute_report_totals(store, "before", batch_id, today)
    preview.preview_batch(store, run_time)
    commit.commit_batch(store, run_time)
    return before.union(
        _compute_report_totals(store, "after", batch_id, today + timedelta(days=1))
    )


def _compute_report_totals(
    store: Store, stage: str, batch_id: str, run_date: date
) -> DataFrame:
    params = {
        "batch_detail": {"batch_id": batch_id},
        "snapshot_freshness": {"run_date": run_date},
    }

    def summarize_report(name: str) -> DataFrame:
        if name in setup.VIEWS:
            report_df = store.spark.table(_VIEW_PREFIX + name)
        else:
            report_df = run_report(store, name, **params.get(name, {}))
        return report_df.selectExpr(
            f"'{stage}' AS stage",
            f"'{name}' AS report_name",
            "count(*) AS row_count",
            f"{total(_CONTROL_AMOUNTS[name])} AS control_total",
        )

    return reduce(DataFrame.union, map(summarize_report, _CONTROL_AMOUNTS))


def _commit_in_sandbox(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> tuple[Store, preview.Batch]:
    store = create_sandbox_store(spark, data_dir)
    batch = preview.preview_batch(store, run_time)
    commit.commit_batch(store, run_time)
    return store, batch


def _create_installation(spark: SparkSession, run_dates: Sequence[date]) -> Store:
    store = create_empty_store(spark)
    setup.create_stores(store, datetime.combine(min(run_dates), time.min))
    return store


def _read_audit_record(store: Store, batch: preview.Batch) -> DataFrame:
    return store.read(AUDIT).where(F.col("audit_id") == batch.record["audit_id"])
