"""Backfill runs for past dates in chronological order."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from counterfoil.functions.amounts import count_row_type, debit_credit_totals, total
from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import IS_SENT
from counterfoil.operators.audit import batch_id_prefix, last_commit_date
from counterfoil.operators.batch import DEFAULT_DELTA_RULE
from counterfoil.operators.journal import build_past_journals
from counterfoil.plans.commit import commit_batch, resume_commit
from counterfoil.plans.log import list_merged_batches
from counterfoil.plans.preview import BatchError, get_open_batch, preview_batch
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.sources.billing import Billing
from counterfoil.sources.ledger import AUDIT, SNAPSHOT, STATE, SUBMISSIONS
from counterfoil.sources.store import Parts, Store
from counterfoil.sources.tables import Table

# Summary of each completed run's sent rows and resulting state, partitioned by run date.
BACKFILL_RUNS = Table(
    "backfill_runs",
    {
        "run_date": "date",
        "original_rows": "bigint",
        "reversal_rows": "bigint",
        "correction_delta_rows": "bigint",
        "total_dr": "decimal(28,4)",
        "total_cr": "decimal(28,4)",
        "state_rows": "bigint",
        "state_dr": "decimal(28,4)",
        "state_cr": "decimal(28,4)",
    },
)


def backfill(
    store: Store,
    billing: Billing,
    run_dates: Sequence[date],
    rules: JournalRules = DEFAULT_RULES,
    delta_rule: str = DEFAULT_DELTA_RULE,
) -> DataFrame:
    """Refresh and commit as of the start of each date, and return one summary row per run.

    All snapshots are built in a single pass over billing. Batches are then built in date order,
    each against the state committed by the previous one. A rerun resumes from the first incomplete
    date. Pending dates earlier than an already committed batch raise `BatchError`.
    """
    completed_dates = [
        date.fromisoformat(label) for label in store.parts(BACKFILL_RUNS)
    ]
    pending_dates = sorted(set(run_dates) - set(completed_dates))
    if pending_dates:
        high_watermark = max(
            [*completed_dates, last_commit_date(store.read(AUDIT)) or date.min]
        )
        if pending_dates[0] < high_watermark:
            raise BatchError(
                f"a run for {pending_dates[0]} would undo the one of {high_watermark}"
            )
        journals = build_past_journals(billing, pending_dates, rules)
        snapshots = store.write_split(
            SNAPSHOT,
            journals.selectExpr("*", "CAST(run_date AS TIMESTAMP_NTZ) AS refreshed_at"),
            label="CAST(refreshed_at AS DATE)",
        )
        for run_date in pending_dates:
            snapshot = {
                label: folder
                for label, folder in snapshots.items()
                if label == str(run_date)
            }
            _backfill_day(store, run_date, snapshot, delta_rule)
    return store.read(BACKFILL_RUNS, map(str, run_dates))


def _backfill_day(
    store: Store, run_date: date, snapshot: Parts, delta_rule: str
) -> None:
    """Backfill one date, skipping steps that an interrupted job already completed."""
    run_time = datetime.combine(run_date, time.min)
    resume_commit(store, run_time)
    if not _list_batches_for_day(store, run_date):
        open_batch = get_open_batch(store)
        if open_batch is None or not open_batch.batch_id.startswith(
            batch_id_prefix(run_date)
        ):
            store.publish({SNAPSHOT: snapshot})
            preview_batch(store, run_time, delta_rule)
        commit_batch(store, run_time)
    summary = _summarize_run(
        run_date,
        store.read(SUBMISSIONS, _list_batches_for_day(store, run_date)),
        store.read(STATE),
    )
    summary_parts = store.write(BACKFILL_RUNS, summary, str(run_date))
    store.publish({BACKFILL_RUNS: store.parts(BACKFILL_RUNS) | summary_parts})


def _list_batches_for_day(store: Store, run_date: date) -> list[str]:
    return [
        batch_id
        for batch_id in list_merged_batches(store)
        if batch_id.startswith(batch_id_prefix(run_date))
    ]


def _summarize_run(run_date: date, log_rows: DataFrame, state: DataFrame) -> DataFrame:
    amounts = log_rows.selectExpr("row_type", "dr", "cr").unionByName(
        state.selectExpr("cum_dr", "cum_cr"), allowMissingColumns=True
    )
    return amounts.agg(
        *aliased_columns(
            run_date=f"DATE '{run_date}'",
            original_rows=count_row_type("ORIGINAL"),
            reversal_rows=count_row_type("REVERSAL"),
            correction_delta_rows=count_row_type("CORRECTION_DELTA"),
            **debit_credit_totals(where=IS_SENT),
            state_rows="count(cum_dr)",
            state_dr=total("cum_dr"),
            state_cr=total("cum_cr"),
        )
    )
