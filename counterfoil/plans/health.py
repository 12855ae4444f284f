"""Read-only health checks that are safe to run at any time."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from counterfoil.model import BALANCE_TOLERANCE
from counterfoil.operators import audit, checks, reconcile
from counterfoil.session import run_concurrently
from counterfoil.sources.ledger import AUDIT, SNAPSHOT, STATE, SUBMISSIONS
from counterfoil.sources.store import Store


def find_violations(store: Store, run_date: date) -> dict[str, DataFrame]:
    """Return the failing rows, keyed by check name. A healthy store has none."""
    snapshot = store.read(SNAPSHOT)
    state = store.read(STATE)
    audit_log = store.read(AUDIT)
    cycle_balances = checks.summarize_state_by_cycle(state)
    return {
        "snapshot_freshness": checks.snapshot_freshness(snapshot, run_date).where(
            "NOT is_fresh"
        ),
        "snapshot_unbalanced": checks.find_snapshot_imbalances(snapshot),
        "snapshot_null_codes": checks.snapshot_null_codes(snapshot),
        "state_balance_by_cycle": cycle_balances.where(
            f"imbalance > {BALANCE_TOLERANCE}"
        ),
        "failed_or_stuck_batches": audit.failed_or_stuck_runs(audit_log),
        "unbalanced_committed_batches": audit.unbalanced_commits(audit_log),
        "state_history_drift": reconcile.state_history_drift(
            store.read(SUBMISSIONS), state
        ),
    }


def check_health(store: Store, run_date: date, report_folder: str) -> DataFrame:
    """Write violations to a new `report_folder/<check>` and return pass/fail results per check."""

    def write_report(check_name: str, violations_df: DataFrame) -> DataFrame:
        path = f"{report_folder}/{check_name}"
        violations_df.write.parquet(path)
        report_df = store.spark.read.schema(violations_df.schema).parquet(path)
        return report_df.selectExpr(
            f"'{check_name}' AS check_name", "count(*) AS findings"
        )

    tasks = (
        partial(write_report, *item)
        for item in find_violations(store, run_date).items()
    )
    counts = reduce(DataFrame.union, run_concurrently(store.spark, *tasks))
    return counts.selectExpr("*", "findings = 0 AS passed")
