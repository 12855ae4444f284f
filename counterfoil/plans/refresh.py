"""Daily snapshot refresh."""

from datetime import datetime

from pyspark.sql import DataFrame

from counterfoil.operators import diff
from counterfoil.operators.journal import build_journal
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.sources.billing import Billing
from counterfoil.sources.ledger import EXCLUDED, SNAPSHOT
from counterfoil.sources.store import Store


def refresh_snapshot(
    store: Store,
    billing: Billing,
    run_time: datetime,
    rules: JournalRules = DEFAULT_RULES,
) -> None:
    """Build the journal from `billing`, and replace the snapshot once the write completes."""
    journal = build_journal(billing, rules).selectExpr(
        "*", f"TIMESTAMP_NTZ '{run_time}' AS refreshed_at"
    )
    store.publish({SNAPSHOT: store.write(SNAPSHOT, journal)})


def report_excluded(store: Store) -> DataFrame:
    """Write the snapshot rows that can't be sent to the excluded rows table, and return it."""
    store.publish(
        {EXCLUDED: store.write(EXCLUDED, diff.excluded_rows(store.read(SNAPSHOT)))}
    )
    return store.read(EXCLUDED)
