"""Installation setup: table creation, initial load and reconciliation views."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from counterfoil.operators import diff, history
from counterfoil.session import run_concurrently
from counterfoil.sources.ledger import (
    AUDIT,
    AUDIT_EXTRACT,
    CONTROL,
    INSTALLATION_TABLES,
    SNAPSHOT,
    STATE,
    SUBMISSIONS,
)
from counterfoil.sources.store import Parts, Store
from counterfoil.sources.tables import Table

# Views used by the finance team: view name -> (builder function, source tables).
VIEWS = {
    "batch_summary": (history.batch_summary, [SUBMISSIONS]),
    "corrections_detail": (history.corrections_detail, [SUBMISSIONS]),
    "reversals_history": (history.reversals_history, [SUBMISSIONS]),
    "period_totals": (history.period_totals, [SUBMISSIONS]),
    "pending_changes": (diff.pending_changes, [SNAPSHOT, STATE]),
    "outbound_entries": (history.outbound_entries, [SUBMISSIONS]),
}


def create_stores(store: Store, run_time: datetime) -> None:
    """Create the empty tables and initialise the batch counter, preserving any existing data."""
    if store.parts(CONTROL):
        return
    counter = {
        "last_batch_date": run_time.date(),
        "last_batch_seq": 0,
        "updated_at": run_time,
    }
    tables = {table: store.parts(table) for table in INSTALLATION_TABLES}
    store.publish(
        tables | {CONTROL: store.write(CONTROL, CONTROL.one_row(store.spark, counter))}
    )


def load_installation(store: Store, export_dir: str) -> None:
    """Atomically copy an exported installation into the tables that are still empty.

    A missing column, a type mismatch or a null in a required column fails the entire load.
    """

    def load_table(table: Table) -> Parts:
        extract = AUDIT_EXTRACT if table is AUDIT else table
        extract.check(store.spark, export_dir)
        return store.write(table, extract.read(store.spark, export_dir))

    empty_tables = [table for table in INSTALLATION_TABLES if not store.parts(table)]
    if empty_tables:
        parts = run_concurrently(
            store.spark, *(partial(load_table, table) for table in empty_tables)
        )
        store.publish(dict(zip(empty_tables, parts)))


def link_installation(store: Store, export_dir: str) -> None:
    """Initialise the tables that are still empty by referencing an export in place.

    The export is not copied, validated or modified, and must remain at its current path.
    """
    empty_tables = [table for table in INSTALLATION_TABLES if not store.parts(table)]
    store.publish({table: store.link(table.path(export_dir)) for table in empty_tables})


def publish_views(store: Store, prefix: str = "") -> list[str]:
    """Register the six temporary views for `spark.sql`, and return their names.

    The views refresh automatically. Commits by this process are visible immediately; commits by
    other processes become visible when this process opens or reloads the store.
    """
    registered_parts = {}

    def refresh_views(current_store: Store) -> None:
        for name, (build_view, tables) in VIEWS.items():
            source_parts = [current_store.parts(table) for table in tables]
            if registered_parts.get(name) != source_parts:
                build_view(*map(current_store.read, tables)).createOrReplaceTempView(
                    prefix + name
                )
                registered_parts[name] = source_parts

    store.follow(f"{prefix}views", refresh_views)
    return [prefix + name for name in VIEWS]


def build_inventory(store: Store) -> DataFrame:
    """Publish the views, and list the tables and views with their row counts."""

    def count_rows(name: str, kind: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS object_name",
            f"'{kind}' AS object_kind",
            "count(*) AS row_count",
        )

    inventory = count_rows(CONTROL.name, "table", store.read(CONTROL))
    for table in INSTALLATION_TABLES:
        inventory = inventory.union(count_rows(table.name, "table", store.read(table)))
    for name in publish_views(store):
        inventory = inventory.union(count_rows(name, "view", store.spark.table(name)))
    return inventory
