"""Incrementally maintain the compact state table from log rows that may arrive out of order.

Alongside the state, the store keeps the rows of each key's latest batch, including reversals. That
is enough to detect duplicates, merge late-arriving rows of the same batch and ignore older batches.
Both tables are partitioned by week. A micro-batch recomputes only the keys it contains and rewrites
only their partitions; other rows in those partitions are copied unchanged.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from counterfoil.functions.periods import period_start
from counterfoil.model import CHANGES_STATE
from counterfoil.operators import state
from counterfoil.session import run_concurrently
from counterfoil.sources.files import scratch_table
from counterfoil.sources.ledger import STATE, SUBMISSIONS
from counterfoil.sources.store import Parts, Store
from counterfoil.sources.tables import Table
from counterfoil.streaming.runner import start_update_stream

LATEST_ROWS = Table("latest_rows", SUBMISSIONS.columns, SUBMISSIONS.required)

_WEEK_PARTITION_EXPR = f"CAST({period_start('start_date', 'week')} AS STRING)"


def start_state_merge_stream(
    submissions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Insert, update and delete keys in the store's state table as log rows arrive."""
    if store.parts(STATE) and not store.parts(LATEST_ROWS):
        raise ValueError(
            f"the state in {store.root} is kept by batches; use a store of its own"
        )
    if any("Q" in label for label in store.parts(LATEST_ROWS)):
        raise ValueError(
            f"{store.root} has folders by quarter; stream the log into a new store"
        )
    return start_update_stream(
        submissions.where(CHANGES_STATE),
        store,
        partial(_merge_micro_batch, store),
        every,
    )


def _merge_micro_batch(store: Store, arrived: DataFrame) -> dict[Table, Parts]:
    weeks = [
        week
        for (week,) in arrived.selectExpr(_WEEK_PARTITION_EXPR).distinct().collect()
    ]
    affected_df, unaffected_df = state.split_by_keys(
        store.read(LATEST_ROWS, weeks), arrived
    )

    def rewrite_partitions(table: Table, df: DataFrame) -> Parts:
        unchanged_parts = {
            week: folder
            for week, folder in store.parts(table).items()
            if week not in weeks
        }
        return unchanged_parts | store.write_split(
            table, df.hint("rebalance", "start_date"), _WEEK_PARTITION_EXPR
        )

    with scratch_table(
        state.get_latest_rows(arrived.unionByName(affected_df)), "latest-rows"
    ) as latest_df:
        state_df = state.merge_latest_rows(
            store.read(STATE, weeks), latest_df, datetime.now()
        )
        parts = run_concurrently(
            store.spark,
            partial(
                rewrite_partitions, LATEST_ROWS, latest_df.unionByName(unaffected_df)
            ),
            partial(rewrite_partitions, STATE, state_df),
        )
    return dict(zip((LATEST_ROWS, STATE), parts))
