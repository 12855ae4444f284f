"""Incrementally aggregate weekly revenue and tax totals from a stream of recognitions."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from counterfoil.functions.expressions import aliased_columns
from counterfoil.functions.money import RECEIVABLE, REVENUE, TAX
from counterfoil.operators.events import (
    ACCOUNTABLE_ENTITY_EXPRS,
    Lookups,
    filter_active_recognitions,
    recognition_events,
    with_week_bounds,
)
from counterfoil.operators.partitioning import fits_broadcast
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.session import run_concurrently
from counterfoil.sources.billing import Billing
from counterfoil.sources.files import materialize, scratch_table
from counterfoil.sources.store import Parts, Store
from counterfoil.sources.tables import Table
from counterfoil.streaming.runner import start_update_stream

_GRAIN = {
    "week_start_date": "date",
    "city_id": "bigint",
    "vertical": "string",
    "cycle_type": "string",
}
_AMOUNTS = {"revenue_total": REVENUE, "tax_total": TAX, "receivable_total": RECEIVABLE}

WEEKLY_TOTALS = Table(
    "weekly_totals",
    {**_GRAIN, "event_count": "bigint", **dict.fromkeys(_AMOUNTS, "decimal(28,2)")},
)


def start_weekly_totals(
    recognitions: DataFrame,
    billing: Billing,
    store: Store,
    rules: JournalRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of recognitions into `WEEKLY_TOTALS`, accepting arbitrarily late data.

    Entity and settlement lookups are built from `billing` and materialized once at startup.
    """
    lazy_lookups = Lookups.of(billing, rules, weighted=True)
    entities, exits = run_concurrently(
        store.spark,
        lambda: materialize(lazy_lookups.entities, "entities"),
        lambda: materialize(lazy_lookups.exits, "exits"),
    )
    lookups = replace(lazy_lookups, entities=entities, exits=exits)

    def update_totals(micro_batch: DataFrame) -> dict[Table, Parts]:
        with scratch_table(
            micro_batch.selectExpr(*ACCOUNTABLE_ENTITY_EXPRS).distinct(), "billed"
        ) as entity_keys:
            events = recognition_events(
                micro_batch, _prune_lookups(lookups, entity_keys), rules
            )
            totals = add_events(store.read(WEEKLY_TOTALS), events)
            return {WEEKLY_TOTALS: store.write(WEEKLY_TOTALS, totals)}

    active_df = filter_active_recognitions(recognitions, rules).drop(
        "created_at", "updated_at"
    )
    return start_update_stream(active_df, store, update_totals, every)


def _prune_lookups(lookups: Lookups, entity_keys: DataFrame) -> Lookups:
    """Filter the lookups to `entity_keys` if the keys are small enough to broadcast.

    This avoids shuffling lookup rows for entities that are not in the micro-batch.
    """
    if not fits_broadcast(entity_keys):
        return lookups
    entities, exits = (
        lookup_df.join(F.broadcast(entity_keys), entity_keys.columns, "left_semi")
        for lookup_df in (lookups.entities, lookups.exits)
    )
    return replace(lookups, entities=entities, exits=exits)


def add_events(totals: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate `events` into the existing weekly totals."""
    increments_df = with_week_bounds(events).selectExpr(
        *_GRAIN,
        "weight AS event_count",
        *(
            f"CAST({expr} * weight AS DECIMAL(28, 2)) AS {name}"
            for name, expr in _AMOUNTS.items()
        ),
    )
    sum_exprs = {name: f"sum({name})" for name in ("event_count", *_AMOUNTS)}
    return (
        totals.unionByName(increments_df)
        .groupBy(*_GRAIN)
        .agg(*aliased_columns(**sum_exprs))
    )
