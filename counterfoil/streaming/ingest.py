"""Ingest recognitions exactly once and quarantine invalid records.

Duplicates can arrive arbitrarily late, so deduplication state can never expire. The target tables
serve as that state: each micro-batch is anti-joined against the existing ids in its id range.
Because ids are mostly increasing, Parquet min/max statistics skip nearly all older files.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from counterfoil.functions.money import with_money_columns
from counterfoil.sources.store import Parts, Store
from counterfoil.sources.tables import Table
from counterfoil.streaming.runner import start_update_stream

ACCEPTED = Table(
    "accepted_recognitions",
    {
        "id": "bigint",
        "city_id": "bigint",
        "accountable_entity_id": "bigint",
        "accountable_entity_type": "string",
        "state": "string",
        "start_date": "date",
        "taxable_amount": "decimal(18,2)",
        "post_tax_amount": "decimal(18,2)",
    },
)
QUARANTINE = Table(
    "rejected_recognitions",
    {**ACCEPTED.columns, "reject_reason": "string", "monetary_components": "string"},
)

# Both tables are written in a single pass, to sibling folders.
_INCOMING_RECOGNITIONS = Table("recognitions", QUARANTINE.columns, required=("id",))


def start_ingest(
    recognitions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of recognitions into the `ACCEPTED` and `QUARANTINE` tables."""
    input_columns = [
        name for name in QUARANTINE.columns if name in recognitions.columns
    ]
    return start_update_stream(
        recognitions.select(input_columns),
        store,
        partial(_write_micro_batch, store),
        every,
    )


def read_ingested_recognitions(store: Store) -> DataFrame:
    """Read all ingested recognitions; `reject_reason` is null for accepted rows."""
    rejected_df = store.read(QUARANTINE).drop("monetary_components")
    return store.read(ACCEPTED).unionByName(rejected_df, allowMissingColumns=True)


def validate_recognitions(recognitions: DataFrame) -> DataFrame:
    """Parse amounts and set `reject_reason` on invalid rows. Only those keep their raw JSON."""
    return (
        with_money_columns(recognitions)
        .selectExpr(
            "*",
            """CASE
                WHEN accountable_entity_id IS NULL OR accountable_entity_type IS NULL
                    THEN 'no_entity'
                WHEN start_date IS NULL THEN 'no_start_date'
                WHEN taxable_amount IS NULL OR post_tax_amount IS NULL THEN 'no_amount'
            END AS reject_reason""",
        )
        .selectExpr(
            *ACCEPTED.columns,
            "reject_reason",
            "IF(reject_reason IS NULL, NULL, monetary_components) AS monetary_components",
        )
    )


def add_folder_and_compact(
    store: Store, table: Table, folder: str, merge_at: int = 16
) -> Parts:
    """Return the table's folders with `folder` added, compacting to keep the folder count low.

    Compaction is tiered, with folders labelled by level. Once a level has `merge_at` folders, they
    are rewritten as a single folder at the next level.
    """
    parts = store.parts(table)
    for level in count():
        level_labels = [label for label in parts if label.startswith(f"{level}.")]
        parts[f"{level}.{len(level_labels)}"] = folder
        if len(level_labels) + 1 < merge_at:
            return parts
        parts_to_compact = {str(i): parts.pop(f"{level}.{i}") for i in range(merge_at)}
        [folder] = store.write(
            table, store.read_parts(table, parts_to_compact)
        ).values()


def _write_micro_batch(store: Store, arrived: DataFrame) -> dict[Table, Parts]:
    new_df = validate_recognitions(arrived).distinct()
    if store.parts(ACCEPTED) or store.parts(QUARANTINE):
        min_id, max_id = arrived.selectExpr("min(id)", "max(id)").first()
        seen_ids = read_ingested_recognitions(store).select("id")
        new_df = new_df.join(
            seen_ids.where(seen_ids.id.between(min_id, max_id)), "id", "left_anti"
        )
    target_table_expr = (
        f"IF(reject_reason IS NULL, '{ACCEPTED.name}', '{QUARANTINE.name}')"
    )
    written_parts = store.write_split(_INCOMING_RECOGNITIONS, new_df, target_table_expr)
    return {
        table: add_folder_and_compact(store, table, written_parts[table.name])
        for table in (ACCEPTED, QUARANTINE)
        if table.name in written_parts
    }
