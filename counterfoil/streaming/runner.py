"""Start streaming queries and apply their micro-batches to a store exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from counterfoil.sources.store import Parts, Store
from counterfoil.sources.tables import Table

# Callback that writes a micro-batch's changes and returns the new folders of each changed table.
Update = Callable[[DataFrame], Mapping[Table, Parts]]


def start(
    writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `folder`.

    `every` is the trigger interval (e.g. "5 minutes"). If omitted, the query processes all
    available input and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/_progress")
        .trigger(**trigger)
        .start()
    )


def start_update_stream(
    stream_df: DataFrame, store: Store, update: Update, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to a store idempotently.

    Spark replays a micro-batch if the query stopped before committing it to the checkpoint. The
    micro-batch id is therefore published together with its changes, so a replay can be skipped.
    """

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        store.reload()
        last_applied_id = store.note("last_micro_batch")
        if last_applied_id is not None and micro_batch_id < last_applied_id:
            raise RuntimeError(
                f"{store.root} is ahead of its stream, whose progress was lost"
            )
        if micro_batch_id != last_applied_id:
            store.publish(update(micro_batch), last_micro_batch=micro_batch_id)

    return start(
        stream_df.writeStream.foreachBatch(process_micro_batch), store.root, every
    )
