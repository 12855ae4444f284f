"""Outbox that queues batches, one partition each, until their upload is confirmed."""

import logging
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.model import IS_SENT
from counterfoil.operators.batch import control_totals
from counterfoil.plans.log import read_logged_batch
from counterfoil.plans.preview import BatchError
from counterfoil.sources.ledger import OUTBOX, UPLOADS
from counterfoil.sources.store import Parts, Store

logger = logging.getLogger(__name__)


def list_sent_batches(store: Store) -> list[str]:
    """Return the ids of the batches whose upload has been confirmed."""
    return store.note("sent_batches") or []


def queue_rows(store: Store, log_rows: DataFrame) -> list[str]:
    """Queue the outbound rows of batches not yet queued or sent; return their batch ids."""
    is_queued_or_sent = F.col("batch_id").isin(
        *store.parts(OUTBOX), *list_sent_batches(store)
    )
    # Hex-encode the batch id so that any id maps reversibly to a valid folder name.
    partition_expr = "concat('x', hex(batch_id))"
    folders = store.write_split(
        OUTBOX, log_rows.where(IS_SENT).where(~is_queued_or_sent), partition_expr
    )
    queued_parts = {
        bytes.fromhex(name[1:]).decode(): folder for name, folder in folders.items()
    }
    if queued_parts:
        _enqueue(store, queued_parts)
    return sorted(queued_parts)


def write_upload(store: Store, batch_id: str) -> DataFrame:
    """Write a logged batch's outbound rows to the outbox, replacing its partition if present."""
    if batch_id in list_sent_batches(store):
        raise BatchError(f"{batch_id} has been sent already")
    upload_parts = store.write(
        OUTBOX, read_logged_batch(store, batch_id).where(IS_SENT), batch_id
    )
    _enqueue(store, upload_parts)
    logger.info(
        "the upload of %s is in %s", batch_id, store.location(upload_parts[batch_id])
    )
    return store.read(OUTBOX, [batch_id])


def mark_sent(store: Store, batch_ids: Iterable[str], sent_at: datetime) -> None:
    """Atomically mark batches as uploaded and remove them from the outbox.

    Confirming a batch again keeps its original `sent_at`. Raises `BatchError` for an id that was
    never queued.
    """
    queued_parts = store.parts(OUTBOX)
    confirmed_ids = set(batch_ids) - set(list_sent_batches(store))
    if unknown_ids := confirmed_ids - queued_parts.keys():
        raise BatchError(f"the outbox doesn't hold {', '.join(sorted(unknown_ids))}")
    if not confirmed_ids:
        return
    totals = control_totals(store.read(OUTBOX, confirmed_ids), by="batch_id")
    new_uploads = totals.selectExpr("*", f"TIMESTAMP_NTZ '{sent_at}' AS sent_at")
    tables = {
        UPLOADS: store.write(
            UPLOADS, store.read(UPLOADS).unionByName(new_uploads).hint("rebalance")
        ),
        OUTBOX: {
            label: folder
            for label, folder in queued_parts.items()
            if label not in confirmed_ids
        },
    }
    store.publish(
        tables, sent_batches=sorted({*list_sent_batches(store), *confirmed_ids})
    )
    logger.info("%d batches marked as sent", len(confirmed_ids))


def list_queued_batches_before(store: Store, cutoff_date: date) -> list[str]:
    """Return the ids of queued batches whose rows were all submitted before `cutoff_date`."""
    batches = (
        store.read(OUTBOX)
        .groupBy("batch_id")
        .agg(F.max("submission_date").alias("last"))
    )
    return [
        batch.batch_id for batch in batches.where(F.col("last") < cutoff_date).collect()
    ]


def get_upload_status(store: Store) -> DataFrame:
    """Return the status (SENT or QUEUED), totals and pending row count of each outbound batch."""
    queued_totals = control_totals(store.read(OUTBOX), by="batch_id").alias("waiting")
    total_columns = ("row_count", "total_dr", "total_cr")
    return (
        store.read(UPLOADS)
        .alias("sent")
        .join(queued_totals, "batch_id", "full")
        .selectExpr(
            "batch_id",
            "IF(sent_at IS NULL, 'QUEUED', 'SENT') AS status",
            "sent_at",
            *(
                f"coalesce(sent.{name}, waiting.{name}) AS {name}"
                for name in total_columns
            ),
            "coalesce(waiting.row_count, 0) AS waiting_rows",
        )
    )


def _enqueue(store: Store, new_parts: Parts) -> None:
    # Republish `sent_batches` so that this fails if another job confirmed a batch concurrently.
    store.publish(
        {OUTBOX: store.parts(OUTBOX) | new_parts}, sent_batches=list_sent_batches(store)
    )
