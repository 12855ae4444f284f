"""Queries that run a streaming job over all available files and read back its output."""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.model import BUSINESS_KEY
from counterfoil.queries.trial import create_empty_store
from counterfoil.session import work_folder
from counterfoil.sources.billing import REVENUE_RECOGNITIONS, read_billing
from counterfoil.sources.ledger import STATE, SUBMISSIONS
from counterfoil.streaming.ingest import read_ingested_recognitions, start_ingest
from counterfoil.streaming.outbound import compute_feed_totals, start_outbound_feed
from counterfoil.streaming.state_upkeep import start_state_merge_stream
from counterfoil.streaming.weekly_totals import WEEKLY_TOTALS, start_weekly_totals


def stream_recognition_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate incoming recognitions, and return the accepted and rejected rows."""
    store = create_empty_store(spark)
    start_ingest(
        REVENUE_RECOGNITIONS.read_stream(spark, data_dir), store
    ).awaitTermination()
    return read_ingested_recognitions(store)


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly revenue and tax totals from incoming recognitions, including late arrivals."""
    store = create_empty_store(spark)
    recognitions = REVENUE_RECOGNITIONS.read_stream(spark, data_dir)
    start_weekly_totals(
        recognitions, read_billing(spark, data_dir), store
    ).awaitTermination()
    return store.read(WEEKLY_TOTALS)


def stream_state_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the state table from submission log rows that may arrive out of order."""
    store = create_empty_store(spark)
    start_state_merge_stream(
        SUBMISSIONS.read_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(STATE).selectExpr(
        *BUSINESS_KEY, "cum_dr", "cum_cr", "last_batch_id"
    )


def stream_outbound_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream newly logged rows to the outbox and return its control totals per batch."""
    feed_dir = work_folder(spark, "feed")
    start_outbound_feed(
        SUBMISSIONS.read_stream(spark, data_dir), feed_dir
    ).awaitTermination()
    return compute_feed_totals(spark, feed_dir)
