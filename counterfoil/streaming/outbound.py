"""Stream new submission log rows to an outbox partitioned by batch id.

Spark's file sink records the files of each committed micro-batch in its metadata log, so outbox
readers see each row exactly once, even across job failures and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from counterfoil.functions.amounts import IS_BALANCED, debit_credit_totals
from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import IS_SENT
from counterfoil.sources.ledger import JOURNAL_COLUMNS
from counterfoil.sources.tables import Table
from counterfoil.streaming.runner import start

FEED = Table("outbox", {**JOURNAL_COLUMNS, "batch_id": "string"})


def start_outbound_feed(
    submissions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write the ledger-facing rows of a submissions stream to the outbox in `folder`."""
    outbound_df = submissions.where(IS_SENT).selectExpr(*FEED.columns)
    writer = outbound_df.writeStream.format("parquet").partitionBy("batch_id")
    return start(writer.option("path", FEED.path(folder)), folder, every)


def compute_feed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for each batch in the outbox."""
    return (
        FEED.read(spark, folder)
        # Empty partition values are read back as null. The log has no null batch ids, so restore "".
        .fillna("", "batch_id")
        .groupBy("batch_id")
        .agg(*aliased_columns(row_count="count(*)", **debit_credit_totals()))
        .selectExpr("*", f"{IS_BALANCED} AS is_balanced")
    )
