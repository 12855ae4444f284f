"""Shared DataFrame helpers for operator inputs, partitioning and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterfoil.sources.files import scratch_table

CheckpointFn = Callable[[DataFrame], DataFrame]

_WORKSPACE_SETTINGS = {
    # Checkpoints survive executor loss, so their shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A small file of arrays or duplicates can be huge in memory. Broadcast only after a size check.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and `extra_cols` from rows with a non-null id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    valid_documents = documents.where(F.col("doc_id").isNotNull())
    return valid_documents.select(F.col("doc_id").cast("long"), text, *extra_cols)


def text_variant_hash() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return F.hash(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("variant")


def partition_count(total_size: Column, partition_size: int) -> Column:
    """Return the number of partitions needed for `total_size`, with a minimum of one."""
    return F.greatest(F.ceil(total_size / partition_size), F.lit(1))


def hash_partition(key: str, n_partitions: Column | str) -> Column:
    """Hash a key to a zero-based partition index."""
    return F.pmod(F.xxhash64(key), n_partitions)


def explode_partitions(count_col: str) -> Column:
    """Replicate a row once for each zero-based partition index."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints DataFrames in the shared work directory until exit.

    Use `materialize` for results needed after the block. Two session settings are overridden
    within the block, so concurrent operators each need their own session.
    """
    with ExitStack() as stack:
        for name, value in _WORKSPACE_SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield lambda df: stack.enter_context(scratch_table(df, purpose))
