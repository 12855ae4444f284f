"""Input size estimation and hot key detection for planning shuffles.

Both affect only how rows are distributed, never the query result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each hot key to its number of salt buckets.
HotKeys = dict[tuple, int]

# Sample the equivalent of this many on-disk bytes (hundreds of rows) per shuffle partition.
_SAMPLE_BYTES_PER_PARTITION = 2**16
_MIN_SAMPLE_OCCURRENCES = 10

# A hot key fills at least half an average partition; each salt bucket targets a quarter of one.
_HOT_KEYS_PER_PARTITION = 2
_SALTS_PER_PARTITION = 4

_MAX_BROADCAST_BYTES = 4 * 2**20
_MAX_BROADCAST_ROWS = 500_000

_MIN_BYTES_PER_TASK = 2**20
_MAX_BYTES_PER_TASK = 16 * 2**20
# Size estimates can be far off, so only spark.sql.shuffle.partitions can raise this limit.
_MAX_TASKS = 10_000

_UNKNOWN_SIZE = 2**63 - 1


def build_key_column(*columns: str, where: str = "true") -> Column:
    """Build a struct key for `detect_hot_keys` from SQL expressions; null unless `where` holds."""
    return F.when(F.expr(where), F.struct(*map(F.expr, columns)))


def detect_hot_keys(rows: DataFrame, *keys: Column) -> list[HotKeys]:
    """Detect the hot values of each `build_key_column` key from a single sample.

    A value is hot if it would fill half of an average shuffle partition, so a key has at most
    twice as many hot values as there are partitions. Salt counts are proportional to row counts.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size_bytes = _input_bytes(rows)
    size_is_known = size_bytes < _UNKNOWN_SIZE
    fraction = (
        _SAMPLE_BYTES_PER_PARTITION * num_partitions / max(size_bytes, 1)
        if size_is_known
        else 1.0
    )
    key_names = [f"key{i}" for i in range(len(keys))]
    sample = rows.select(*keys).toDF(*key_names).sample(min(fraction, 1.0), seed=0)

    # Leave room for the hot values, one null-key count per key, and the grand total.
    max_rows = len(keys) * (_HOT_KEYS_PER_PARTITION * num_partitions + 1) + 1
    key_counts = sample.groupingSets(
        [[], *([name] for name in key_names)], *key_names
    ).count()
    top_counts = key_counts.orderBy(F.desc("count")).take(max_rows)
    avg_partition_rows = (
        max((row["count"] for row in top_counts), default=0) / num_partitions
    )
    threshold = max(
        avg_partition_rows / _HOT_KEYS_PER_PARTITION, _MIN_SAMPLE_OCCURRENCES
    )
    return [
        {
            tuple(row[name]): math.ceil(
                _SALTS_PER_PARTITION * row["count"] / avg_partition_rows
            )
            for row in top_counts
            if row[name] is not None and row["count"] >= threshold
        }
        for name in key_names
    ]


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the broadcast limits on both file size and row count, as duplicates compress well."""
    return (
        _input_bytes(rows) <= _MAX_BROADCAST_BYTES
        and rows.count() <= _MAX_BROADCAST_ROWS
    )


def repartition_unless_skewed(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Repartition the input by `key_columns` unless it has a hot key.

    Subsequent aggregations and windows on the key then reuse this single shuffle. Skewed input is
    returned unchanged, so each step pre-aggregates before its own shuffle.
    """
    return (
        rows
        if any(detect_hot_keys(rows, build_key_column(*key_columns)))
        else rows.repartition(*key_columns)
    )


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate the number of tasks needed to keep the input size per task small and bounded.

    Use this when rows fan out after a shuffle. Adaptive query execution sees only the shuffled
    bytes, and would coalesce partitions into tasks that need a hundred times as much memory.
    """
    spark = inputs[0].sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_bytes = sum(map(_input_bytes, inputs))
    if size_bytes >= _UNKNOWN_SIZE:
        return num_partitions
    tasks_for_cores = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    tasks_for_memory = min(
        math.ceil(size_bytes / _MAX_BYTES_PER_TASK), max(num_partitions, _MAX_TASKS)
    )
    return max(tasks_for_cores, tasks_for_memory, 1)


def _input_bytes(rows: DataFrame) -> int:
    """Return the size of the source files from plan statistics, without running a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
