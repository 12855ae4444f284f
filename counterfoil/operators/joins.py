"""Joins that mitigate data skew by salting hot keys.

Adaptive query execution (AQE) also splits skewed partitions, but not when the join is adjacent to
an aggregation, or when there are so many partitions that Spark records only their average size.
Hot keys are therefore detected up front and salted.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from counterfoil.operators.partitioning import (
    HotKeys,
    fits_broadcast,
    detect_hot_keys,
    build_key_column,
)


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Return the rows of `left.join(right, on, how)`, salting hot keys to spread them across tasks.

    Args:
        how: Join type: inner, left or left_anti.
        hot_left: Hot keys in `left`. Detected by sampling if omitted.
        hot_right: Hot keys known to exist in `right`. Omit if its keys are unique.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"cannot balance a join of type {how!r}")
    on = list(on)
    if hot_left is None:
        [hot_left] = detect_hot_keys(left, build_key_column(*on))
    hot_right = {
        key: num_salts
        for key, num_salts in (hot_right or {}).items()
        if how != "left_anti" and None not in key and key not in hot_left
    }
    if not (hot_left or hot_right):
        return left.join(right, on, how)

    salt_table = _build_salt_table(left, on, hot_left, hot_right)
    left = _with_salt(
        left, on, salt_table, spread_if="NOT _hot_right", copies=bool(hot_right)
    )
    right = _with_salt(
        right, on, salt_table, spread_if="_hot_right", copies=bool(hot_left)
    )
    right = right.drop("_hot_right").withColumn("_matched", F.lit(True))
    joined = left.join(right, [*on, "_salt"], how)
    if how == "left" and hot_right:
        # These keys exist in `right`, so unmatched replicas are salting artifacts. Drop them.
        joined = joined.where("_matched OR _hot_right IS NOT TRUE")
    return joined.drop("_salt", "_hot_right", "_matched")


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join a dimension table: broadcast it if small enough, else use a skew-aware join."""
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), list(on), "left")
    [hot_keys] = detect_hot_keys(dimension, build_key_column(*on))
    return skew_aware_join(rows, dimension, on, "left", hot_right=hot_keys)


def _build_salt_table(
    rows: DataFrame, on: list[str], hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Build a broadcast table of hot keys. The number of shuffle partitions bounds its size."""
    schema_template = rows.select(F.struct(*on), F.lit(0), F.lit(False)).toDF(
        "_key", "_salts", "_hot_right"
    )
    schema = schema_template.schema.toNullable()
    records = [
        {"_key": key, "_salts": num_salts, "_hot_right": key in hot_right}
        for key, num_salts in (hot_left | hot_right).items()
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, schema))


def _with_salt(
    rows: DataFrame, on: list[str], salt_table: DataFrame, spread_if: str, copies: bool
) -> DataFrame:
    """Add a `_salt` column, which is 0 for keys that are not hot.

    For a hot key, rows on the skewed side get one salt each, and rows on the other side are
    replicated for every salt. The salt is derived from the input partition ID. Unlike a row hash it
    separates exact duplicates, and unlike a random number it is deterministic across task retries.
    """
    salt_expr = f"IF({spread_if}, spark_partition_id() % _salts, 0)"
    salted = rows.join(salt_table, F.struct(*on) == F.col("_key"), "left")
    salted = salted.withColumn("_salt", F.expr(salt_expr))
    if copies:
        replicate_expr = (
            f"explode(sequence(_salt, IF(NOT ({spread_if}), _salts - 1, _salt)))"
        )
        salted = salted.withColumn("_salt", F.expr(replicate_expr))
    return salted.drop("_key", "_salts")
