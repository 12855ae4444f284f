"""Tests that skew-aware joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from counterfoil.operators.joins import skew_aware_join, join_dimension
from counterfoil.operators.partitioning import (
    repartition_unless_skewed,
    detect_hot_keys,
    build_key_column,
    estimate_task_count,
)
from tests.support import (
    disable_auto_broadcast,
    collect_multiset,
    get_executed_plan,
    settings,
)

JOIN_KEY = ("kind", "number")
BROADCAST_JOIN_MARKER = "BroadcastHashJoin [number"


def make_keyed_df(spark, num_rows, key_expr, id_col):
    ids_df = spark.range(0, num_rows, 1, 32)
    return ids_df.selectExpr("'a' AS kind", f"{key_expr} AS number", f"id AS {id_col}")


def join_with_skew_on_both_sides(left, right, how):
    return skew_aware_join(
        left,
        right,
        JOIN_KEY,
        how,
        hot_right=detect_hot_keys(right, build_key_column(*JOIN_KEY))[0],
    )


def get_largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(autouse=True)
def large_inputs(spark):
    with disable_auto_broadcast(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def left(spark):
    """Return a skewed DataFrame with key 1 in a third of the rows and null in another third."""
    return make_keyed_df(
        spark, 3000, "CASE id % 3 WHEN 0 THEN 1 WHEN 2 THEN id END", "left_id"
    )


@pytest.fixture
def right(spark):
    """Return a skewed DataFrame with key 2 in half of the rows and null in some others."""
    return make_keyed_df(
        spark,
        2000,
        "CASE WHEN id % 2 = 0 THEN 2 WHEN id % 5 > 0 THEN id END",
        "right_id",
    )


def test_detects_hot_keys_including_nulls(left):
    hot_keys = detect_hot_keys(
        left,
        build_key_column(*JOIN_KEY),
        build_key_column("kind"),
        build_key_column(*JOIN_KEY, where="number > 1"),
    )
    assert hot_keys == [{("a", 1): 11, ("a", None): 11}, {("a",): 32}, {}]


def test_hundreds_of_hot_keys_are_salted_in_proportion_to_frequency(spark):
    skewed_df = make_keyed_df(spark, 60_000, "IF(id % 4 = 0, -1, id DIV 4 % 300)", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        [hot_keys] = detect_hot_keys(skewed_df, build_key_column(*JOIN_KEY))
    assert hot_keys == {("a", -1): 1000} | {("a", number): 10 for number in range(300)}
    lookup_df = make_keyed_df(spark, 400, "id - 1", "found")
    assert collect_multiset(
        skew_aware_join(skewed_df, lookup_df, JOIN_KEY, "inner", hot_keys)
    ) == collect_multiset(skewed_df.join(lookup_df, list(JOIN_KEY)))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salting_both_sides_matches_plain_join(left, right, how):
    joined_df = join_with_skew_on_both_sides(left, right, how)
    assert "_salt" in get_executed_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        left.join(right, list(JOIN_KEY), how)
    )


def test_hot_key_on_both_sides_preserves_all_matches(spark):
    left, right = (
        make_keyed_df(spark, 90, "IF(id % 3 = 0, 1, id)", id_col)
        for id_col in ("l", "r")
    )
    joined_df = join_with_skew_on_both_sides(left, right, "left")
    assert collect_multiset(joined_df) == collect_multiset(
        left.join(right, list(JOIN_KEY), "left")
    )


def test_hot_key_is_split_across_partitions_even_for_exact_duplicates(spark):
    duplicates_df = make_keyed_df(spark, 30_000, "IF(id % 3 = 0, 1, id)", "id").drop(
        "id"
    )
    lookup_df = make_keyed_df(spark, 30_000, "id", "found")
    assert (
        get_largest_partition_share(duplicates_df.join(lookup_df, list(JOIN_KEY))) > 0.4
    )
    assert (
        get_largest_partition_share(skew_aware_join(duplicates_df, lookup_df, JOIN_KEY))
        < 0.2
    )
    assert (
        get_largest_partition_share(
            join_with_skew_on_both_sides(lookup_df, duplicates_df, "left")
        )
        < 0.2
    )


def test_small_file_with_millions_of_duplicates_is_not_broadcast(spark, left, tmp_path):
    spark.range(3_000_000).selectExpr("5L AS number").write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    assert BROADCAST_JOIN_MARKER not in get_executed_plan(
        join_dimension(left, duplicates_df, ["number"])
    )


def test_dimension_is_broadcast_only_when_small(spark, left):
    assert BROADCAST_JOIN_MARKER in get_executed_plan(
        join_dimension(left, make_keyed_df(spark, 100, "id", "found"), JOIN_KEY)
    )
    assert BROADCAST_JOIN_MARKER not in get_executed_plan(
        join_dimension(left, make_keyed_df(spark, 10**6, "id", "found"), JOIN_KEY)
    )


def test_repartitions_by_key_only_without_skew(spark, left):
    assert "Exchange" in get_executed_plan(
        repartition_unless_skewed(make_keyed_df(spark, 3000, "id", "id"), JOIN_KEY)
    )
    assert "Exchange" not in get_executed_plan(
        repartition_unless_skewed(left, JOIN_KEY)
    )


def test_task_count_scales_with_input_size_when_estimate_is_reliable(spark):
    large_df = spark.range(2**31)
    assert (
        estimate_task_count(spark.range(0))
        == estimate_task_count(spark.range(100))
        == 1
    )
    assert (estimate_task_count(large_df), estimate_task_count(large_df, large_df)) == (
        1024,
        2048,
    )
    assert estimate_task_count(spark.range(2**55)) == 10_000
    with settings(spark, {"spark.sql.shuffle.partitions": "30000"}):
        assert estimate_task_count(spark.range(2**55)) == 30_000
        assert (
            estimate_task_count(large_df, spark.createDataFrame([(1,)], "id int"))
            == 30_000
        )
