"""Tests for source targets, mixture sampling and quota splitting across shards."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from counterfoil.llm import mixing, queries
from counterfoil.operators import joins
from tests.llm.support import make_df, generate_text

SCHEMA = "doc_id long, text string, source string"


def make_edge_case_corpus():
    rng = random.Random(3)
    sources = ["hot"] * 8 + ["Z", "a", "é", "", None]
    rows = [
        (id_, generate_text(rng, rng.randrange(60)), rng.choice(sources))
        for id_ in range(900)
    ]
    return [
        *rows,
        (900, None, "empty"),
        (901, " \t", "a"),
        (902, generate_text(rng, 3000), "hot"),
    ]


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        caps = {source: 2 * sizes[source] for source in weights}
        caps = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        targets |= caps or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_report_meets_reference_targets(spark, tmp_path):
    rows = make_edge_case_corpus()
    make_df(spark, rows + rows[:9], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.source_mix(spark, str(tmp_path)).collect())
    assert [row[:2] for row in actual] == [
        (id_, len((text or "").split())) for id_, text, _ in rows
    ]

    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark):
    documents_df = make_df(spark, make_edge_case_corpus()[:900], SCHEMA)
    weights_df = spark.createDataFrame(
        [("hot", 3.0), (None, 1.0), ("Z", 0.0)], ["source", "weight"]
    )

    def sample_documents(df):
        sizes_df = mixing.document_sizes(df)
        targets_df = mixing.source_targets(
            sizes_df, weights_df, total_share=1, max_epochs=4
        )
        return mixing.sample_mixture(
            sizes_df, targets_df, shard_words=4000, block_words=100
        )

    sampled_df = sample_documents(documents_df)
    actual = sorted(sampled_df.collect())
    assert actual == sorted(
        sample_documents(documents_df.union(documents_df).repartition(7)).collect()
    )
    assert {row.source for row in actual} == {"hot", None}
    assert len({(row.doc_id, row.epoch) for row in actual}) == len(actual)
    shards = defaultdict(list)
    for row in actual:
        shards[row.shard].append(row)
    word_counts = [
        sum(row.size for row in shard_rows) for shard_rows in shards.values()
    ]
    assert len(shards) == 7 and max(word_counts) < 1.15 * min(word_counts)
    assert all(
        sorted(row.position for row in shard_rows) == [*range(len(shard_rows))]
        for shard_rows in shards.values()
    )

    mixed_df = mixing.join_sampled_documents(
        documents_df.union(documents_df), sampled_df
    )
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in actual
    )


def test_split_quotas_allocates_exact_totals_with_hypergeometric_variance(spark):
    blocks = {"a": 60_000, "b": 30_000, "c": 7}
    n_shards = 300
    quotas_df = spark.createDataFrame(list(blocks.items()), "key string, blocks long")
    allocations = (
        mixing.split_quotas(quotas_df, n_shards, seed=1).orderBy("first").collect()
    )
    blocks_per_shard = Counter()
    blocks_per_key = Counter()
    for row in allocations:
        assert row.first == blocks_per_key[row.key]
        blocks_per_key[row.key] += row.blocks
        blocks_per_shard[row.shard] += row.blocks
    assert blocks_per_key == blocks
    assert len(blocks_per_shard) == n_shards and set(blocks_per_shard.values()) == {
        300,
        301,
    }
    stddev = statistics.stdev(row.blocks for row in allocations if row.key == "b")
    assert stddev == pytest.approx(math.sqrt(300 * 1 / 3 * 2 / 3), rel=0.15)


def test_salted_join_of_targets_matches_broadcast_join(spark, monkeypatch):
    sizes_df = mixing.document_sizes(make_df(spark, make_edge_case_corpus(), SCHEMA))
    targets_df = mixing.source_targets(
        sizes_df, mixing.assign_weights_round_robin(sizes_df, [1])
    )
    expected = sorted(
        mixing.with_targets(sizes_df, targets_df).select("doc_id", "target").collect()
    )
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    salted_df = mixing.with_targets(sizes_df, targets_df).select("doc_id", "target")
    assert sorted(salted_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    sizes_df = mixing.document_sizes(make_df(spark, [], SCHEMA))
    targets_df = mixing.source_targets(
        sizes_df, sizes_df.withColumn("weight", F.lit(1.0))
    )
    assert mixing.sample_mixture(sizes_df, targets_df).collect() == []
