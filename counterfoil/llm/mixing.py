"""Mix data sources to target weights, using only built-in Spark functions.

Each source's documents are shuffled, concatenated and repeated up to its target, and the resulting
stream is split into blocks. A binary tree distributes each source's exact block quota across the
shards: every node assigns its left child a multivariate hypergeometric sample of its blocks. This
gives the same distribution as a global shuffle of all blocks, without sorting the corpus.

There are assumed to be far fewer sources than documents: source totals go through an unpartitioned
window, and each tree node stores one count per source. No step collects all documents of a source.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterfoil.llm.frames import select_texts, workspace
from counterfoil.operators.joins import join_dimension
from counterfoil.sources.files import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BUCKET_DOCUMENTS = 128
_LEVELS_PER_STAGE = 6

# The sampler only considers outcomes within this many standard deviations, plus a fixed margin.
# The probability of any other outcome is below the resolution of the random number.
_DEVIATIONS, _MARGIN = 9, 20


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `variant`, `source` and `size` (word count), materialized for reuse.

    Rows are deduplicated by id, keeping the largest. `variant` identifies the retained row.
    """
    size = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("size")
    grouped = select_texts(documents, _variant_hash(), "source").groupBy("doc_id")
    largest = grouped.agg(F.max(F.struct(size, "variant", "source")).alias("row"))
    return materialize(largest.select("doc_id", "row.*"), "document-sizes")


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each `source` round-robin, in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )
    return sizes.select("source").distinct().withColumn("weight", weight)


def source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Allocate a budget of `total_share` times the corpus word count across sources by `weight`.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed by weight.
    Null is treated as a regular source. Sources without a positive weight get a target of 0.
    Returns `source`, `source_size`, `n_documents` and `target`.
    """
    totals = sizes.groupBy(_null_safe_source_key()).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    weights = weights.where("weight > 0").groupBy(_null_safe_source_key())
    sources = totals.join(weights.agg(F.max("weight").alias("weight")), "key", "left")
    cap = F.when(F.col("weight") > 0, F.col("source_size") * float(max_epochs))

    # Water-filling: for each source, compute the words left per unit of weight if all sources that
    # saturate earlier are at their caps. The actual level is the maximum of these candidates.
    fill_order = Window.orderBy((cap / F.col("weight")).asc_nulls_last(), "key")
    full_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_caps = F.sum(cap).over(
        fill_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.sum("weight").over(
        fill_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    budget_left = F.sum("source_size").over(full_window) * float(
        total_share
    ) - F.zeroifnull(preceding_caps)
    level = F.try_divide(
        budget_left, F.sum("weight").over(full_window) - F.zeroifnull(preceding_weight)
    )
    levels = sources.withColumn("level", F.when(F.col("weight") > 0, level))
    target = F.least(cap, F.col("weight") * F.max("level").over(full_window))
    targets = levels.select(
        "key.source", "source_size", "n_documents", F.zeroifnull(target).alias("target")
    )
    return materialize(targets, "source-targets")


def with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each document to its source's totals and target on a null-safe `key`."""
    keyed_targets = targets.withColumn("key", _null_safe_source_key()).drop("source")
    return join_dimension(
        sizes.withColumn("key", _null_safe_source_key()), keyed_targets, ["key"]
    )


def sample_mixture(
    sizes: DataFrame,
    targets: DataFrame,
    shard_words: int = 2**22,
    block_words: int = 2**12,
    seed: int = 0,
) -> DataFrame:
    """Sample whole documents up to each source's target and assign them to shards.

    A document repeats only after all others in its source have been sampled, and each source ends
    within half a document of its target. Documents with no words are never sampled. Block counts
    per shard differ by at most one. The result depends only on the input rows and `seed`.

    Returns one row per sample: `doc_id`, `variant`, `source`, `size`, `epoch` (zero-based), `shard`
    and `position` (zero-based order within the shard).
    """
    with workspace(sizes.sparkSession, "mixing") as save:
        blocks = F.ceil(F.col("target") / block_words).alias("blocks")
        quotas = targets.where("target > 0").select(_null_safe_source_key(), blocks)
        n_blocks = quotas.agg(F.zeroifnull(F.sum("blocks"))).first()[0]
        n_shards = max(math.ceil(n_blocks * block_words / shard_words), 1)
        block = F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("block")
        block_shards = save(
            split_quotas(quotas, n_shards, seed).select("key", block, "shard")
        )

        stream = _with_shuffled_offsets(
            with_targets(sizes, targets).where("size > 0 AND target > 0"), seed
        )
        epochs = F.sequence(
            F.lit(0), F.floor(F.col("target") / F.col("source_size")).cast("int")
        )
        samples = (
            stream.withColumn("epoch", F.explode(epochs))
            .withColumn("start", F.expr("start + epoch * source_size"))
            .where("start + size / 2 <= target")
            .withColumn("block", F.expr(f"start DIV {block_words}"))
        )
        shuffle_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id", "epoch"
        )
        sharded_samples = samples.join(block_shards, ["key", "block"]).select(
            *("doc_id", "variant", "source", "size", "epoch", "shard"),
            (F.row_number().over(shuffle_window) - 1).alias("position"),
        )
        return materialize(sharded_samples, "mix")


def join_sampled_documents(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the input row for each sample, partitioned by shard and sorted by shuffled position."""
    rows = documents.select(
        F.col("doc_id").cast("long"), _variant_hash(), F.struct("*").alias("row")
    )
    is_first = (
        F.row_number().over(Window.partitionBy("doc_id", "variant").orderBy("doc_id"))
        == 1
    )
    sampled_rows = (
        rows.withColumn("first", is_first)
        .where("first")
        .join(samples, ["doc_id", "variant"])
    )
    return (
        sampled_rows.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute the `blocks` of each `key` across shards by recursively halving the shard range.

    Returns `shard`, `key`, `first` and `blocks`. A key's ranges are disjoint and cover all its blocks.
    """
    quota = F.expr("struct(key, 0L AS first, CAST(blocks AS LONG) AS blocks)")
    nodes = quotas.agg(F.sort_array(F.collect_list(quota)).alias("held"))
    nodes = nodes.selectExpr("0L AS shard", f"{n_shards}L AS shards", "held")
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", F.inline("held")).where("blocks > 0")


def _variant_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"), F.lit(0), "source").alias("variant")


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct("source").alias("key")


def _with_shuffled_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add `start`, the document's word offset in a random permutation of its source.

    A source with n documents is hashed into about sqrt(n) buckets. Running totals are computed
    within each bucket and across the bucket sums, so no task has to process a whole source.
    """
    shuffle_key = F.xxhash64("doc_id", F.lit(seed))
    n_buckets = F.ceil(
        F.least(F.sqrt("n_documents"), F.col("n_documents") / _BUCKET_DOCUMENTS)
    )
    documents = documents.withColumn("bucket", F.pmod(shuffle_key, n_buckets))
    buckets = documents.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("words")
    buckets = buckets.select("key", "bucket", bucket_offset.alias("start"))
    running_total = F.sum("size").over(
        Window.partitionBy("key", "bucket").orderBy(shuffle_key, "doc_id")
    )
    joined = documents.join(buckets, ["key", "bucket"])
    return joined.withColumn("start", F.col("start") + running_total - F.col("size"))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node in two, sampling the left child's blocks one source at a time."""
    total = F.aggregate(
        "held", F.lit(0).cast("long"), lambda acc, quota: acc + quota["blocks"]
    )
    nodes = nodes.select("*", total.alias("total"), F.expr("shards DIV 2 AS half"))

    def make_state(blocks_left: Column, draws_left: Column, counts: Column) -> Column:
        return F.struct(
            blocks_left.alias("blocks"),
            draws_left.alias("wanted"),
            counts.alias("drawn"),
        )

    def sample_source(state: Column, quota: Column) -> Column:
        random_bits = F.xxhash64(F.lit(seed), "shard", "shards", F.size(state["drawn"]))
        uniform = F.shiftrightunsigned(random_bits, 11) / float(2**53)
        return _evaluate_once(
            _sample_hypergeometric(
                state["blocks"], quota["blocks"], state["wanted"], uniform
            ),
            lambda count: make_state(
                state["blocks"] - quota["blocks"],
                state["wanted"] - count,
                F.array_append(state["drawn"], count),
            ),
        )

    def make_quota(parent_quota: Column, first: Column, blocks: Column) -> Column:
        return F.struct(
            parent_quota["key"].alias("key"),
            first.alias("first"),
            blocks.alias("blocks"),
        )

    def make_child(shard: Column, shards: Column, quotas: Column) -> Column:
        quotas = F.filter(quotas, lambda quota: quota["blocks"] > 0)
        return F.struct(
            shard.alias("shard"), shards.alias("shards"), quotas.alias("held")
        )

    def make_children(state: Column) -> Column:
        left = F.zip_with(
            "held",
            state["drawn"],
            lambda quota, n: make_quota(quota, quota["first"], n),
        )
        right = F.zip_with(
            "held",
            state["drawn"],
            lambda quota, n: make_quota(quota, quota["first"] + n, quota["blocks"] - n),
        )
        shard = F.col("shard")
        shards = F.col("shards")
        half = F.col("half")
        return F.array(
            make_child(shard, half, left),
            make_child(shard + half, shards - half, right),
        )

    n_draws = F.expr("total DIV shards * half + total % shards * half DIV shards")
    initial = make_state(F.col("total"), n_draws, F.array().cast("array<long>"))
    return nodes.select(
        F.inline(F.aggregate("held", initial, sample_source, make_children))
    ).where("shards > 0")


def _sample_hypergeometric(
    total: Column, successes: Column, draws: Column, uniform: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement, by inverting the CDF."""
    success_rate = F.zeroifnull(F.try_divide(successes, total))
    variance = (
        draws
        * success_rate
        * (1 - success_rate)
        * F.zeroifnull(F.try_divide(total - draws, total))
    )
    half_width = _DEVIATIONS * F.sqrt(variance) + _MARGIN
    min_count = F.greatest(
        F.lit(0), draws + successes - total, F.floor(draws * success_rate - half_width)
    )
    max_count = F.least(draws, successes, F.ceil(draws * success_rate + half_width))

    def scan_cdf(threshold: Column) -> Column:
        """Accumulate the unnormalised CDF and count the outcomes where it is below `threshold`."""

        def make_state(weight: Column, mass: Column, n_below: Column) -> Column:
            return F.struct(
                weight.alias("chance"), mass.alias("mass"), n_below.alias("passed")
            )

        def accumulate(acc: Column, count: Column) -> Column:
            failures_left = total - successes - draws + count + 1
            ratio = (successes - count) / (count + 1) * (draws - count) / failures_left
            mass = acc["mass"] + acc["chance"]
            return make_state(
                acc["chance"] * ratio,
                mass,
                acc["passed"] + (mass < threshold).cast("int"),
            )

        initial = make_state(F.lit(1e-150), F.lit(0.0), F.lit(0))
        return F.aggregate(F.sequence(min_count, max_count), initial, accumulate)

    return min_count + _evaluate_once(
        uniform * scan_cdf(F.lit(0.0))["mass"], lambda x: scan_cdf(x)["passed"]
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it in a lambda."""
    return F.transform(F.array(value), func)[0]
