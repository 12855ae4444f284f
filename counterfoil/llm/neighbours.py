"""Approximate nearest neighbour search by LSH collision counting (Huang et al., 2015).

Each hash function is a random projection, stored as a sorted array. A vector collides with a query
if it falls in a window centred on the query's projection. Vectors with enough collisions are scored
exactly. If too few neighbours lie within the current search radius, the windows are widened. This
virtual rehashing searches at a coarser scale without rebuilding the index.
"""

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterfoil.llm.frames import (
    explode_partitions,
    hash_partition,
    partition_count,
    workspace,
)
from counterfoil.llm.ragged import groups
from counterfoil.llm.vectors import Vectors, chord_distance, select_vectors
from counterfoil.operators.joins import join_dimension
from counterfoil.sources.files import materialize

# Half-width of the collision window, as a multiple of the search radius.
_COLLISION_WINDOW_FACTOR = 1.5
_INITIAL_RADIUS = 0.25
_QUERIES_PER_STEP = 32
_TILE_KEY = ["dimension", "shard", "block"]


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    projections: int = 192,
    miss_rate: float = 0.03,
    shard_vectors: int = 2**13,
    block_queries: int = 2**12,
    seed: int = 0,
) -> DataFrame:
    """Find the top `k` rows by cosine similarity for each query, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. Invalid vectors (see `select_vectors`) are skipped,
    and only vectors of the same dimension are compared. The index is sharded, and each pair of
    query block and shard is searched in one task, which bounds per-task memory.

    Returns `query_id`, `rank` (one-based, ties broken by smaller id), `vec_id` and the exact `score`.
    A query returns fewer than `k` rows only if there are no more candidates.

    Args:
        projections: Number of random projections. More projections leave fewer vectors to verify.
        miss_rate: Maximum probability of missing a true neighbour.
    """
    if k < 1 or projections < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "k and projections must be positive, and miss_rate between 0 and 1"
        )
    with workspace(embeddings.sparkSession, "neighbours") as save:
        corpus = save(select_vectors(embeddings).where("vector IS NOT NULL"))
        queries = save(select_vectors(queries).where("vector IS NOT NULL"))
        shard_counts = corpus.groupBy("dimension").agg(
            partition_count(F.count("*"), shard_vectors)
        )
        block_counts = queries.groupBy("dimension").agg(
            partition_count(F.count("*"), block_queries)
        )
        grid = save(
            shard_counts.join(block_counts, "dimension").toDF(
                "dimension", "shards", "blocks"
            )
        )
        corpus = join_dimension(corpus, grid, ["dimension"]).withColumns(
            {"shard": hash_partition("vec_id", "shards"), "is_query": F.lit(False)}
        )
        queries = join_dimension(queries, grid, ["dimension"]).withColumns(
            {"block": hash_partition("vec_id", "blocks"), "is_query": F.lit(True)}
        )
        tiles = corpus.withColumn("block", explode_partitions("blocks")).unionByName(
            queries.withColumn("shard", explode_partitions("shards"))
        )
        search = partial(
            _search_tiles,
            k=k,
            projections=projections,
            needed=collision_threshold(projections, miss_rate),
            seed=seed,
        )
        candidates = (
            tiles.drop("shards", "blocks")
            .repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "is_query", "vec_id")
            .mapInArrow(search, "query_id long, vec_id long, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        ranked = candidates.select("query_id", rank, "vec_id", "score")
        return materialize(ranked.where(F.col("rank") <= k), "neighbours")


def collision_threshold(projections: int, miss_rate: float) -> int:
    """Return the highest collision threshold that meets `miss_rate` for vectors within the radius."""
    collision_prob = 2 * NormalDist().cdf(_COLLISION_WINDOW_FACTOR) - 1
    miss_prob = 0.0
    for n_collisions in range(projections):
        miss_prob += math.exp(
            math.log(math.comb(projections, n_collisions))
            + n_collisions * math.log(collision_prob)
            + (projections - n_collisions) * math.log(1 - collision_prob)
        )
        if miss_prob > miss_rate:
            return n_collisions
    return projections


class _SortedProjections:
    """An index of a shard's vectors, sorted along each projection."""

    def __init__(self, projected: np.ndarray) -> None:
        order = np.argsort(projected, axis=1)
        self._arrays = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(order.shape[1] + 1))
        np.put_along_axis(self._places, order, np.arange(order.shape[1]), axis=1)

    def collisions(self, centres: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Count, per query and vector, the projections where the vector is in the query's window."""
        n_projections, n_vectors = self._places.shape
        counts = np.zeros((len(reach), n_vectors), np.min_scalar_type(n_projections))
        for sorted_values, ranks, centre in zip(self._arrays, self._places, centres):
            low = np.searchsorted(sorted_values, centre - reach, "left").astype(
                ranks.dtype
            )
            high = np.searchsorted(sorted_values, centre + reach, "right").astype(
                ranks.dtype
            )
            # Ranks below the window wrap to large unsigned values, so one comparison checks both bounds.
            counts += (ranks - low[:, None] < (high - low)[:, None]).view(np.uint8)
        return counts


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, projections: int, needed: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` matches per query in each tile. Shard rows must precede query rows."""
    for tile in groups(batches, *_TILE_KEY):
        ids = tile["vec_id"].to_numpy()
        vectors = Vectors(tile["vector"])
        n_indexed = len(tile) - tile["is_query"].true_count
        if not n_indexed:
            continue
        shape = (projections, vectors.values.shape[1])
        projected = np.random.default_rng(seed).standard_normal(shape) @ vectors.units.T
        index = _SortedProjections(projected[:, :n_indexed])
        kth_idx = max(n_indexed - k, 0)

        for start in range(n_indexed, len(tile), _QUERIES_PER_STEP):
            queries = np.arange(start, min(start + _QUERIES_PER_STEP, len(tile)))
            scores = np.full((len(queries), n_indexed), -np.inf)
            unscored = ids[queries, None] != ids[:n_indexed]
            kth_score = np.empty(len(queries))
            radius = np.full(len(queries), _INITIAL_RADIUS)
            active = np.arange(len(queries))
            while len(active):
                counts = index.collisions(
                    projected[:, queries[active]], _COLLISION_WINDOW_FACTOR * radius
                )
                query_idx, vector_idx = np.nonzero(
                    (counts >= needed) & unscored[active]
                )
                query_idx = active[query_idx]
                scores[query_idx, vector_idx] = vectors.cosines(
                    queries[query_idx], vector_idx
                )
                unscored[query_idx, vector_idx] = False

                kth_score[active] = np.partition(scores[active], kth_idx, axis=1)[
                    :, kth_idx
                ]
                distance = chord_distance(kth_score[active])
                should_expand = (distance > radius) & unscored[active].any(axis=1)
                active = active[should_expand]
                radius = np.minimum(2 * radius, distance)[should_expand]

            is_top_k = np.isfinite(scores) & (scores >= kth_score[:, None])
            query_idx, vector_idx = np.nonzero(is_top_k)
            order = np.lexsort(
                (ids[vector_idx], -scores[query_idx, vector_idx], query_idx)
            )
            order = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            query_idx = query_idx[order]
            vector_idx = vector_idx[order]
            columns = [
                ids[queries[query_idx]],
                ids[vector_idx],
                scores[query_idx, vector_idx],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])
