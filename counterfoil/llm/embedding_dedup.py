"""Near-duplicate embedding detection using product quantisation and exact reranking.

Both candidate filters use distance bounds, so there are no false negatives. If two matching vectors
are in different inverted lists, one is within half the distance threshold of the boundary between
them, so each vector probes every list with a boundary that close. The distance to a PQ code differs
from the true distance by at most the quantisation error, which is stored with the code.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    clusters_from_summaries,
    summarize_edges,
)
from counterfoil.llm.frames import (
    CheckpointFn,
    explode_partitions,
    hash_partition,
    partition_count,
    workspace,
)
from counterfoil.llm.quantizer import DISTANCE_TOLERANCE, Quantizer
from counterfoil.llm.ragged import Ragged, groups
from counterfoil.llm.vectors import Vectors, chord_distance, select_vectors
from counterfoil.operators.joins import join_dimension
from counterfoil.sources.files import materialize

_SUBSPACES = 16
_SAMPLE_PER_LIST = 4
_VECTORS_PER_STEP = 1024
_CELL_KEY = ["scope", "list"]
_TILE_KEY = [*_CELL_KEY, "member_part", "visitor_part"]


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    list_vectors: int = 1024,
    sample_size: int = 2**14,
) -> DataFrame:
    """Cluster rows with the same `label` and an `embedding` cosine similarity >= `threshold`.

    Rows with a null label or an invalid vector (see `select_vectors`) never match, nor do vectors
    of different dimensions. Exact duplicates are searched once. Rows that share an id count as one.

    Returns one row per id: `vec_id`, `n_links` (the number of other vectors it matches directly)
    and `component_id` (the smallest id in its connected component).

    Args:
        list_vectors: Target inverted list size for the largest label. Longer lists are split
            across tasks into partitions of this size.
        sample_size: Maximum number of vectors used to fit the quantiser. All vectors are indexed.
    """
    if not -1 <= threshold < 1:
        raise ValueError("threshold must be at least -1 and below 1")
    with workspace(embeddings.sparkSession, "embedding-dedup") as save:
        vectors = save(select_vectors(embeddings, "label"))
        distinct = vectors.dropna().groupBy("label", "dimension", "vector")
        distinct = save(
            distinct.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        scopes = distinct.groupBy("label", "dimension")
        scopes = save(
            scopes.agg(F.min("id").alias("scope"), F.count("*").alias("size"))
        )

        quantizer = _fit_quantizer(distinct, scopes, list_vectors, sample_size)
        scoped = join_dimension(distinct, scopes, ["label", "dimension"])
        encoded = scoped.select("scope", "id", "copies", "vector").mapInArrow(
            partial(
                _encode, quantizer=quantizer, reach=float(chord_distance(threshold)) / 2
            ),
            f"scope long, id long, copies long, vector {dict(vectors.dtypes)['vector']}, "
            "home int, probes array<int>, code binary, error double",
        )
        summaries = _build_tiles(save(encoded), list_vectors, save).mapInArrow(
            partial(_scan_inverted_lists, quantizer=quantizer, threshold=threshold),
            EDGE_SUMMARY_SCHEMA,
        )
        vector_clusters = distinct.join(
            clusters_from_summaries(summaries, save), "id", "left"
        ).selectExpr(
            "label",
            "vector",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        matched = save(vector_clusters.where("n_links > 0"))
        result = vectors.join(matched, ["label", "vector"], "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return materialize(result, "embedding-classes")


def _fit_quantizer(
    vectors: DataFrame, scopes: DataFrame, list_vectors: int, sample_size: int
) -> Quantizer:
    """Fit a quantiser for the dimension and size of the largest label."""
    largest_scope = scopes.agg(F.max(F.struct("size", "dimension"))).first()[0]
    if largest_scope is None:
        return Quantizer.fit(np.ones((1, 1), np.float32), 1, 1)
    sample = (
        vectors.orderBy(F.xxhash64("id")).limit(sample_size).select("vector").toArrow()
    )
    points = _normalize_and_resize(
        sample["vector"].combine_chunks(), largest_scope["dimension"]
    )
    n_lists = min(largest_scope["size"] / list_vectors, len(points) / _SAMPLE_PER_LIST)
    return Quantizer.fit(points, math.ceil(n_lists), _SUBSPACES)


def _normalize_and_resize(vectors: pa.Array, target_dim: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad them. Resizing never increases a distance."""
    points = np.zeros((len(vectors), target_dim), np.float32)
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        points[indices, :dimension] = Vectors(vectors.take(indices)).units[
            :, :target_dim
        ]
    return points


def _encode(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, reach: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _VECTORS_PER_STEP):
            chunk = batch.slice(offset, _VECTORS_PER_STEP)
            points = _normalize_and_resize(
                chunk["vector"], quantizer.centroids.shape[1]
            )
            list_ids, probes = quantizer.assign(points, reach)
            codes, errors = quantizer.encode(points, list_ids)
            yield (
                chunk.append_column("home", pa.array(list_ids))
                .append_column("probes", probes.to_lists())
                .append_column("code", Ragged.of_rows(codes, np.uint8).to_binary())
                .append_column("error", pa.array(errors))
            )


def _build_tiles(
    encoded: DataFrame, partition_size: int, save: CheckpointFn
) -> DataFrame:
    """Co-locate each partition of an inverted list's members with each partition of its queries."""
    queries = encoded.withColumn("list", F.explode("probes")).drop(
        "probes", "code", "error"
    )
    cells = queries.groupBy(*_CELL_KEY).agg(
        F.count_if(F.col("list") == F.col("home")).alias("members"),
        F.count("*").alias("visitors"),
    )
    cells = cells.where("members > 0 AND visitors > 1").select(
        *_CELL_KEY,
        partition_count(F.col("members"), partition_size).alias("member_parts"),
        partition_count(F.col("visitors"), partition_size).alias("visitor_parts"),
    )
    cells = save(cells)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            join_dimension(df, cells, _CELL_KEY)
            .withColumn(f"{side}_part", hash_partition("id", f"{side}_parts"))
            .withColumn(f"{other_side}_part", explode_partitions(f"{other_side}_parts"))
            .drop("member_parts", "visitor_parts")
        )

    members = assign_tiles(
        encoded.withColumn("list", F.col("home")), "member", "visitor"
    )
    tiles = members.unionByName(
        assign_tiles(queries, "visitor", "member"), allowMissingColumns=True
    )
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, F.col("code").isNull()
    )


def _scan_inverted_lists(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Scan the members' PQ codes for each query and rerank candidates within the distance bound."""
    for tile in groups(batches, *_TILE_KEY):
        n_members = len(tile) - tile["code"].null_count
        if n_members in (0, len(tile)):
            continue
        members = tile.slice(0, n_members)
        queries = tile.slice(n_members)
        ids = tile["id"].to_numpy()
        list_ids = tile["home"].to_numpy()
        codes = Ragged.of_bytes(members["code"]).values.reshape(n_members, -1)
        points = _normalize_and_resize(queries["vector"], quantizer.centroids.shape[1])
        bound = (
            np.square(chord_distance(threshold) + members["error"].to_numpy())
            + DISTANCE_TOLERANCE
        )
        is_candidate = (
            quantizer.squared_distances(codes, list_ids[0], points) <= bound[:, None]
        )
        member_idx, query_idx = np.nonzero(is_candidate)
        query_idx += n_members

        # Deduplicate pairs: if two vectors probe each other's lists, the smaller id is the query.
        probes = Ragged.of_lists(members["probes"])
        probe_mask = np.zeros((n_members, len(quantizer.centroids)), bool)
        probe_mask[probes.owners, probes.values] = True
        pair_mask = (ids[query_idx] < ids[member_idx]) | ~probe_mask[
            member_idx, list_ids[query_idx]
        ]
        member_idx = member_idx[pair_mask]
        query_idx = query_idx[pair_mask]

        is_match = Vectors(tile["vector"]).cosines(member_idx, query_idx) >= threshold
        if is_match.any():
            yield summarize_edges(
                ids,
                tile["copies"].to_numpy(),
                member_idx[is_match],
                query_idx[is_match],
            )
