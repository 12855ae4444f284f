"""Find connected components without materializing every edge of a dense component.

Each task pre-aggregates the edges it finds to one row per connected node, with the node's local
degree and the smallest id reachable within that task. Spark then contracts the remaining graph.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.llm.frames import CheckpointFn

EDGE_SUMMARY_SCHEMA = "id long, n_links long, root long"


def summarize_edges(
    ids: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate edges, each given once as two indices into `ids`, to `EDGE_SUMMARY_SCHEMA` rows.

    In a node's degree, each edge is weighted by the copy count of its other endpoint.
    """
    n_nodes = len(ids)
    degrees = np.bincount(left, copy_counts[right], n_nodes) + np.bincount(
        right, copy_counts[left], n_nodes
    )
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parent, ids)
    has_edges = degrees > 0
    columns = {"id": ids, "n_links": degrees.astype(np.int64), "root": min_ids[parent]}
    return pa.record_batch(
        {name: values[has_edges] for name, values in columns.items()}
    )


def clusters_from_summaries(
    summaries: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Merge `EDGE_SUMMARY_SCHEMA` rows into `id`, `n_links` and `component_id` (the minimum id)."""
    summaries = checkpoint(summaries)
    totals = summaries.groupBy("id").agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("label")
    )
    totals = checkpoint(totals)
    root_edges = summaries.join(totals, "id").selectExpr("root AS a", "label AS b")
    components = connected_components(root_edges, checkpoint).withColumnRenamed(
        "id", "label"
    )
    return totals.join(components, "label", "left").select(
        "id", "n_links", F.coalesce("component_id", "label").alias("component_id")
    )


def connected_components(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return the smallest reachable id for each `id` with an edge (`a`, `b`) to another node.

    Each iteration contracts every node into the minimum of itself and its neighbours. The ordering
    alternates between ids, which collapses a star in one iteration, and a reseeded hash, which
    shortens any path by a constant fraction. The number of iterations is therefore logarithmic,
    and each one processes fewer edges.
    """
    label_history = []
    for iteration in count():
        canonical_edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = checkpoint(canonical_edges.distinct())
        if edges.isEmpty():
            break
        endpoints = F.explode(F.array("a", "b"))
        neighbours = edges.withColumn("id", endpoints).select(
            "id", endpoints.alias("near")
        )
        sort_key = (
            F.xxhash64("near", F.lit(iteration)) if iteration % 2 else F.col("near")
        )
        labels = checkpoint(
            neighbours.groupBy("id").agg(F.min_by("near", sort_key).alias("label"))
        )
        label_history.append(labels)
        for endpoint in "ab":
            edges = edges.join(labels.toDF(endpoint, "label"), endpoint).drop(endpoint)
            edges = edges.withColumnRenamed("label", endpoint)
    if not label_history:
        return edges.toDF("id", "component_id")

    labels = label_history.pop()
    for prev_labels in reversed(label_history):
        joined = prev_labels.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.select("id", F.coalesce("later", "label").alias("label"))
    min_ids = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return checkpoint(
        labels.join(checkpoint(min_ids), "label").select("id", "component_id")
    )
