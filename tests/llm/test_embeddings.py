"""Test nearest neighbour search and embedding deduplication against all-pairs comparison."""

from collections import defaultdict

import numpy as np
import pytest

from counterfoil.llm import queries
from counterfoil.llm.embedding_dedup import cluster_embeddings
from counterfoil.llm.neighbours import nearest_neighbours
from tests.llm.support import classes_by_brute_force, make_df

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [float("nan")] * 8,
    [float("-inf")] * 8,
]


def cosine(a, b):
    return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))


def as_lists(vectors):
    return np.asarray(vectors, np.float32).tolist()


def test_recall_on_unstructured_vectors(spark, data_root):
    folder = str(data_root / "sf0.1")
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = {row.vec_id: np.array(row.embedding) for row in embeddings.collect()}
    query_df = embeddings.where("vec_id % 50 = 0")
    for result_df in (
        queries.nearest_embeddings(spark, folder),
        nearest_neighbours(embeddings, query_df, shard_vectors=256, block_queries=16),
    ):
        neighbours_by_query = defaultdict(list)
        for row in result_df.orderBy("query_id", "rank").collect():
            assert row.score == pytest.approx(
                cosine(vectors[row.query_id], vectors[row.vec_id])
            )
            neighbours_by_query[row.query_id].append(row.vec_id)
            assert row.rank == len(neighbours_by_query[row.query_id])
        assert set(neighbours_by_query) == {id_ for id_ in vectors if id_ % 50 == 0}
        hits = 0
        for query_id, neighbour_ids in neighbours_by_query.items():
            ranked = sorted(
                vectors, key=lambda id_: -cosine(vectors[query_id], vectors[id_])
            )
            assert len(neighbour_ids) == 5
            hits += len(set(neighbour_ids) & set(ranked[1:6]))
        assert hits >= 0.95 * 5 * len(neighbours_by_query)


def test_search_handles_ties_few_candidates_and_invalid_vectors(spark):
    vectors = [[1.0, 2.0]] * 9 + [
        [1.0, 0.0, 0.0],
        [-1.0, 0.0, 0.0],
        [5.0],
        *INVALID_EMBEDDINGS,
    ]
    rows = [(id_, vector, 0) for id_, vector in enumerate(vectors)]
    embeddings = make_df(spark, rows + rows[:3] + [(None, [1.0, 2.0], 0)], SCHEMA)
    result_df = nearest_neighbours(
        embeddings, embeddings.where("vec_id = 2 OR vec_id > 8"), 3, 64
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (2, 1, 0),
        (2, 2, 1),
        (2, 3, 3),
        (9, 1, 10),
        (10, 1, 9),
    ]


@pytest.mark.parametrize("list_vectors", [24, 1024])
def test_clusters_match_brute_force(spark, list_vectors):
    rng = np.random.default_rng(6)
    centre = rng.normal(size=8)
    vectors = as_lists(rng.normal(size=(350, 8))) + as_lists(rng.normal(size=(40, 3)))
    vectors += as_lists(centre + 0.25 * rng.normal(size=(150, 8))) + as_lists(
        [centre] * 40
    )
    vectors += as_lists(1 + 0.3 * rng.normal(size=(20, 12))) + INVALID_EMBEDDINGS * 2
    rows = [
        (id_, vector, (0, 0, 0, 1, None)[id_ % 5]) for id_, vector in enumerate(vectors)
    ]

    def is_near_duplicate(a, b):
        comparable = a[0] is not None and b[0] is not None and len(a[0]) == len(b[0])
        return (
            comparable
            and a[1] is not None
            and a[1] == b[1]
            and cosine(a[0], b[0]) >= 0.93
        )

    n_valid = len(vectors) - 2 * len(INVALID_EMBEDDINGS)
    items = {
        id_: (np.array(vector) if id_ < n_valid else None, label)
        for id_, vector, label in rows
    }
    result_df = cluster_embeddings(
        make_df(spark, rows + rows[:30], SCHEMA), 0.93, list_vectors, 300
    )
    expected = classes_by_brute_force(items, is_near_duplicate)
    assert sorted(map(tuple, result_df.collect())) == [
        (id_, *values) for id_, values in expected.items()
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], SCHEMA)
    assert cluster_embeddings(empty_df).collect() == []
    assert nearest_neighbours(empty_df, empty_df).collect() == []
