"""Tests for the Jaccard similarity join and clustering against a brute-force reference."""

import random

import pytest

from counterfoil.llm import jaccard, queries
from counterfoil.llm.components import connected_components
from counterfoil.llm.frames import workspace
from counterfoil.llm.jaccard import jaccard_classes, drop_near_duplicates
from tests.llm.support import (
    classes_by_brute_force,
    components_by_brute_force,
    apply_random_edits,
    make_df,
    generate_text,
)


def cluster_by_brute_force(rows, width, percent):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[i : i + width]) for i in starts}

    def is_similar(a, b):
        return a and 100 * len(a & b) >= percent * len(a | b)

    shingle_sets = {id_: get_shingles(text) for id_, text in rows if id_ is not None}
    clusters = classes_by_brute_force(shingle_sets, is_similar)
    return sorted((id_, len(shingle_sets[id_]), *clusters[id_]) for id_ in shingle_sets)


def make_edge_case_corpus():
    rng = random.Random(2)
    texts = [None, "", " \n", "One two", "one\tTWO ", "two one", "É", "é", "a b", "a b"]
    hot_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 40)
    chained_text = generate_text(rng, 200)
    texts += [apply_random_edits(rng, hot_text, rng.randrange(5)) for _ in range(90)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(30))}" for _ in range(40)
    ]
    for _ in range(30):
        texts.append(chained_text := apply_random_edits(rng, chained_text, 3))
    prefix_words = generate_text(rng, 23).split()
    texts += [" ".join(prefix_words[:size]) for size in (23, 20, 17, 14)]
    long_text = generate_text(rng, 9000)
    texts += [
        "x " * 50,
        long_text,
        apply_random_edits(rng, long_text, 100),
        *(generate_text(rng, 8, 3) for _ in range(40)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [*rows, *rows[:20], (None, hot_text)]


@pytest.mark.parametrize(
    "width, percent, group_tokens", [(4, 85, 2000), (5, 80, 2**17), (2, 30, 900)]
)
def test_clusters_match_brute_force(spark, width, percent, group_tokens):
    rows = make_edge_case_corpus()
    result_df = jaccard_classes(
        make_df(spark, rows), width, percent / 100, group_tokens
    )
    assert sorted(map(tuple, result_df.collect())) == cluster_by_brute_force(
        rows, width, percent
    )


@pytest.mark.parametrize("width, percent, group_tokens", [(4, 85, 600), (2, 30, 900)])
def test_clusters_without_link_counts_match_brute_force(
    spark, width, percent, group_tokens
):
    rows = make_edge_case_corpus()
    documents_df = make_df(spark, rows)
    result_df = jaccard_classes(
        documents_df, width, percent / 100, group_tokens, count_links=False
    )
    expected = [
        (id_, size, root)
        for id_, size, _, root in cluster_by_brute_force(rows, width, percent)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_dense_cluster_requires_few_visits_per_document(spark, monkeypatch):
    original_visits = jaccard._visits
    visit_counts = []

    def spy_on_visits(*args):
        visits_df = original_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(jaccard, "_visits", spy_on_visits)
    rng = random.Random(5)
    base_text = generate_text(rng, 200)
    rows = [(id_, apply_random_edits(rng, base_text, 1)) for id_ in range(2000)]
    result_df = jaccard_classes(
        make_df(spark, rows), group_tokens=2**12, count_links=False
    )
    assert {row.component_id for row in result_df.collect()} == {0}
    assert sum(visit_counts) < 5 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(0), 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (3, "short"),
        (8, None),
        (9, None),
    ]
    documents_df = make_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (3, f"{text} more"),
        (8, None),
        (9, None),
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input_returns_no_rows(spark, count_links):
    assert jaccard_classes(make_df(spark, []), count_links=count_links).collect() == []


def test_connected_components_handles_long_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(120)] + [(999, leaf) for leaf in range(500, 560)]
    with workspace(spark, "test") as save:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), save
        )
        assert dict(components_df.collect()) == components_by_brute_force(edges)


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report_df = queries.near_duplicates(spark, sample_dir)
    report_df = report_df.select("doc_id", "n_shingles", "n_links", "component_id")
    assert sorted(map(tuple, report_df.collect())) == cluster_by_brute_force(
        rows, 4, 85
    )
