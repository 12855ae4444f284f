"""Test quality and toxicity scoring on held-out data, and block-max search against brute force."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from counterfoil.llm import queries
from counterfoil.llm.block_max import BlockMaxIndex, SparseRows
from counterfoil.llm.quality import fit_quality_model
from counterfoil.llm.ragged import Ragged
from counterfoil.llm.settings import QUALITY_SPLIT, TOXICITY_SPLIT, read_table
from counterfoil.llm.toxicity import score_toxicity, drop_toxic_documents
from counterfoil.llm.training import Calibration
from tests.llm.support import make_df, generate_text

LABELS_SCHEMA = "doc_id long, label int"
REPORTS = [
    (queries.quality_scores, QUALITY_SPLIT),
    (queries.toxicity_scores, TOXICITY_SPLIT),
]


def score_quality(documents, labels):
    return fit_quality_model(documents, labels).score(documents)


@pytest.mark.parametrize("report, split", REPORTS)
def test_held_out_precision_and_recall(spark, data_root, report, split):
    folder = str(data_root / "sf0.1")
    held_out_df = report(spark, folder).where("held_out")
    rows = held_out_df.join(read_table(spark, folder, "labels"), "doc_id").collect()
    for label in (0, 1):
        true_ids = {row.doc_id for row in rows if row[split.column] == label}
        predicted_ids = {row.doc_id for row in rows if row.predicted == label}
        assert len(true_ids & predicted_ids) >= 0.85 * max(
            len(true_ids), len(predicted_ids)
        )


@pytest.mark.parametrize("report, split", REPORTS)
def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, sample_dir, tmp_path, report, split
):
    label = F.col(split.column)
    flipped = F.when(split.held_out(), 1 - label).otherwise(label)
    labels = read_table(spark, sample_dir, "labels").withColumn(split.column, flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    actual = sorted(report(spark, sample_dir).collect())
    assert actual == sorted(report(spark, str(tmp_path)).collect())
    for row in actual:
        fold = zlib.crc32(str(row.doc_id).encode()) % split.folds
        assert row.held_out == (fold == split.held_out_fold)
        assert row.predicted == (row.score >= 0.7)


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_handles_edge_case_documents_and_invalid_labels(spark, score):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "word " * 200_000),
        (None, "x"),
    ]
    documents = make_df(spark, rows)
    assert {
        row.score
        for row in score(documents, make_df(spark, [], LABELS_SCHEMA)).collect()
    } == {0.5}
    assert (
        score(make_df(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)).collect()
        == []
    )
    dirty_labels = [(1, 1), (1, 0), (2, None), (3, 0), (4, 7), (None, 1), (9, 1)]
    for labels in (dirty_labels, [(3, 1), (4, 1)]):
        actual = score(documents, make_df(spark, labels, LABELS_SCHEMA)).collect()
        assert sorted(row.doc_id for row in actual) == [1, 2, 3, 3, 4]
        assert all(0 < row.score < 1 for row in actual)


def test_drops_toxic_documents_and_reports_neighbours_as_evidence(spark):
    rng = random.Random(8)
    # Nonsense words stand in for real toxic terms.
    toxic_terms = ["Gronk", "blérg", "snarf"]

    def make_text(is_toxic):
        return f"{generate_text(rng, 80, 300)} “{'”, '.join(rng.choices(toxic_terms, k=3 * is_toxic))}”"

    examples = make_df(spark, [(id_, make_text(id_ % 5 == 0)) for id_ in range(300)])
    labels = make_df(
        spark, [(id_, int(id_ % 5 == 0)) for id_ in range(300)], LABELS_SCHEMA
    )
    documents = make_df(
        spark, [(0, make_text(False)), (1, make_text(True).upper()), (2, None)]
    )
    scores = score_toxicity(documents, labels, labelled=examples, neighbours=5)
    clean, toxic, empty = scores.orderBy("doc_id").collect()
    assert clean.score == empty.score < 0.05 and clean.evidence == []
    assert (
        toxic.score > 0.9
        and [neighbour.doc_id % 5 for neighbour in toxic.evidence] == [0] * 5
    )
    assert toxic.evidence == sorted(
        toxic.evidence, key=lambda neighbour: (-neighbour.cosine, neighbour.doc_id)
    )
    filtered_df = drop_toxic_documents(documents, scores, 0.7)
    assert filtered_df.dtypes == documents.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 2]


def test_detects_toxic_passage_regardless_of_document_length(spark):
    rng = random.Random(12)
    # Nonsense words stand in for real toxic terms.
    toxic_phrase = "gronk blerg snarf"
    rows = [
        (id_, f"{generate_text(rng, 80, 300)} {toxic_phrase * (id_ % 5 == 0)}")
        for id_ in range(300)
    ]
    labels = make_df(
        spark, [(id_, int(id_ % 5 == 0)) for id_ in range(300)], LABELS_SCHEMA
    )
    padding_sizes = [(2000, 0), (0, 20_000), (1023, 20_000), (20_000, 0), (600_000, 7)]
    texts = [
        f"{'w1 ' * before}{toxic_phrase}{' w2' * after}"
        for before, after in padding_sizes
    ]
    rows += enumerate(["w1 " * 20_000, *texts], 300)
    scores = score_toxicity(make_df(spark, rows), labels)
    clean, *toxic = scores.where("doc_id >= 300").orderBy("doc_id").collect()
    assert clean.score < 0.05 and clean.evidence == []
    assert min(row.score for row in toxic) >= 0.7
    assert [row[1:] for row in toxic] == [toxic[0][1:]] * len(padding_sizes)


def test_neighbours_include_examples_sharing_a_phrase_but_exclude_duplicates(spark):
    rng = random.Random(13)
    # Nonsense words stand in for real toxic terms.
    phrase = f"gronk blerg snarf {generate_text(rng, 40, 300)}"
    toxic = [f"{phrase} {generate_text(rng, 40, 300)}" for _ in range(30)]
    duplicates = [text.upper() for text in toxic] + [
        f"{text} {phrase}" for text in toxic[-3:]
    ]
    texts = [*toxic, *duplicates, *(generate_text(rng, 80, 300) for _ in range(200))]
    labels = [(id_, int(id_ < len(toxic + duplicates))) for id_ in range(len(texts))]
    documents = make_df(spark, list(enumerate(texts)))
    scores = score_toxicity(
        documents, make_df(spark, labels, LABELS_SCHEMA), neighbours=100
    )
    neighbour_ids = sorted(
        neighbour.doc_id for neighbour in scores.where("doc_id = 0").first().evidence
    )
    assert len(neighbour_ids) == len(toxic) and neighbour_ids == list(range(len(toxic)))


def test_max_indicators_drops_whole_training_examples(spark):
    documents = make_df(
        spark, [(id_, "good text" if id_ % 2 else "B@D") for id_ in range(30)]
    )
    labels = make_df(spark, [(id_, id_ % 2) for id_ in range(30)], LABELS_SCHEMA)
    model = fit_quality_model(documents, labels, max_indicators=1)
    assert {row.score for row in model.score(documents).collect()} == {0.5}


def test_block_max_search_is_exact_with_ties():
    def to_sparse(dense):
        terms = Ragged.of_lengths(np.nonzero(dense)[1], (dense > 0).sum(axis=1))
        return SparseRows(terms, dense[dense > 0])

    rng = np.random.default_rng(9)
    index_vectors, query_vectors = (
        rng.integers(1, 5, (size, 60)) / 4 * (rng.random((size, 60)) < 0.04)
        for size in (700, 200)
    )
    rows, products = BlockMaxIndex(to_sparse(index_vectors)).search(
        to_sparse(query_vectors), 30
    )
    all_products = query_vectors @ index_vectors.T
    top_k = np.argsort(-all_products, axis=1, kind="stable")[:, :30]
    assert np.array_equal(products, np.take_along_axis(all_products, top_k, axis=1))
    assert np.array_equal(rows, np.where(products > 0, top_k, -1))


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(10)
    outputs = rng.normal(size=20_000)
    fitted = Calibration.fit(
        outputs, rng.random(20_000) < Calibration(2.0, -1.0)(outputs)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)
