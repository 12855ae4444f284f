"""End-to-end pipeline tests on sample documents with injected test cases."""

import random
import uuid
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from counterfoil.llm.settings import VOCABULARY_FILE, read_table
from counterfoil.llm.tokens import tokenizer_file
from counterfoil.sources import files
from tests.llm.support import apply_random_edits, generate_text


@pytest.fixture
def work_root(tmp_path, monkeypatch):
    root = tmp_path / "work"
    monkeypatch.setattr(
        files, "work_folder", lambda spark, purpose: str(root / uuid.uuid4().hex)
    )
    return root


def write_corpus(data_dir, documents_df, labels_df):
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, data_root, tmp_path, work_root):
    rng = random.Random(11)
    clean_text = generate_text(rng, 100)
    original_text = generate_text(rng, 300)
    shared_passage = generate_text(rng, 60)
    prefix_a = generate_text(rng, 80)
    prefix_b = generate_text(rng, 80)
    # These texts, including the insults, are synthetic test data.
    injected_texts = {
        -1: clean_text,
        -2: f"{generate_text(rng, 100)} idiot stupid loser moron",
        -3: apply_random_edits(rng, original_text, 2),
        -4: original_text,
        -5: original_text,
        -6: f"{prefix_a}[{shared_passage}]",
        -7: f"{prefix_b}({shared_passage})",
        -8: None,
    }
    documents_df = read_table(spark, data_root / "sf0.01", "documents")
    rows = [(id_, text, None, None, None) for id_, text in injected_texts.items()]
    documents_df = documents_df.union(
        spark.createDataFrame(rows + rows[:1], documents_df.schema)
    )
    data_dir = write_corpus(
        tmp_path, documents_df, read_table(spark, data_root / "sf0.01", "labels")
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_file(VOCABULARY_FILE)))
    actual = defaultdict(list)
    for row in corpus_pipeline.run(spark, data_dir).where("doc_id < 0").collect():
        actual[row.doc_id].append(
            tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        )
    expected_texts = {
        -1: clean_text,
        -5: original_text,
        -6: f"{prefix_a}[]",
        -7: f"{prefix_b}()",
    }
    assert actual == {id_: [text, text] for id_, text in expected_texts.items()}
    assert len(list(work_root.iterdir())) == 1


def test_failed_run_cleans_up_intermediate_tables(
    spark, sample_dir, work_root, monkeypatch
):
    def copy_stage(spark, documents_df, data_dir):
        return files.materialize(documents_df, "copy")

    def failing_stage(spark, documents_df, data_dir):
        raise ValueError(copy_stage(spark, documents_df, data_dir).count())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", copy_stage), ("fail", failing_stage)]
    )
    with pytest.raises(ValueError):
        corpus_pipeline.run(spark, sample_dir)
    assert not list(work_root.iterdir())


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    empty_dfs = (
        read_table(spark, sample_dir, name).limit(0) for name in ("documents", "labels")
    )
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, *empty_dfs)).collect() == []
    )
