"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from counterfoil.llm import queries
from counterfoil.llm.repeats import remove_repeats, deduplicate_substrings
from tests.llm.support import apply_random_edits, make_df, generate_text


def find_repeats_by_brute_force(rows, width):
    encoded_texts = [
        (id_, (text or "").encode()) for id_, text in rows if id_ is not None
    ]
    window_counts = Counter(
        data[i : i + width]
        for _, data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    results = []
    for id_, data in encoded_texts:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                mask[i : i + width] = b"\1" * width
        retained_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        results.append(
            (
                id_,
                len(data),
                [match.span() for match in re.finditer(b"\1+", mask)],
                retained_bytes,
            )
        )
    return sorted(results)


def make_edge_case_corpus():
    rng = random.Random(1)
    passage = generate_text(rng, 70)
    base_text = generate_text(rng, 300)
    long_text = generate_text(rng, 50_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "c" * 199,
        "ab" * 700,
        "né " * 300,
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage[rng.randrange(90) :]} {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, base_text, 4) for _ in range(8)] + [
        base_text,
        base_text,
        "\0" * 400 + "x",
    ]
    texts += [
        long_text,
        long_text[130_900:131_300],
        long_text[262_000:262_200],
        long_text[5000:5199],
    ]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(6)]
    text_to_split = generate_text(rng, 60)
    texts += [
        text_to_split,
        text_to_split[:190],
        text_to_split[190:],
        f"{generate_text(rng, 45)} | " * 2,
    ]
    duplicate_text = generate_text(rng, 50)
    return [
        *enumerate(texts),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, generate_text(rng, 50)),
        (None, text_to_split),
    ]


@pytest.mark.parametrize("width, crowd", [(200, 1024), (200, 3), (17, 8)])
def test_remove_repeats_matches_brute_force(spark, width, crowd):
    rows = make_edge_case_corpus()
    result_rows = remove_repeats(make_df(spark, rows), width, crowd).collect()
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], row.kept)
        for row in result_rows
    ]
    assert sorted(actual) == find_repeats_by_brute_force(rows, width)


def test_deduplication_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    rows = [
        (1, "ä0123456789é one", 16),
        (2, "Ĥ0123456789è two", 16),
        (3, "0123456789", 10),
        (4, None, None),
        (5, "untouched", 9),
    ]
    documents_df = make_df(spark, rows, "doc_id long, text string, n_chars long")
    deduplicated_df = deduplicate_substrings(documents_df, 10)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (1, " one", 4),
        (2, " two", 4),
        (4, "", None),
        (5, "untouched", 9),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_df(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            id_,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for id_, size, spans, retained_bytes in find_repeats_by_brute_force(rows, 200)
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
