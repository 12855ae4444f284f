"""Tests for tokenization against the reference tokenizer and bin packing against the optimum."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from counterfoil.llm import queries
from counterfoil.llm.packing import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
    assemble_sequences,
)
from counterfoil.llm.tokens import tokenize_documents, tokenizer_file
from tests.llm.support import make_df, generate_text


def find_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, rest = lengths[0], lengths[1:]
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(find_min_bins(rest, capacity, candidate) for candidate in candidates)


def count_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(1, 21), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= find_min_bins(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.full(10, 51), 100) == 10
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(4)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "a",
        "it",
        "'s",
        "é",
        "7",
        ".",
        "\xa0",
        " ",
        "　",
    ]
    fragments += ["<|endoftext|>", "<", "漢", "😀", "\x85", "\x1c", "\0"]
    texts = [None, "", " ", generate_text(rng, 3000), "ab" * 5000]
    texts += [
        f"a{char} {char}{char}1 {char}.  {char}'s" for char in map(chr, range(0x600))
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(600)]
    pieces_df = tokenize_documents(
        make_df(spark, list(enumerate(texts))), tokenizer_file(name), 64, 0
    )
    packed_df = pack_pieces(pieces_df, 64)
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids_by_doc[row.doc_id] += ids_by_sequence[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    for id_, text in enumerate(texts):
        assert ids_by_doc[id_] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(5)
    pieces_df = make_df(
        spark, [(7, rng.randint(20, 55)) for _ in range(2000)], "id long, length long"
    )
    without_exchanges, with_exchanges = (
        pack_pieces(pieces_df, 100, part_pieces=60, exchanges=n).collect()
        for n in (0, 3)
    )
    assert len(without_exchanges) == len(with_exchanges) == 2000
    assert count_sequences(with_exchanges, 100) < count_sequences(
        without_exchanges, 100
    )


def test_exchanges_continue_while_sequence_count_decreases(spark):
    rng = random.Random(6)
    rows = [(id_, rng.randint(20, 55)) for id_ in range(600)]
    pieces_df = make_df(spark, rows, "id long, length long")
    limited_packing = pack_pieces(pieces_df, 100, part_pieces=6, exchanges=3).collect()
    default_packing = pack_pieces(pieces_df, 100, part_pieces=6).collect()
    assert sorted((row.id, row.length) for row in default_packing) == rows
    assert count_sequences(default_packing, 100) < count_sequences(limited_packing, 100)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(make_df(spark, [], "length long"), 10).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, [(None,), (0,), (11,), (10,)], "length long"), 10)


def test_report_preserves_tokens_and_packs_efficiently_on_sample_data(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ids_by_doc = {row.doc_id: [*tokenizer.encode(row.text).ids, 0] for row in rows}
    actual = queries.packed_pieces(spark, sample_dir).collect()
    for row in actual:
        expected_ids = np.array(
            ids_by_doc[row.doc_id][row.start :][: row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in actual) == total_tokens
    assert count_sequences(actual, 2048) <= 1.02 * total_tokens / 2048 + 1
