"""Test merged Burrows-Wheeler transforms against a naive suffix sort."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from counterfoil.llm.bwt import merge_transforms, transform
from counterfoil.llm.ragged import Ragged

STRINGS = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=30).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


@settings(max_examples=300, deadline=None, database=None)
@given(SHARDS, st.integers(1, 12))
def test_merge_returns_sorted_suffix_order_and_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        transforms.append(
            transform(Ragged.of_rows([list(string) for string in strings], np.uint8))
        )
        shard_suffixes = [
            string[i : i + depth] for string in strings for i in range(len(string))
        ] + [b""]
        suffixes += [shard_suffixes[position] for position in transforms[-1].places]

    interleave, lcp = merge_transforms(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(suffixes)))
    assert merged == sorted(suffixes)
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


def test_transform_matches_known_bwt():
    symbols = transform(Ragged.of_rows([list(b"banana")], np.uint8)).symbols
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in symbols) == "annb$aa"
    )
