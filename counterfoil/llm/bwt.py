"""Build Burrows-Wheeler transforms of string collections and merge them without a new suffix sort.

The merge uses the interleave refinement of Holt and McMillan (2014). As in Egidi and Manzini
(2017), the pass that separates two adjacent rows gives their longest common prefix (LCP) length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from counterfoil.llm.ragged import Ragged, run_start_mask, run_lengths

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The BWT of a shard's strings, with one row per suffix in sorted order.

    `symbols` holds the preceding byte's value plus one, or 0 at the start of a string. `places`
    holds the suffix's byte offset within the shard, or -1 for a string terminator.
    """

    symbols: np.ndarray
    places: np.ndarray


def transform(strings: Ragged) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard."""
    ends = strings.offsets[1:]
    text = np.insert(strings.values.astype(np.uint16) + 1, ends, 0)
    order = _suffix_array(text)
    return BurrowsWheelerTransform(
        text[order - 1], np.insert(np.arange(len(strings.values)), ends, -1)[order]
    )


def merge_transforms(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows by their first `depth` bytes, reading only the transforms.

    Returns the global row indices in merged order, and each row's LCP length with the previous
    row, capped at `depth`. Common prefixes never extend past the end of a string.

    Rows with the same prefix so far form a block, identified by its first merged position. Each
    pass stable-sorts rows by symbol, which orders the suffixes that are one byte longer. Only rows
    that changed block in the previous pass can cause further splits, so only those are processed.
    """
    symbols = np.concatenate([shard.symbols for shard in shards])
    size = len(symbols)
    lf = _lf_mapping(shards)
    first_symbol = np.empty_like(symbols)
    first_symbol[lf] = symbols

    active = np.argsort(first_symbol, kind="stable")
    starts = np.flatnonzero(
        run_start_mask(first_symbol[active]) | (first_symbol[active] == 0)
    )
    sizes = run_lengths(starts, size)
    block = np.empty(size, np.int32)
    block_end = np.empty(size, np.int32)
    lcp = np.full(size, depth, np.int32)
    block_end[starts], lcp[starts] = starts + sizes, 0
    block[active] = new_block = np.repeat(starts.astype(np.int32), sizes)

    for prefix_length in range(1, depth):
        prev_symbols = symbols.take(active)
        symbol_order = prev_symbols.argsort(kind="stable")[
            len(prev_symbols) - np.count_nonzero(prev_symbols) :
        ]
        if not len(symbol_order):
            break
        active = lf.take(active).take(symbol_order)
        old_block = block.take(active)
        subblock_offsets = (
            run_start_mask(old_block) | run_start_mask(new_block.take(symbol_order))
        ).nonzero()[0]
        sizes = run_lengths(subblock_offsets, len(active))
        old_block = old_block.take(subblock_offsets)

        # Rows that don't move have the smallest successors, so sub-blocks go at the block's end.
        first_subblocks = run_start_mask(old_block).nonzero()[0]
        split_blocks = old_block.take(first_subblocks)
        first_active = subblock_offsets.take(first_subblocks)
        remainder_end = block_end.take(split_blocks) - run_lengths(
            first_active, len(active)
        )
        starts = subblock_offsets + (remainder_end - first_active).repeat(
            run_lengths(first_subblocks, len(subblock_offsets))
        )
        block_end[split_blocks] = remainder_end
        block_end[starts] = starts + sizes

        is_new_block = starts != old_block
        active = active[is_new_block.repeat(sizes)]
        starts = starts[is_new_block]
        sizes = sizes[is_new_block]
        lcp[starts] = prefix_length
        block[active] = new_block = starts.astype(np.int32).repeat(sizes)

    interleave = np.sort(block.astype(np.int64) << 32 | np.arange(size)) & (2**32 - 1)
    return interleave, lcp


def _lf_mapping(shards: Sequence[BurrowsWheelerTransform]) -> np.ndarray:
    """Map each row to the row in the same shard whose suffix starts one symbol earlier."""
    lf = np.empty(sum(len(shard.symbols) for shard in shards), np.int64)
    offset = 0
    for shard in shards:
        rows = offset + np.argsort(shard.symbols, kind="stable")
        lf[rows] = np.arange(offset, offset + len(rows))
        offset += len(rows)
    return lf


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling, re-sorting only the tied suffixes."""
    size = len(text)
    padded = np.append(text, np.zeros(_SYMBOLS_PER_KEY, text.dtype)).astype(np.int64)
    padded[:size] += 1
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]

    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = (
            rank[order[tied]] * (size + 1)
            + rank[np.minimum(order[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return order
