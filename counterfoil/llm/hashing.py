"""64-bit hashes of the words, word n-grams and byte windows of a batch of texts."""

import numpy as np

from counterfoil.llm.ragged import Ragged, concat_ranges, true_runs

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Lookup tables for `translate_bytes`.
ASCII_LOWER = bytes(range(256)).lower()
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def translate_bytes(texts: Ragged, table: bytes) -> Ragged:
    """Map every byte through a 256-entry lookup table."""
    return texts.with_values(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    )


def word_spans(
    texts: Ragged, word_bytes: bytes = NOT_SPACE
) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (per text) and lengths of byte runs that `word_bytes` maps to 1."""
    word_mask = translate_bytes(texts, word_bytes)
    starts, ends = true_runs(word_mask.with_values(word_mask.values.view(bool)))
    return starts, ends - starts.values


def word_hashes(texts: Ragged) -> Ragged:
    """Hash each word of each text. Words are separated by ASCII whitespace."""
    starts, lengths = word_spans(texts)
    return starts.with_values(span_hashes(texts.values, starts.values, lengths))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the bytes of each span."""
    windows = _uint64_windows(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        windows[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, mix64(mix64(blocks) + offsets.astype(np.uint64)))
    return mix64(hashes + lengths.astype(np.uint64))


def ngram_hashes(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of `width` words. Shorter texts produce one hash, and empty texts none."""
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values
    for offset in range(1, width):
        hashes = mix64(hashes) + np.roll(words.values, -offset) * (remaining > offset)
    is_ngram_start = remaining >= width
    is_ngram_start[words.offsets[:-1][words.lengths > 0]] = True
    return words.with_values(mix64(hashes)).where(is_ngram_start)


def window_hashes(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash every complete sliding window of `width` bytes."""
    hashed_width = min(width, 8)
    hashes = mix64(
        (_uint64_windows(data) & _LOW_BYTE_MASKS[hashed_width]) + np.uint64(seed)
    )
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashed_width += step
    return hashes[: len(data) - width + 1]


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
