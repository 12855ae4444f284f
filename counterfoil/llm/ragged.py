"""Ragged arrays backed by flat NumPy arrays, and helpers to split and regroup Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array of text bytes or list items. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_lengths(values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> Ragged:
        return Ragged(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @staticmethod
    def of_rows(rows: Sequence[Sequence], dtype: type) -> Ragged:
        values = np.concatenate(
            [np.empty(0, dtype), *(np.asarray(row, dtype) for row in rows)]
        )
        return Ragged.of_lengths(values, [len(row) for row in rows])

    @staticmethod
    def of_bytes(column: pa.Array) -> Ragged:
        """Return a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return Ragged(values, offsets - offsets[0])

    @staticmethod
    def of_lists(column: pa.Array) -> Ragged:
        """Return a view of a list column, which must not contain nulls."""
        return Ragged.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Ragged:
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the rows at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, *others: Ragged) -> Ragged:
        """Concatenate each row with the corresponding rows of `others`."""
        arrays = (self, *others)
        stacked = Ragged.of_lengths(
            np.concatenate([array.values for array in arrays]),
            np.concatenate([array.lengths for array in arrays]),
        )
        interleaved = stacked.take(
            np.arange(len(stacked)).reshape(len(arrays), -1).T.ravel()
        )
        return Ragged(interleaved.values, interleaved.offsets[:: len(arrays)])

    def counted(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_start = run_start_mask(sorted_rows.values)
        is_start[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_start), np.diff(
            np.flatnonzero(is_start), append=len(is_start)
        )

    def distinct(self) -> Ragged:
        return self.counted()[0]

    def sums(self) -> np.ndarray:
        return np.bincount(self.owners, self.values, len(self)).astype(np.float64)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_structs(self, **fields: np.ndarray) -> pa.Array:
        """Build an Arrow list-of-structs array from `fields`, using this array's row offsets."""
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), structs)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """Return the lengths of consecutive runs, given their starts and the end of the last run."""
    lengths = np.empty_like(starts)
    lengths[:-1], lengths[-1:] = starts[1:], end
    lengths -= starts
    return lengths


def true_runs(flags: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the starts and exclusive ends of each row's true runs, as `flags.values` indices."""
    is_nonempty = flags.lengths > 0
    is_start = run_start_mask(flags.values)
    is_start[flags.offsets[:-1][is_nonempty]] = True
    starts = np.flatnonzero(is_start & flags.values)
    ends = np.flatnonzero(np.roll(is_start, -1) & flags.values) + 1
    return Ragged(starts, np.searchsorted(starts, flags.offsets)), ends


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `target_bytes` of a text column."""
    for batch in batches:
        starts = Ragged.of_bytes(batch[column]).offsets[:-1]
        yield from _slice_batch(batch, run_start_mask(starts // target_bytes))


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by the integer `keys`."""
    for batch in align_batches_to_groups(batches, *keys):
        yield from _slice_batch(batch, _group_start_mask(batch, keys))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by the integer `keys` so that no group spans two batches."""
    pending_group = []
    for batch in batches:
        if len(batch):
            batch = pa.concat_batches([*pending_group, batch])
            last_group_start = int(np.flatnonzero(_group_start_mask(batch, keys))[-1])
            pending_group = [batch.slice(last_group_start)]
            if last_group_start:
                yield batch.slice(0, last_group_start)
    yield from pending_group


def _group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.any([run_start_mask(batch[key].to_numpy()) for key in keys], axis=0)


def _slice_batch(
    batch: pa.RecordBatch, is_start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*np.flatnonzero(is_start).tolist(), len(batch)]):
        yield batch.slice(start, end - start)
