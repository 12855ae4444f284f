"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from counterfoil.llm.ragged import Ragged, run_start_mask, find_sorted, concat_ranges

_BLOCK_SIZE = 64


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors, each stored as distinct term ids with positive weights."""

    terms: Ragged
    weights: np.ndarray

    def entries(self, rows: np.ndarray) -> Ragged:
        """Return the indices into `weights` for the given rows."""
        lengths = self.terms.lengths[rows]
        return Ragged.of_lengths(
            concat_ranges(self.terms.offsets[rows], lengths), lengths
        )


class BlockMaxIndex:
    """Posting lists split into blocks of 64 consecutive rows, with each block's maximum weight."""

    def __init__(self, rows: SparseRows) -> None:
        self._n_blocks = -(-len(rows.terms) // _BLOCK_SIZE)
        keys = (
            rows.terms.values.astype(np.int64) * self._n_blocks
            + rows.terms.owners // _BLOCK_SIZE
        )
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(run_start_mask(keys[order]))
        self._keys = keys[order][starts]
        self._postings = Ragged(rows.terms.owners[order], np.append(starts, len(keys)))
        self._weights = rows.weights[order]
        self._maxima = np.maximum.reduceat(self._weights, starts)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive dot product for each query, and their scores.

        Ties go to the lower row index, and unfilled slots have row -1 and score 0. Each query scans
        blocks by descending upper bound, until the next bound is below its k-th best score.
        """
        bounds = self._bounds(queries)
        top_rows = np.full((len(bounds), k), -1)
        top_scores = np.zeros((len(bounds), k))
        active = np.arange(len(bounds))
        for blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            bound = bounds[active, blocks[active]]
            active = active[(bound > 0) & (bound >= top_scores[active, -1])]
            if not len(active):
                break
            active_blocks = blocks[active]
            candidates = np.hstack(
                [
                    top_rows[active],
                    active_blocks[:, None] * _BLOCK_SIZE + np.arange(_BLOCK_SIZE),
                ]
            )
            scores = np.hstack(
                [top_scores[active], self._products(queries, active, active_blocks)]
            )
            top_indices = np.lexsort((candidates, -scores))[:, :k]
            top_rows[active] = np.take_along_axis(candidates, top_indices, axis=1)
            top_scores[active] = np.take_along_axis(scores, top_indices, axis=1)
        return top_rows, top_scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on the dot product for each query and block."""
        first_keys = queries.terms.values.astype(np.int64) * self._n_blocks
        starts = np.searchsorted(self._keys, first_keys)
        n_lists = np.searchsorted(self._keys, first_keys + self._n_blocks) - starts
        list_indices = concat_ranges(starts, n_lists)
        cell_offsets = np.repeat(
            queries.terms.owners * self._n_blocks - first_keys, n_lists
        )
        term_bounds = np.repeat(queries.weights, n_lists) * self._maxima[list_indices]
        shape = (len(queries.terms), self._n_blocks)
        return np.bincount(
            cell_offsets + self._keys[list_indices], term_bounds, shape[0] * shape[1]
        ).reshape(shape)

    def _products(
        self, queries: SparseRows, query_indices: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the dot products of each selected query with the rows of its block."""
        entries = queries.entries(query_indices)
        terms = queries.terms.values[entries.values].astype(np.int64)
        list_indices = find_sorted(
            self._keys, terms * self._n_blocks + blocks[entries.owners]
        )
        entries = entries.where(list_indices >= 0)
        list_indices = list_indices[list_indices >= 0]
        starts = self._postings.offsets[list_indices]
        lengths = self._postings.offsets[list_indices + 1] - starts
        postings = concat_ranges(starts, lengths)
        row_offsets = self._postings.values[postings] % _BLOCK_SIZE
        cell_indices = np.repeat(entries.owners * _BLOCK_SIZE, lengths) + row_offsets
        term_scores = (
            np.repeat(queries.weights[entries.values], lengths)
            * self._weights[postings]
        )
        return np.bincount(
            cell_indices, term_scores, len(query_indices) * _BLOCK_SIZE
        ).reshape(-1, _BLOCK_SIZE)
