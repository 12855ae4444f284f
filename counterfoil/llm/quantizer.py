"""IVF-PQ: inverted lists with product-quantised residuals (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from counterfoil.llm.ragged import Ragged

_CODEWORDS = 256
_LLOYD_STEPS = 8
_POINTS_PER_STEP = 1024

# Allows for float32 rounding error, so distance bounds never prune a pair at the threshold.
DISTANCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantizer:
    """Coarse `centroids` plus a codebook of up to 256 codewords for each residual subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @staticmethod
    def fit(sample: np.ndarray, n_lists: int, n_subspaces: int) -> Quantizer:
        """Train the centroids and codebooks. `sample` must be in random order."""
        centroids = _k_means(sample, n_lists)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        subspaces = np.array_split(residuals, min(n_subspaces, sample.shape[1]), axis=1)
        return Quantizer(
            centroids, [_k_means(subvectors, _CODEWORDS) for subvectors in subspaces]
        )

    def assign(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, Ragged]:
        """Return each point's nearest inverted list and the lists to probe.

        A list is probed if its boundary with the nearest list is within `reach` of the point.
        """
        distances = _squared_distances(points, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        probe_mask = (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * centroid_distances * reach + DISTANCE_TOLERANCE
        )
        probes = Ragged.of_lengths(
            np.nonzero(probe_mask)[1].astype(np.int32), probe_mask.sum(axis=1)
        )
        return list_ids.astype(np.int32), probes

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code and its Euclidean reconstruction error."""
        codes, squared_errors = [], np.zeros(len(points))
        for subvectors, codebook in zip(
            self._subspaces(points - self.centroids[list_ids]), self.codebooks
        ):
            codes.append(_nearest_centroids(subvectors, codebook))
            squared_errors += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_errors)

    def squared_distances(
        self, codes: np.ndarray, list_id: int, points: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from one list's PQ codes to raw points using lookup tables."""
        distances = np.zeros((len(codes), len(points)), np.float32)
        subspaces = self._subspaces(points - self.centroids[list_id])
        for codeword_ids, subvectors, codebook in zip(
            codes.T, subspaces, self.codebooks
        ):
            distances += _squared_distances(codebook, subvectors)[codeword_ids]
        return distances

    def _subspaces(self, residuals: np.ndarray) -> list[np.ndarray]:
        return np.array_split(residuals, len(self.codebooks), axis=1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(points, range(_POINTS_PER_STEP, len(points), _POINTS_PER_STEP))
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = np.unique(points[:k], axis=0)
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments)
        sums = np.stack(
            [np.bincount(assignments, column) for column in points.T], axis=1
        )
        centroids = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(points.dtype)
    return centroids
