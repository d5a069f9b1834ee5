"""An inverted multi-index over L2-normalized vectors.

The method is from Babenko and Lempitsky, "The Inverted Multi-Index" (CVPR 2012). Each half of a
vector has its own codebook, and a cell is a pair of centroids, one from each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from ratebook.llm.arrays import list_lengths, counts_to_parent_indices, concat_ranges

KMEANS_ROUNDS = 12
CALIBRATION_PAIRS = 4_000


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to float64 rows of length ``dim``, zero-padded or wrapped around and summed.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow and
    underflow when squaring.
    """
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (lengths != dim).any():
        flat_indices = (
            counts_to_parent_indices(lengths) * dim
            + concat_ranges(np.zeros_like(lengths), lengths) % dim
        )
        values = np.bincount(flat_indices, values, len(lengths) * dim)
    matrix = values.reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _split_subspaces(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(normalize_rows(matrix), 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_codebook(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's k-means, initialized from the first ``n_centroids`` points."""
    centroids = points[:n_centroids].copy()
    for _ in range(KMEANS_ROUNDS):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def iter_nearest_cells(
    codebooks: list[np.ndarray], matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield every row's nearest cell, then its second nearest, and so on.

    Uses multi-sequence traversal: each subspace's centroids are sorted by distance, and each step
    selects the nearest cell on the frontier of the visited region.
    """
    n_centroids = len(codebooks[0])
    rows = np.arange(len(matrix))
    distances = [
        _distances(subspace, codebook)
        for subspace, codebook in zip(_split_subspaces(matrix), codebooks)
    ]
    first_order, second_order = (
        np.argsort(d, axis=1, kind="stable") for d in distances
    )
    first_dists, second_dists = (np.sort(d, axis=1) for d in distances)
    second_dists = np.pad(second_dists, [(0, 0), (0, 1)], constant_values=np.inf)
    n_visited = np.zeros(first_dists.shape, np.int64)
    frontier = first_dists + second_dists[:, :1]
    for step in range(n_centroids * n_centroids):
        i = frontier[:, : step + 1].argmin(axis=1)
        j = n_visited[rows, i]
        yield first_order[rows, i] * n_centroids + second_order[rows, j]
        n_visited[rows, i] = j + 1
        frontier[rows, i] = first_dists[rows, i] + second_dists[rows, j + 1]


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the number of cells probed per vector, and the resulting measured recall."""

    codebooks: list[np.ndarray]
    n_probes: int
    recall: float

    def probes(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's nearest cells in order. The vector is indexed in the first one."""
        matrix = as_matrix(
            vectors, sum(codebook.shape[1] for codebook in self.codebooks)
        )
        return np.column_stack(
            list(islice(iter_nearest_cells(self.codebooks, matrix), self.n_probes))
        )


def fit_index(
    sample: pa.Array, n_centroids: int, threshold: float, target_recall: float
) -> MultiIndex:
    """Fit codebooks of size ``n_centroids`` and find the probe count that meets the target recall.

    Recall is measured on worst-case pairs: each sampled vector is paired with a synthetic neighbour
    at a cosine similarity of exactly ``threshold``, rotated along a direction in which the sample
    varies. A pair counts as found if either vector probes the other's cell.
    """
    matrix = normalize_rows(as_matrix(sample, int(np.median(list_lengths(sample)))))
    codebooks = [
        _fit_codebook(subspace, n_centroids) for subspace in _split_subspaces(matrix)
    ]

    rng = np.random.default_rng(0)
    anchors, starts, ends = matrix[
        rng.integers(len(matrix), size=(3, CALIBRATION_PAIRS))
    ]
    directions = ends - starts + 1e-6 * rng.standard_normal(anchors.shape)
    directions = normalize_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    neighbours = threshold * anchors + np.sqrt(1 - threshold**2) * directions

    found = np.zeros(CALIBRATION_PAIRS, bool)
    assigned_cells = None
    probe_pairs = zip(
        iter_nearest_cells(codebooks, anchors),
        iter_nearest_cells(codebooks, neighbours),
    )
    for n_probes, cells in enumerate(probe_pairs, 1):
        assigned_cells = assigned_cells or cells
        found |= (cells[0] == assigned_cells[1]) | (cells[1] == assigned_cells[0])
        if found.mean() >= target_recall:
            break
    return MultiIndex(codebooks, n_probes, float(found.mean()))
