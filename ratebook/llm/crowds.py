"""Dense clusters: vectors so close to a centroid that every pair of them is a near duplicate.

Angles obey the triangle inequality, so two vectors that each lie within half the threshold angle
of a centroid meet the threshold with each other. One cosine similarity per vector therefore
replaces the pairwise comparisons.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratebook.llm.arrays import list_lengths
from ratebook.llm.multi_index import as_matrix, normalize_rows

NO_CLUSTER = -1

# Minimum number of sampled vectors that must be near duplicates of a seed to form a cluster.
MIN_CLUSTER_SAMPLES = 8
SEEDS_PER_CHUNK = 256

# Tightens the membership bound by more than the floating-point error of a cosine.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Unit-length centroids, and the minimum cosine similarity of a member to its centroid."""

    centres: np.ndarray
    least_cosine: float

    def numbers(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's cluster id, or ``NO_CLUSTER`` if too far or of another dimension."""
        n_centroids, dim = self.centres.shape
        if not n_centroids:
            return np.full(len(vectors), NO_CLUSTER)
        cosines = normalize_rows(as_matrix(vectors, dim)) @ self.centres.T
        is_member = (cosines.max(axis=1) >= self.least_cosine) & (
            list_lengths(vectors) == dim
        )
        return np.where(is_member, cosines.argmax(axis=1), NO_CLUSTER)


def find_dense_clusters(sample: pa.Array, threshold: float) -> DenseClusters:
    """Fit a centroid to each dense region of a sample. Missing one only affects performance."""
    matrix = normalize_rows(as_matrix(sample, int(np.median(list_lengths(sample)))))
    chunks = np.array_split(matrix, 1 + len(matrix) // SEEDS_PER_CHUNK)
    n_neighbors = np.concatenate(
        [(seeds @ matrix.T >= threshold).sum(axis=1) for seeds in chunks]
    )
    seeds_by_density = np.argsort(-n_neighbors, kind="stable")[
        : (n_neighbors >= MIN_CLUSTER_SAMPLES).sum()
    ]

    centroids = [matrix[:0]]
    is_unassigned = np.ones(len(matrix), bool)
    for seed in seeds_by_density:
        if is_unassigned[seed]:
            is_neighbor = is_unassigned & (matrix @ matrix[seed] >= threshold)
            if is_neighbor.sum() >= MIN_CLUSTER_SAMPLES:
                centroids.append(matrix[is_neighbor].mean(axis=0, keepdims=True))
                is_unassigned &= ~is_neighbor
    return DenseClusters(
        normalize_rows(np.vstack(centroids)),
        np.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN,
    )
