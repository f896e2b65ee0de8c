"""Product quantisation grid for the inverted multi-index: codebook fitting and cell traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from strainscope.llm.vectors import to_padded_matrix

_LLOYD_STEPS = 15


def scale_rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their L2 norms, each scaled by a power of two to avoid overflow and preserve cosines."""
    matrix = to_padded_matrix(vectors, width)
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix[:, :width], np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _normalize_and_split(vectors: pa.Array, width: int) -> list[np.ndarray]:
    matrix, norms = scale_rows(vectors, width)
    return np.hsplit(matrix / norms[:, None], 2)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting each point's own squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Fit k-means centroids, initialised from the first distinct points of an already shuffled sample."""
    centroids = points[
        np.resize(np.sort(np.unique(points, axis=0, return_index=True)[1]), size)
    ]
    for _ in range(_LLOYD_STEPS):
        assignments = _centroid_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=size)[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


@dataclass(frozen=True)
class ProductGrid:
    """A product quantiser with one codebook per half of a unit vector. A cell pairs one centroid from each."""

    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Array, dimensions: int, size: int) -> "ProductGrid":
        """Fit two codebooks of ``size`` centroids each. Vectors of odd dimension are zero-padded."""
        halves = (
            _normalize_and_split(sample, dimensions + dimensions % 2)
            if len(sample)
            else np.zeros((2, 1, 1))
        )
        return cls(np.array([_fit_codebook(half, size) for half in halves]))

    @property
    def size(self) -> int:
        """Number of centroids per codebook."""
        return self.codebooks.shape[1]

    @property
    def width(self) -> int:
        """Number of dimensions per vector, including padding."""
        return 2 * self.codebooks.shape[2]

    def distances(self, vectors: pa.Array) -> list[np.ndarray]:
        """Return the vector-to-centroid distance matrix for each half."""
        return [
            *map(
                _centroid_distances,
                _normalize_and_split(vectors, self.width),
                self.codebooks,
            )
        ]

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return the id of each vector's nearest cell."""
        row_distances, column_distances = self.distances(vectors)
        return row_distances.argmin(axis=1) * self.size + column_distances.argmin(
            axis=1
        )

    def walk(
        self, row_distances: np.ndarray, column_distances: np.ndarray
    ) -> Iterator[int]:
        """Yield all cells by ascending summed distance from one vector. The heap holds only the frontier."""
        rows = np.argsort(row_distances).tolist()
        columns = np.argsort(column_distances).tolist()
        size = self.size
        row_distances = row_distances[rows].tolist()
        column_distances = column_distances[columns].tolist()
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heappop(frontier)
            yield rows[i] * size + columns[j]
            if j == 0 and i + 1 < size:
                heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )
            if j + 1 < size:
                heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
