"""The in-memory part of a posting-list index: balanced centroids and the neighbour graph used to search them.

See Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021).
"""

from collections.abc import Iterator

import numpy as np

GRAPH_DEGREE = 24
BEAM_WIDTH = 32
N_ENTRY_POINTS = 16
MAX_REPLICAS = 6
# A vector lies on the boundary of every cluster whose squared distance is within this factor of the nearest cluster's.
BOUNDARY_RATIO = 1.25

_SPLIT_ROUNDS = 8
_REFINING_ROUNDS = 3
_ROWS_PER_MATMUL = 512
# Added to squared distances so that distance ratios stay defined when a point coincides with a centroid.
_MIN_DISTANCE = 1e-3
MAX_RATIO = 5 / _MIN_DISTANCE


class Centroids:
    """Centroids on a unit sphere, where maximum inner product search reduces to nearest neighbour search.

    Vectors are divided by the largest norm and augmented with an extra dimension that gives them unit
    length. Queries are zero in that dimension. Centroids with nearby ids are also close in space.
    """

    def __init__(self, sample: np.ndarray, n_lists: int, largest_norm: float):
        self._largest_norm = largest_norm
        points = self._lifted(sample)
        self.points = _normalize(np.array(_balanced_kmeans(points, n_lists)))
        for _ in range(_REFINING_ROUNDS):
            sums = self.points.copy()
            np.add.at(
                sums,
                np.concatenate(
                    [nearest[:, 0] for nearest, _ in self._nearest(points, 1)]
                ),
                points,
            )
            self.points = _normalize(sums)

        # Link each centroid to its nearest neighbours, and to its successor in a ring to keep the graph connected.
        nearest = np.vstack(
            [nearest for nearest, _ in self._nearest(self.points, GRAPH_DEGREE + 1)]
        )
        self._neighbours = np.column_stack([nearest, np.roll(np.arange(n_lists), -1)])
        self._entries = np.arange(0, n_lists, max(n_lists // N_ENTRY_POINTS, 1))

    def assign(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's posting list ids: its nearest cluster and those on whose boundary it lies.

        A candidate centroid is pruned if it is closer to an already selected centroid than to the
        vector, because a query that probes one of the two lists will usually probe the other.
        """
        for nearest, distances in self._nearest(self._lifted(vectors), MAX_REPLICAS):
            centroid_distances = _pairwise_distances(
                self.points[nearest], self.points[nearest].swapaxes(1, 2)
            )
            is_selected = distances <= BOUNDARY_RATIO * distances[:, :1]
            for rank in range(1, nearest.shape[1]):
                is_redundant = is_selected[:, :rank] & (
                    centroid_distances[:, rank, :rank] < distances[:, rank, None]
                )
                is_selected[:, rank] &= ~is_redundant.any(axis=1)
            yield from (list_ids[mask] for list_ids, mask in zip(nearest, is_selected))

    def probe(self, queries: np.ndarray, ratio: float) -> Iterator[np.ndarray]:
        """Yield each query's list ids: those beam search finds within `ratio` times the minimum squared distance."""
        for query in np.column_stack(
            [_normalize(queries), np.zeros(len(queries))]
        ).astype(np.float32):
            visited = np.empty(0, int)
            distances = np.empty(0)
            is_open = np.empty(0, bool)
            frontier = self._entries
            while len(frontier):
                visited = np.append(visited, frontier)
                is_open = np.append(is_open, np.ones(len(frontier), bool))
                distances = np.append(
                    distances, _pairwise_distances(self.points[frontier], query)
                )
                to_expand = is_open & (
                    distances
                    <= max(np.sort(distances)[:BEAM_WIDTH][-1], ratio * distances.min())
                )
                is_open &= ~to_expand
                frontier = np.setdiff1d(self._neighbours[visited[to_expand]], visited)
            yield visited[distances <= ratio * distances.min()]

    def distances(self, query: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return the squared distances from a query to the centroids of the given posting lists."""
        return _pairwise_distances(
            self.points[list_ids, :-1], _normalize(query[None])[0]
        )

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        ).astype(np.float32)

    def _nearest(
        self, points: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and distances of each point's `k` nearest centroids, nearest first, in batches."""
        k = min(k, len(self.points))
        for start in range(0, len(points), _ROWS_PER_MATMUL):
            distances = _pairwise_distances(
                points[start : start + _ROWS_PER_MATMUL], self.points.T
            )
            nearest = (
                distances.argmin(axis=1)[:, None]
                if k == 1
                else np.argpartition(distances, k - 1)[:, :k]
            )
            nearest = np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
            )
            yield nearest, np.take_along_axis(distances, nearest, 1)


def _pairwise_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return 2 + _MIN_DISTANCE - 2 * rows @ columns


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(vectors.dtype).tiny
    )


def _balanced_kmeans(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Return the centroids of equal-sized clusters, using recursive 2-means constrained to split at the median."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    n_left = n_clusters // 2
    split_idx = len(points) * n_left // n_clusters
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_kmeans(left, n_left) + _balanced_kmeans(right, n_clusters - n_left)
