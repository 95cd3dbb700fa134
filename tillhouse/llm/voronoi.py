"""Voronoi partitioning and task-local similarity joins for shingle sets under Jaccard distance.

The distance between two sets is one minus their Jaccard similarity. See Jacox and Samet, "Metric Space
Similarity Joins" (2008), and Silva and Reed, "Exploiting MapReduce-Based Similarity Joins" (2012).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import Words

N_CANDIDATES = 32
# A region that retains this fraction of its parent is too dense or too sparse to partition further with pivots.
NO_PROGRESS_RATIO = 0.9
LEAF_MEMBERS = 4

# Distance from every set to an extra virtual pivot, which is consistent with the triangle inequality.
# Its outer region holds the sets that are far from all real pivots, and needs no replicas.
OUTER_DISTANCE = 0.5

_WORD_BYTES = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_EPSILON = 1e-9
_COLUMNS_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct `n_words`-word shingles as sorted 64-bit hashes. Shorter texts yield one shingle."""
    words = Words.of(texts, _WORD_BYTES)
    hashes = words.hashes()
    shingle_hashes = _runs(hashes, n_words)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        is_short = end - start < n_words
        shingles = np.sort(
            _runs(hashes[start:end], max(end - start, 1))
            if is_short
            else shingle_hashes[start : end - n_words + 1]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    shingle_hashes = hashes[: max(len(hashes) - length + 1, 0)]
    for offset in range(1, length):
        shingle_hashes = (
            shingle_hashes * _HASH_MULTIPLIER
            + hashes[offset : offset + len(shingle_hashes)]
        )
    return shingle_hashes.view(np.int64)


class Overlaps(NamedTuple):
    """Matrices of exact pairwise intersection and union sizes."""

    intersections: np.ndarray
    unions: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray], n_rows: int) -> "Overlaps":
        """Compare the first `n_rows` sets with all sets by multiplying incidence matrices of their shared shingles."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values = values[order]
        set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
        columns = np.append(0, np.cumsum(values[1:] != values[:-1]))
        is_shared = (np.bincount(columns) > 1) & (
            np.bincount(columns, set_ids < n_rows) > 0
        )
        entry_mask = is_shared[columns]
        set_ids = set_ids[entry_mask]
        columns = (np.cumsum(is_shared) - 1)[columns[entry_mask]]

        counts = np.zeros((n_rows, len(sets)), np.int64)
        for first_column in range(0, is_shared.sum(), _COLUMNS_PER_PRODUCT):
            start, end = np.searchsorted(
                columns, [first_column, first_column + _COLUMNS_PER_PRODUCT]
            )
            incidence = np.zeros(
                (len(sets), columns[end - 1] - first_column + 1), np.float32
            )
            incidence[set_ids[start:end], columns[start:end] - first_column] = 1
            counts += (incidence[:n_rows] @ incidence.T).astype(np.int64)
        np.fill_diagonal(counts, sizes[:n_rows])
        return cls(counts, sizes[:n_rows, None] + sizes - counts)

    def distances(self) -> np.ndarray:
        return 1 - self.intersections / self.unions

    def links(self, threshold: Fraction) -> np.ndarray:
        return (
            self.intersections * threshold.denominator
            >= self.unions * threshold.numerator
        )


def choose_pivots(candidates: Sequence[np.ndarray]) -> list[int]:
    """Greedily select central, well-separated candidates. Nearby pivots would put every set in a replication window."""
    distances = Overlaps.of(candidates, len(candidates)).distances()
    pivot_indices: list[int] = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, pivot_indices] > OUTER_DISTANCE).all():
            pivot_indices.append(candidate)
    return pivot_indices


class Region(NamedTuple):
    """The sets nearest to one pivot, plus replicas of the sets in its window.

    `is_guest` flags the replicas, and `links_pivot` flags the members that match the pivot itself.
    """

    members: np.ndarray
    is_guest: np.ndarray
    links_pivot: np.ndarray


def partition_into_regions(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], threshold: Fraction
) -> list[Region]:
    """Partition the sets into one region per pivot, followed by the outer region.

    Each matching pair appears in exactly one region in which the two sets are not both replicas.

    Suppose x matches y at a distance of at most r, and y is assigned to pivot q. By the triangle
    inequality, x is at most 2r further from q than from its own pivot, and at most r further than the
    outer distance. These bounds define q's window, and x is replicated to q if q precedes x's own pivot.
    """
    overlaps = Overlaps.of([*pivots, *sets], len(pivots))
    radius = float(1 - threshold) + _EPSILON
    distances = np.vstack(
        [overlaps.distances()[:, len(pivots) :], np.full(len(sets), OUTER_DISTANCE)]
    )
    matches_pivot = np.vstack(
        [overlaps.links(threshold)[:, len(pivots) :], np.zeros(len(sets), bool)]
    )
    nearest_pivots = distances.argmin(axis=0)
    in_window = distances <= np.minimum(
        distances.min(axis=0) + 2 * radius, OUTER_DISTANCE + radius
    )
    regions = []
    for pivot in range(len(distances)):
        members = np.flatnonzero(in_window[pivot] & (nearest_pivots >= pivot))
        regions.append(
            Region(
                members, nearest_pivots[members] > pivot, matches_pivot[pivot, members]
            )
        )
    return regions


def join_region(
    sets: Sequence[np.ndarray], replica_masks: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Self-join a region by recursive partitioning, yielding each matching pair once in (2, n) index arrays.

    A set's entry in `replica_masks` has a bit set for each partitioning level at which it was replicated.
    Pairs that share a bit are compared in another region, so they are skipped here.
    """
    stack = [(np.arange(len(sets)), replica_masks, np.inf)]
    while stack:
        members, replica_masks, parent_size = stack.pop()
        if len(members) < 2 or np.bitwise_and.reduce(replica_masks):
            continue
        member_sets = [sets[member] for member in members]
        next_bit = int(replica_masks.max()).bit_length()
        if (
            LEAF_MEMBERS < len(members) < NO_PROGRESS_RATIO * parent_size
            and next_bit < 63
        ):
            candidates = member_sets[:: max(len(member_sets) // N_CANDIDATES, 3)]
            for region in partition_into_regions(
                member_sets,
                [candidates[i] for i in choose_pivots(candidates)],
                threshold,
            ):
                child_masks = (
                    replica_masks[region.members]
                    | region.is_guest.astype(np.int64) << next_bit
                )
                stack.append((members[region.members], child_masks, len(members)))
        else:
            is_match = Overlaps.of(member_sets, len(member_sets)).links(threshold) & (
                replica_masks[:, None] & replica_masks == 0
            )
            yield members[np.argwhere(np.triu(is_match, 1)).T]


def label_components(n_vertices: int, edges: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex id in its connected component."""
    roots = np.arange(n_vertices)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
