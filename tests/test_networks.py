"""Tests for iterative graph algorithms against pure-Python references, on graphs that need many iterations."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tests.support import make_df, collect_sorted_rows
from tillhouse.operators import networks


def compute_components(vertices, edges):
    labels = {vertex: vertex for vertex in vertices}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = {
            vertex: min_label if label == max_label else label
            for vertex, label in labels.items()
        }
    return labels


def compute_modularity(edges, labels):
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for src, _, weight in edges:
        volumes[labels[src]] += weight
    intra_community_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    return intra_community_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def make_weighted_edges(pairs):
    return [edge for src, dst in pairs for edge in ((src, dst, 2), (dst, src, 2))]


def test_connected_components_of_long_chains_and_stars():
    edges = [
        *pairwise(range(300)),
        *pairwise(Random(1).sample(range(300, 500), 200)),
        (700, 700),
    ]
    edges += [(600, leaf) for leaf in range(550, 650)]
    vertices_df = make_df([(vertex,) for vertex in range(705)], "id bigint")
    components_df = networks.connected_components(
        vertices_df, make_df(edges, "src bigint, dst bigint"), "id"
    )
    assert collect_sorted_rows(components_df) == sorted(
        compute_components(range(705), edges).items()
    )


def test_nearest_seed_along_a_chain():
    edges_df = networks.symmetrize_edges(
        make_df(
            [*pairwise(range(13)), (1, 20), (2, 20), (30, 31)], "src bigint, dst bigint"
        )
    )
    nearest_seeds_df = networks.find_nearest_seeds(
        edges_df, make_df([(12,), (0,), (99,)], "id bigint")
    )
    expected_chain_rows = [
        (vertex, min(vertex, 12 - vertex), 0 if vertex <= 6 else 12)
        for vertex in range(13)
    ]
    assert collect_sorted_rows(nearest_seeds_df) == [
        *expected_chain_rows,
        (20, 2, 0),
        (99, 0, 99),
    ]


@pytest.mark.parametrize("steps", [0, 3, 6])
def test_bipartite_pagerank_matches_full_power_iteration(steps):
    purchases = [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 3), (4, 9)]
    edges = [
        edge for user, item in purchases for edge in ((-user, item), (item, -user))
    ]
    degrees = Counter(src for src, _ in edges)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(steps):
        contributions = {
            vertex: sum(
                scores[src] / degrees[src] for src, dst in edges if dst == vertex
            )
            for vertex in degrees
        }
        scores = {
            vertex: 0.15 / len(degrees) + 0.85 * contributions[vertex]
            for vertex in degrees
        }

    ranks_df = networks.bipartite_pagerank(
        make_df(purchases, "buyer bigint, item bigint"), "item", "buyer", steps, 0.85
    )
    assert collect_sorted_rows(ranks_df) == [
        (item, degrees[item], pytest.approx(scores[item])) for item in (1, 2, 3, 9)
    ]
