"""Iterative graph algorithms implemented with joins and aggregations.

A vertex's neighbours are never collected in one task: messages are combined map-side, and skewed
joins on high-degree vertices are split by adaptive query execution. Each loop writes its state to the
shared checkpoint directory, so losing an executor costs at most the iterations since the last checkpoint.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.relational import join_summary, union_all
from tillhouse.sources.scratch import materialize, materialize_with_aggregate

CHECKPOINT_INTERVAL = 5


class Hubs(NamedTuple):
    """A compact representation of dense subgraphs that avoids enumerating their edges.

    `members` gives each `vertex` a `size` and at most one `hub`, identified by its lowest member id.
    A row of `links` (src, dst, weight) connects every member of hub `src` to every other member of hub `dst`,
    weighted by `weight` times both members' sizes. `links` is symmetric, and every hub has a self-loop.
    """

    members: DataFrame
    links: DataFrame


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (`src`, `dst`) edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def spread(
    values: DataFrame, edges: DataFrame, source: str, target: str, weight: str
) -> DataFrame:
    """Propagate each value column from the `source` vertices along the edges, as a weighted sum per `target`."""
    weighted_sums = [
        expr(f"sum({column} * ({weight})) AS {column}")
        for column in values.columns
        if column != source
    ]
    return join_summary(edges, values, [source]).groupBy(target).agg(*weighted_sums)


def with_degrees(
    edges: DataFrame, sides: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Add the weighted degree of each endpoint column in `sides` to the edges, as `<side>_degree`."""
    result = edges
    for side in sides:
        result = join_summary(
            result,
            edges.groupBy(side).agg(expr(f"sum({weight}) AS {side}_degree")),
            [side],
        )
    return result


def bipartite_pagerank(
    edges: DataFrame, ranked_side: str, other_side: str, iterations: int, damping: float
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of the `ranked_side` vertices from distinct undirected edges.

    Updates are synchronous, but each side depends only on the other side's previous iteration.
    Alternating sides so that the last iteration updates `ranked_side` therefore halves the work.
    """
    edges = materialize(
        with_degrees(edges, [ranked_side, other_side]), "pagerank-links"
    )
    degrees = {
        side: edges.selectExpr(side, f"{side}_degree AS degree").distinct()
        for side in (ranked_side, other_side)
    }
    n_vertices = max(union_all(degrees.values()).count(), 1)

    source, target = (
        (ranked_side, other_side) if iterations % 2 == 0 else (other_side, ranked_side)
    )
    scores = degrees[source].selectExpr(source, f"1D / {n_vertices} AS score")
    for iteration in range(1, iterations + 1):
        contributions = spread(scores, edges, source, target, f"1 / {source}_degree")
        scores = contributions.selectExpr(
            target, f"{(1 - damping) / n_vertices}D + {damping}D * score AS score"
        )
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores, "pagerank")
        source, target = target, source
    return degrees[ranked_side].join(scores, ranked_side)


def find_tree_roots(pointers: DataFrame) -> DataFrame:
    """Find the `root` of every `vertex` by pointer jumping. Each must have a `parent`, and only 2-cycles are allowed.

    The lower vertex of a 2-cycle is the root of its tree. Every iteration doubles the distance covered,
    so even a chain of a billion vertices takes only thirty iterations.
    """

    def join_grandparents(df: DataFrame) -> DataFrame:
        return join_summary(
            df, df.select("vertex", "parent").toDF("parent", "grandparent"), ["parent"]
        )

    ancestors = join_grandparents(materialize(pointers, "pointers")).selectExpr(
        "vertex",
        "if(grandparent = vertex, least(vertex, parent), grandparent) AS parent",
    )
    n_changed = 1
    while n_changed:
        updated = join_grandparents(ancestors).selectExpr(
            "vertex", "grandparent AS parent", "grandparent != parent AS has_moved"
        )
        ancestors, n_changed = materialize_with_aggregate(
            updated, "pointers", "count_if(has_moved)"
        )
    return ancestors.selectExpr("vertex", "parent AS root")


def relabel(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the vertex ids in `columns` with their roots, leaving unmatched ids unchanged."""
    for column in columns:
        df = df.join(roots.toDF(column, "root"), column, "left").selectExpr(
            *(
                f"coalesce(root, {name}) AS {name}" if name == column else name
                for name in df.columns
            )
        )
    return df


def connected_components(vertices: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Label each vertex with its `component`: the lowest `key` reachable through the edges (src, dst).

    Every non-isolated vertex points to its lowest neighbour and the resulting trees are contracted,
    which at least halves the number of such vertices in each iteration.
    """
    labelled = vertices.selectExpr("*", f"{key} AS component")
    while True:
        edges, n_edges = materialize_with_aggregate(
            edges.where("src != dst").distinct(), "component-links", "count(*)"
        )
        if not n_edges:
            return labelled
        roots = find_tree_roots(
            symmetrize_edges(edges)
            .groupBy(expr("src AS vertex"))
            .agg(expr("min(dst) AS parent"))
        )
        labelled = relabel(labelled, roots, "component")
        edges = relabel(edges, roots, "src", "dst")


def merge_hubs(
    edges: DataFrame, hubs: Hubs, max_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Merge the edges and hubs into one weighted graph, returning each member `vertex`'s `root` and the merged edges.

    A hub that gives its members more than `max_neighbours` neighbours is contracted to one vertex.
    Members of other hubs remain separate vertices with explicit edges.
    """
    member_counts = hubs.members.groupBy(expr("hub AS dst")).count()
    neighbour_counts = (
        join_summary(hubs.links, member_counts, ["dst"])
        .groupBy(expr("src AS hub"))
        .agg(expr("sum(count) AS n"))
    )
    root = expr(f"if(n > {int(max_neighbours)}, hub, vertex)")
    members = materialize(
        join_summary(hubs.members, neighbour_counts, ["hub"]).withColumn("root", root),
        "hub-roots",
    )
    root_sizes = members.groupBy("hub", "root").agg(
        expr("sum(size) AS size"), expr("sum(size * size) AS squares")
    )
    hub_edges = hubs.links
    for endpoint, alias in ("src", "a"), ("dst", "b"):
        endpoint_sizes = root_sizes.selectExpr(
            f"hub AS {endpoint}", f"struct(root, size, squares) AS {alias}"
        )
        hub_edges = join_summary(hub_edges, endpoint_sizes, [endpoint])
    hub_edges = hub_edges.selectExpr(
        "a.root",
        "b.root",
        "weight * (a.size * b.size - if(a.root = b.root, a.squares, 0))",
    )
    roots = members.select("vertex", "root")
    merged = (
        relabel(edges.select("src", "dst", "weight"), roots, "src", "dst")
        .union(hub_edges)
        .where("weight > 0")
    )
    return roots, merged.groupBy("src", "dst").agg(expr("sum(weight) AS weight"))


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, hubs: Hubs | None = None
) -> DataFrame:
    """Find each reachable `vertex`'s nearest `seed` (lowest on ties) and distance in `hops` by multi-source BFS.

    The edges (src, dst) must be symmetric. A neighbour of the frontier is then either unvisited or in
    the last two frontiers, so the search never has to check all visited vertices. Edges to visited
    vertices are pruned every few hops. A step through `hubs` also counts as one hop.
    """
    edges = materialize(edges.select("src", "dst"), "reach-links")
    frontiers = [
        materialize(
            seeds.toDF("vertex").selectExpr("vertex", "0 AS hops", "vertex AS seed"),
            "frontier",
        )
    ]
    for hops in count(1):
        candidates = edges.join(
            frontiers[-1].withColumnRenamed("vertex", "src"), "src"
        ).selectExpr("dst AS vertex", "seed")
        if hubs:
            candidates = candidates.union(
                _expand_frontier_via_hubs(hubs, frontiers[-1])
            )
        discovered = (
            candidates.groupBy("vertex")
            .agg(expr(f"{hops} AS hops"), expr("min(seed) AS seed"))
            .join(union_all(frontiers[-2:]), "vertex", "anti")
        )
        frontier, n_discovered = materialize_with_aggregate(
            discovered, "frontier", "count(*)"
        )
        if not n_discovered:
            return union_all(frontiers)
        frontiers.append(frontier)
        if hops % CHECKPOINT_INTERVAL == 0:
            visited = union_all(frontiers[-CHECKPOINT_INTERVAL - 1 :]).selectExpr(
                "vertex AS dst"
            )
            edges = materialize(edges.join(visited, "dst", "anti"), "reach-links")


def _expand_frontier_via_hubs(hubs: Hubs, frontier: DataFrame) -> DataFrame:
    """Return one row per `vertex` adjacent to the frontier through a hub, with its lowest candidate `seed`."""
    min_seed = expr("min(seed) AS seed")
    source_hubs = (
        frontier.join(hubs.members, "vertex").groupBy(expr("hub AS src")).agg(min_seed)
    )
    target_hubs = (
        join_summary(hubs.links, source_hubs, ["src"])
        .groupBy(expr("dst AS hub"))
        .agg(min_seed)
    )
    return join_summary(hubs.members, target_hubs, ["hub"]).select("vertex", "seed")
