"""Exact Jaccard similarity self-join that recursively partitions sets by pivot until each region fits in a task."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, pmod, size, xxhash64

from tillhouse.llm.arrays import group_sorted_rows
from tillhouse.llm.corpus import map_in_arrow, get_shuffle_partitions
from tillhouse.llm.voronoi import (
    NO_PROGRESS_RATIO,
    choose_pivots,
    join_region,
    label_components,
    partition_into_regions,
)
from tillhouse.operators.networks import connected_components
from tillhouse.operators.ordered import top_per_group
from tillhouse.operators.relational import join_summary, union_all
from tillhouse.sources.scratch import materialize, materialize_with_aggregate

# Number of shingles that count as one unit of a set's load.
SHINGLES_PER_LOAD = 2048
MAX_DEPTH = 40
# Number of times an oversized region is randomly split into cells before its tile pairs are joined.
N_RANDOM_SPLITS = 2
# Shingle budget per join pass: a multiple of the total shingle count of all members, with a lower bound.
WAVE_SHARE, MIN_WAVE_SHINGLES = 1.25, 1 << 24

# The lowest two bits of the `guest` mask distinguish the two tiles joined in a task.
_TILE_BITS = 2
_CELL_KEYS = ("region", "low_tile", "high_tile")
_ASSIGNMENT_COLUMNS = (
    "region",
    "part",
    "node",
    "copies",
    "guest",
    "linked_pivot",
    "total",
)


def join_sets(
    sets: DataFrame, threshold: Fraction, task_load: int, count_links: bool
) -> DataFrame:
    """Link the sets (`node`, `shingles`, `copies`) within each `region` whose similarity is at least `threshold`.

    Returns (`src`, `dst`, `n_links`) edges with the same connected components as the full similarity
    graph, at most one per set and task. With `count_links`, the `n_links` of a `src` sum to the `copies`
    of all its matches. Otherwise, sets already known to be connected are not compared, which keeps
    the cost linear for very large clusters of near-duplicates or templated documents.
    """
    members = _partition_into_regions(sets, threshold, task_load)
    if not count_links:
        members = _link_largest_cluster(members, threshold, task_load)
    is_pivot_linked = (
        lit(not count_links)
        & (col("total") > task_load)
        & col("linked_pivot").isNotNull()
    )
    joined = _join_in_passes(
        members, _build_tile_pairs(members, task_load, count_links), threshold
    )
    return joined.union(
        members.where(is_pivot_linked).select("node", "linked_pivot", lit(0))
    )


def _join_in_passes(
    members: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join the cells in passes to limit shuffle size, since tiling heavily replicates rows of oversized regions."""
    member_shingles, tile_shingles = (
        df.selectExpr("coalesce(sum(size), 0)").first()[0] for df in (members, tiles)
    )
    n_passes = ceil(
        tile_shingles / max(WAVE_SHARE * member_shingles, MIN_WAVE_SHINGLES)
    )
    if n_passes <= 1:
        return _joined(tiles, threshold)
    pass_id = pmod(xxhash64(*_CELL_KEYS), lit(n_passes))
    return union_all(
        materialize(_joined(tiles.where(pass_id == i), threshold), "tile-links")
        for i in range(n_passes)
    )


def _joined(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    # Set the partition count explicitly: Spark coalesces by byte size, which does not reflect a cell's compute cost.
    return map_in_arrow(
        tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), *_CELL_KEYS
        ).sortWithinPartitions(*_CELL_KEYS, "node"),
        partial(_join_cells, threshold),
        "src long, dst long, n_links long",
    )


def _link_largest_cluster(
    members: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """In regions where many sets do not match the pivot, mark the largest known cluster as linked instead.

    Each such region is randomly split into cells that are joined independently, at linear cost.
    In a dense similarity graph, this sample of links connects nearly all of the region's sets, and
    only the remainder has to be compared against the whole region.
    """
    is_oversized = col("untied") > task_load
    oversized = members.where(is_oversized)
    if oversized.isEmpty():
        return members
    random_cells = oversized.withColumn(
        "deal", expr(f"explode(sequence(1, {N_RANDOM_SPLITS}))")
    ).selectExpr(
        "region",
        "deal AS low_tile",
        f"pmod(xxhash64(node, deal), ceil(total / {task_load})) AS high_tile",
        "0L AS guest",
        "node",
        "copies",
        "shingles",
    )
    links = (
        _joined(random_cells, threshold)
        .select("src", "dst")
        .union(oversized.select("node", "linked_pivot"))
    )
    components = materialize(
        connected_components(oversized.select("region", "node", "load"), links, "node"),
        "dealt",
    )
    loads = components.groupBy("region", "component").agg(F.sum("load").alias("load"))
    largest = loads.groupBy("region").agg(
        expr("max(struct(load, component)) AS largest")
    )
    relinked = join_summary(
        oversized.join(components.drop("load"), ["region", "node"]), largest, ["region"]
    ).withColumns(
        {
            "linked_pivot": expr("if(component = largest.component, component, NULL)"),
            "untied": expr("total - largest.load"),
        }
    )
    return members.where(~is_oversized).unionByName(
        materialize(relinked.select(*members.columns), "tied-members")
    )


def _partition_into_regions(
    sets: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Split regions until each fits in a task or cannot be split. Return members with their region's `total` load."""
    load = least(
        F.ceil(size("shingles") / SHINGLES_PER_LOAD), lit(max(task_load // 4, 1))
    )
    members = sets.selectExpr(
        "*",
        "0L AS guest",
        "cast(NULL AS long) AS linked_pivot",
        "double('inf') AS parent_load",
    )
    leaf_regions = []
    for depth in count():
        members = materialize(
            members.withColumns({"load": load, "size": size("shingles")}),
            "region-members",
        )
        loads = members.groupBy("region").agg(
            expr("sum(load) AS total"),
            expr("sum(if(linked_pivot IS NULL, load, 0)) AS untied"),
            expr(
                f"sum(load) > {task_load} AND sum(load) < {NO_PROGRESS_RATIO} * max(parent_load) AS divides"
            ),
        )
        loads, needs_split = materialize_with_aggregate(
            loads, "region-loads", "bool_or(divides)"
        )
        with_loads = members.join(loads, "region")
        if not needs_split or depth == MAX_DEPTH:
            return union_all([*leaf_regions, with_loads])
        leaf_regions.append(with_loads.where("NOT divides"))
        members = _split_regions(
            with_loads.where("divides"), threshold, task_load, depth
        )


def _split_regions(
    members: DataFrame, threshold: Fraction, task_load: int, depth: int
) -> DataFrame:
    """Assign members to subregions by pivot. Pivot candidates are replicated to every slice of a region."""
    members = members.selectExpr(
        "region",
        "node",
        "copies",
        "guest",
        "shingles",
        "load",
        "total",
        f"ceil(total / {task_load}) AS n_slices",
    )
    candidates = (
        top_per_group(
            members,
            ["region"],
            "xxhash64(region, node), node",
            task_load // 2,
            "candidate",
        )
        .withColumn(
            "load_so_far",
            expr("sum(load) OVER (PARTITION BY region ORDER BY candidate)"),
        )
        .where(f"2 * load_so_far <= {task_load}")
    )
    sliced = union_all(
        [
            candidates.withColumn("slice", expr("explode(sequence(0, n_slices - 1))")),
            members.withColumn("slice", expr("pmod(xxhash64(node), n_slices)")),
        ]
    )
    # Assign a region's slices to consecutive partitions; hash partitioning would make some of them collide.
    n_partitions = get_shuffle_partitions(members.sparkSession)
    partition_id = expr(
        f"int((pmod(xxhash64(region), {n_partitions}) + slice) % {n_partitions})"
    )
    assignments = map_in_arrow(
        sliced.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            "region", "slice", "candidate"
        ),
        partial(_assign_to_pivots, threshold, 1 << _TILE_BITS + depth),
        ", ".join(
            [*(f"{name} long" for name in _ASSIGNMENT_COLUMNS), "shingles array<long>"]
        ),
    )
    return assignments.selectExpr(
        "xxhash64(region, part) AS region",
        "* EXCEPT (region, part, total)",
        "double(total) AS parent_load",
    )


def _assign_to_pivots(
    threshold: Fraction, guest_bit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        dict.fromkeys(_ASSIGNMENT_COLUMNS, pa.int64())
        | {"shingles": pa.list_(pa.int64())}
    )
    for rows in map(list, group_sorted_rows(batches, "region", "slice")):
        members = [row for row in rows if row["candidate"] is None]
        candidates = rows[len(members) :]
        pivots = [
            candidates[i]
            for i in choose_pivots([row["shingles"] for row in candidates])
        ]
        regions = partition_into_regions(
            [row["shingles"] for row in members],
            [row["shingles"] for row in pivots],
            threshold,
        )
        assignments = [
            members[member_idx]
            | {
                "part": part,
                "guest": members[member_idx]["guest"] | (guest_bit if is_guest else 0),
                "linked_pivot": pivots[part]["node"] if matches_pivot else None,
            }
            for part, region in enumerate(regions)
            for member_idx, is_guest, matches_pivot in zip(*region)
        ]
        yield pa.RecordBatch.from_pylist(assignments, schema)


def _build_tile_pairs(
    members: DataFrame, task_load: int, count_links: bool
) -> DataFrame:
    """Split regions that are still oversized into tiles, and replicate each tile to every pair it is compared in.

    Unless `count_links` is set, pivot-linked members go in the last tiles, which are not compared with each other.
    """
    fits = f"total <= {task_load}"
    unlinked_load, is_unlinked = (
        ("total", "true") if count_links else ("untied", "linked_pivot IS NULL")
    )
    tile = f"if({fits} OR {is_unlinked}, pmod(xxhash64(node), n_untied), n_untied + pmod(xxhash64(node), n_tied))"
    return (
        members.selectExpr(
            "*",
            f"if({fits}, 1, ceil(2 * {unlinked_load} / {task_load})) AS n_untied",
            f"if({fits}, 0, ceil(2 * (total - {unlinked_load}) / {task_load})) AS n_tied",
        )
        .where("n_untied > 0")
        .withColumn("tile", expr(tile))
        .withColumn(
            "other",
            expr("explode(sequence(0, n_untied + if(tile < n_untied, n_tied, 0) - 1))"),
        )
        .selectExpr(
            "region",
            "least(tile, other) AS low_tile",
            "greatest(tile, other) AS high_tile",
            "guest | CASE WHEN tile < other THEN 1 WHEN tile > other THEN 2 ELSE 0 END AS guest",
            "node",
            "copies",
            "size",
            "shingles",
        )
    )


def _join_cells(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in map(list, group_sorted_rows(batches, *_CELL_KEYS)):
        nodes, copies, guest_masks = np.array(
            [(row["node"], row["copies"], row["guest"]) for row in rows]
        ).T
        if link_chunks := list(
            join_region([row["shingles"] for row in rows], guest_masks, threshold)
        ):
            links = np.hstack(link_chunks)
            n_links = np.bincount(
                links.ravel(), copies[links[::-1].ravel()], len(rows)
            ).astype(np.int64)
            roots = label_components(len(rows), links)
            has_links = n_links > 0
            yield pa.record_batch(
                {
                    "src": nodes[has_links],
                    "dst": nodes[roots[has_links]],
                    "n_links": n_links[has_links],
                }
            )
