"""Posting lists that scale with the table size, indexed by a tree of centroid graphs.

A bounded sample supports only a limited number of centroids. A region of the vector space that needs
more lists is split into subregions, each of which is sampled and fitted independently in a task. The
centroids of each level are materialized as a table, so they are never collected or broadcast.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import group_sorted_rows
from tillhouse.llm.centroids import MAX_RATIO, Centroids
from tillhouse.llm.corpus import map_in_arrow, get_shuffle_partitions
from tillhouse.operators.relational import join_summary, union_all
from tillhouse.sources.scratch import materialize, materialize_with_aggregate

SAMPLES_PER_CENTROID = 8
ROWS_PER_PART = 4096
# A region with more than this fraction of its parent's vectors is not split again: centroids cannot separate them.
UNSPLIT_FRACTION = 0.9

_ROWS_PER_CHUNK = 512
# Always zero. Spark would constant-fold a literal, leaving the joins on this column without a join key.
_ROOT_REGION_EXPR = "id & 0L AS region"
_LEVEL_SCHEMA = (
    "region long, size long, n_centroids long, is_last boolean, centroids binary"
)
_ROUTE_SCHEMA = "region long, size long, is_last boolean, lists array<long>, distances array<double>"

ListSelector = Callable[
    [Centroids, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]


class PostingLists:
    """An inverted index over rows with a unique `id` and a fixed-dimension `vector`.

    `postings` contains every row with its `region` and the indices of its `lists` in that region: the
    nearest list first, then those whose boundary it lies on. Each list is the primary assignment of about
    `list_size` vectors. Each region's centroids are fitted on at most `sample_rows` of its vectors.
    """

    def __init__(
        self, vectors: DataFrame, list_size: int, sample_rows: int, largest_norm: float
    ):
        fit = partial(_fit_centroids, list_size, sample_rows, largest_norm)
        pending = vectors.selectExpr(
            "id", "vector", _ROOT_REGION_EXPR, "bigint(NULL) AS parent_size"
        )
        self._levels = []
        level_postings = []
        is_finished = False
        while not is_finished:
            level = map_in_arrow(
                _sample_regions(pending, sample_rows), fit, _LEVEL_SCHEMA
            )
            level, is_finished = materialize_with_aggregate(
                level, "centroids", "count_if(NOT is_last) = 0"
            )
            routed = materialize(
                _route_rows(pending, level, _assign_lists).drop("distances"),
                "routed-vectors",
            )
            self._levels.append(level)
            level_postings.append(
                routed.where("is_last").select("id", "vector", "region", "lists")
            )
            pending = routed.where("NOT is_last").selectExpr(
                "id",
                "vector",
                "xxhash64(region, lists[0]) AS region",
                "size AS parent_size",
            )
        self.postings = union_all(level_postings)

    def probes(self, queries: DataFrame, ratio: float = MAX_RATIO) -> DataFrame:
        """Return the lists to probe per query: `id`, `region`, `list`, and the minimum ratio `needed` to reach it.

        A query descends into the regions within `ratio` of the nearest region at each level, and probes
        the lists within `ratio` of the nearest list overall. By default, every list is probed.
        """
        frontier = queries.selectExpr("id", _ROOT_REGION_EXPR, "1D AS needed")
        leaf_probes = []
        for level in self._levels:
            routed = _route_rows(
                frontier.join(queries, "id"), level, partial(_probe_lists, ratio)
            ).drop("vector")
            routed = materialize(
                routed.join(frontier, ["id", "region"]), "walks"
            ).selectExpr(
                "id",
                "region",
                "is_last",
                "needed",
                "inline(arrays_zip(lists, distances)) AS (list, distance)",
            )
            leaf_probes.append(routed.where("is_last"))
            frontier = _prune_probes(routed.where("NOT is_last"), ratio)
            frontier = frontier.selectExpr(
                "id", "xxhash64(region, list) AS region", "needed"
            )
        return _prune_probes(union_all(leaf_probes), ratio)


def _prune_probes(candidates: DataFrame, ratio: float) -> DataFrame:
    min_distances = candidates.groupBy("id").agg(F.min("distance").alias("nearest"))
    return (
        join_summary(candidates, min_distances, ["id"])
        .selectExpr(
            "id", "region", "list", "greatest(needed, distance / nearest) AS needed"
        )
        .where(col("needed") <= ratio)
    )


def _sample_regions(df: DataFrame, sample_rows: int) -> DataFrame:
    """Sample about 2 * `sample_rows` rows per region (at least one), co-located in a deterministic random order."""
    region_stats = df.groupBy("region").agg(
        count("*").alias("size"), F.min("id").alias("lowest")
    )
    with_stats = join_summary(df, region_stats, ["region"]).withColumn(
        "lot", xxhash64("id", "region")
    )
    sampled = with_stats.where(f"pmod(lot, size) < {2 * sample_rows} OR id = lowest")
    # Hash the key: Spark would optimize away a shuffle on the join key itself, yet still split skewed regions.
    partitioned = sampled.repartition(
        get_shuffle_partitions(df.sparkSession), xxhash64("region")
    )
    return partitioned.sortWithinPartitions("region", "lot")


def _fit_centroids(
    list_size: int,
    sample_rows: int,
    largest_norm: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit each region's centroids: one per list for a leaf (`is_last`), else one per subregion, with headroom."""
    max_centroids = max(sample_rows // SAMPLES_PER_CENTROID, 2)
    for rows in group_sorted_rows(batches, "region"):
        sample = list(islice(rows, sample_rows))
        region, size, parent_size = (
            sample[0][name] for name in ("region", "size", "parent_size")
        )
        n_lists = ceil(size / list_size)
        is_leaf = (
            n_lists <= max_centroids
            or parent_size is not None
            and size > UNSPLIT_FRACTION * parent_size
        )
        n_centroids = min(
            n_lists if is_leaf else ceil(2 * n_lists / max_centroids),
            max_centroids,
            len(sample),
        )
        centroids = Centroids(
            np.array([row["vector"] for row in sample], np.float64),
            n_centroids,
            largest_norm,
        )
        metadata = {
            "region": region,
            "size": size,
            "n_centroids": n_centroids,
            "is_last": is_leaf,
        }
        yield pa.RecordBatch.from_pylist(
            [metadata | {"centroids": pickle.dumps(centroids)}]
        )


def _route_rows(df: DataFrame, level: DataFrame, choose: ListSelector) -> DataFrame:
    """Return each row with the `lists` selected for it by its region's centroids.

    Each region is salted into buckets of bounded size. Every bucket starts with a header row holding
    a copy of the centroids, which is small relative to the bucket.
    """
    df = df.select("id", "vector", "region")
    n_buckets = expr(
        f"ceil(count / greatest({ROWS_PER_PART}, {SAMPLES_PER_CENTROID} * n_centroids))"
    )
    regions = level.join(df.groupBy("region").count(), "region").withColumn(
        "n_parts", n_buckets
    )
    headers = regions.selectExpr(
        "region",
        "size",
        "is_last",
        "centroids",
        "explode(sequence(0, n_parts - 1)) AS part",
    )
    with_counts = join_summary(df, regions.select("region", "n_parts"), ["region"])
    salted = union_all(
        [
            with_counts.selectExpr(*df.columns, "pmod(xxhash64(id), n_parts) AS part"),
            headers,
        ]
    )
    salted = salted.repartition(
        get_shuffle_partitions(df.sparkSession), "region", "part"
    )
    schema = StructType(
        [
            salted.schema["id"],
            salted.schema["vector"],
            *StructType.fromDDL(_ROUTE_SCHEMA),
        ]
    )
    return map_in_arrow(
        salted.sortWithinPartitions("region", "part", "id"),
        partial(_route_batches, choose),
        schema,
    )


def _route_batches(
    choose: ListSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket in group_sorted_rows(batches, "region", "part"):
        header = next(bucket)
        centroids = pickle.loads(header["centroids"])
        while rows := list(islice(bucket, _ROWS_PER_CHUNK)):
            columns = {name: [row[name] for row in rows] for name in ("id", "vector")}
            columns |= {
                name: [header[name]] * len(rows)
                for name in ("region", "size", "is_last")
            }
            columns["lists"], columns["distances"] = zip(
                *choose(centroids, np.array(columns["vector"], np.float64))
            )
            yield pa.record_batch(columns)


def _assign_lists(
    centroids: Centroids, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return ((list_ids, np.empty(0)) for list_ids in centroids.assign(vectors))


def _probe_lists(
    ratio: float, centroids: Centroids, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for query, list_ids in zip(queries, centroids.probe(queries, ratio)):
        yield list_ids, centroids.distances(query, list_ids)
