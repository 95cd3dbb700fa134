"""Propagate vectors across a bipartite graph and back without shuffling one message per edge."""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr

from tillhouse.operators.networks import spread
from tillhouse.session import add_package_to_worker_path
from tillhouse.sources.scratch import materialize, materialize_with_aggregate

# Target block size, as the number of edges times the vector dimension.
BLOCK_VALUES = 48 << 20
# A vertex whose degree exceeds this fraction of a block's edges is treated as a hub.
HUB_SHARE = 1 / 16
# Below this edge count, per-edge propagation is cheaper than setting up blocks.
MIN_LINKS = 1 << 18


def build_round_trip_propagator(
    links: DataFrame, home: str, via: str, n_dims: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that propagates vectors from `home` to `via` and back, scaled by edge `weight` as in `spread`.

    Its input and output hold every `home` vertex with `n_dims` double columns. Edges are hash-partitioned
    into blocks by `via`, so the intermediate vectors are never shuffled, and a `home` vertex sends and
    receives one vector per block. Hubs would make a block too large, so they use per-edge propagation.
    """
    if (n_links := links.count()) < MIN_LINKS:
        return partial(_propagate_by_edge, links, home, via)
    spark = links.sparkSession
    links_per_block = max(BLOCK_VALUES // n_dims, 1)
    add_package_to_worker_path(spark)
    links = links.selectExpr(f"{home} AS home", f"{via} AS via", "weight")
    n_blocks = max(
        ceil(n_links / links_per_block), spark.sparkContext.defaultParallelism
    )
    hubs = (
        links.groupBy("via")
        .count()
        .where(col("count") > HUB_SHARE * links_per_block)
        .select("via")
    )
    hubs, n_hubs = materialize_with_aggregate(hubs, "hubs", "count(*)")
    if n_hubs:
        hub_links, links = (
            materialize(links.join(hubs, "via", how), "links")
            for how in ("semi", "anti")
        )
    block_links = links.withColumn(
        "block", expr(f"int(pmod(xxhash64(via), {n_blocks}))")
    )
    routing_table = (
        block_links.select("home", "block")
        .distinct()
        .groupBy("home")
        .agg(collect_list("block").alias("blocks"))
    )
    routing_table = materialize(routing_table, "home-blocks")

    def propagate(vectors: DataFrame) -> DataFrame:
        value_cols = [column for column in vectors.columns if column != home]
        vectors = vectors.select(col(home).alias("home"), *value_cols)
        block_vectors = vectors.join(routing_table, "home").select(
            "home", *value_cols, explode("blocks").alias("block")
        )
        left, right = (
            df.repartitionById(n_blocks, "block").groupBy("block")
            for df in (block_links, block_vectors)
        )
        partial_sums = left.cogroup(right).applyInArrow(
            _propagate_by_block, vectors.schema
        )
        if n_hubs:
            partial_sums = partial_sums.union(
                _propagate_by_edge(hub_links, "home", "via", vectors)
            )
        return partial_sums.groupBy(col("home").alias(home)).agg(
            *(F.sum(column).alias(column) for column in value_cols)
        )

    return propagate


def _propagate_by_edge(
    links: DataFrame, home: str, via: str, vectors: DataFrame
) -> DataFrame:
    return spread(
        spread(vectors, links, home, via, "weight"), links, via, home, "weight"
    )


def _propagate_by_block(links: pa.Table, vectors: pa.Table) -> pa.Table:
    home_indices = (
        pc.index_in(links["home"], vectors["home"]).to_numpy().astype(np.intp)
    )
    via_indices = (
        links["via"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    weights = links["weight"].to_numpy()
    partial_sums = {"home": vectors["home"]}
    for column in vectors.drop_columns(["home", "block"]).column_names:
        via_sums = np.bincount(
            via_indices, vectors[column].to_numpy()[home_indices] * weights
        )
        partial_sums[column] = np.bincount(
            home_indices, via_sums[via_indices] * weights, len(vectors)
        )
    return pa.table(partial_sums)
