"""Partition shingle sets into islands (components with no matches between them), shuffling each set at most once.

Sets are grouped using two filters that every matching pair passes: a prefix filter (they share a rare
shingle) and a bitmap filter (their parity sketches have a small Hamming distance). The prefix filter
alone would transitively merge all texts that quote each other into one component.
See Sandes, Teodoro and Melo, "Bitmap Filter" (2020).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    xxhash64,
)

from tillhouse.llm.arrays import group_sorted_rows
from tillhouse.llm.corpus import (
    compute_and_checkpoint,
    map_in_arrow,
    get_shuffle_partitions,
)
from tillhouse.operators.networks import connected_components
from tillhouse.operators.relational import join_summary, union_all
from tillhouse.sources.scratch import materialize

# Signature groups above this size are too large for one task. They stay in one component for the join to split.
MAX_SCREENED_SETS = 4096
MAX_SKETCH_BITS = 1 << 15


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shared shingles for a match, which is also the minimum size of a matching set."""
    return call_function(
        "div",
        size * threshold.numerator - 1 + threshold.denominator,
        lit(threshold.denominator),
    )


def islands(sets: DataFrame, threshold: Fraction, n_passes: int = 1) -> DataFrame:
    """Assign a component ID (`region`) to each `node` with a candidate match, so that matching nodes share an ID.

    `sets` must also have `shingles` and `size` columns. Shingles are counted in `n_passes` sequential shards.
    """
    spark = sets.sparkSession

    def compute_components() -> DataFrame:
        signatures_df = compute_and_checkpoint(
            spark,
            "rare-marks",
            lambda: _find_shared_signatures(sets, threshold, n_passes),
        )
        should_screen = col("n_sets") <= MAX_SCREENED_SETS
        sketches_df = map_in_arrow(
            sets.select("node", "size", "shingles"),
            _build_sketches,
            "node long, size long, sketch binary",
        )
        candidates_df = (
            signatures_df.where(should_screen)
            .select("mark", "node")
            .join(sketches_df.hint("merge"), "node")
        )
        partitioned_df = candidates_df.repartition(
            get_shuffle_partitions(spark), "mark"
        ).sortWithinPartitions("mark", "node")
        edges_df = map_in_arrow(
            partitioned_df, partial(_screen_candidates, threshold), "src long, dst long"
        )
        edges_df = materialize(
            edges_df.union(
                signatures_df.where(~should_screen).select("node", "lowest")
            ).distinct(),
            "island-ties",
        )
        return connected_components(
            edges_df.selectExpr("src AS node").distinct(), edges_df, "node"
        ).toDF("node", "region")

    return compute_and_checkpoint(spark, "islands", compute_components)


def _find_shared_signatures(
    sets: DataFrame, threshold: Fraction, n_passes: int
) -> DataFrame:
    """Return each `node`'s shared signatures (`mark`), with their set count (`n_sets`) and minimum node ID (`lowest`).

    Matching sets share at least one signature. With shingles ordered from rarest to most frequent, the
    first one shared by two matching sets precedes the rest of their overlap in both. A set therefore
    gets a signature for every shingle early enough to leave room for the minimum overlap. Shingles with
    the same document frequency and minimum node ID map to the same signature. Boilerplate sorts last,
    so it only produces signatures for texts that contain little else.
    """

    def count_shared_shingles(shard: int) -> DataFrame:
        postings_df = sets.select("node", explode("shingles").alias("shingle"))
        postings_df = postings_df.where(f"pmod(shingle, {n_passes}) = {shard}")
        shingle_stats_df = postings_df.groupBy("shingle").agg(
            count("*").alias("n_holders"), F.min("node").alias("leader")
        )
        shared_postings_df = join_summary(
            postings_df, shingle_stats_df.where("n_holders > 1"), ["shingle"]
        )
        return materialize(
            shared_postings_df.groupBy("node", "n_holders", "leader").count(),
            "shared-shingles",
        )

    frequency_window = Window.partitionBy("node").orderBy(
        desc("n_holders"), desc("leader")
    )
    signatures_df = (
        union_all(map(count_shared_shingles, range(n_passes)))
        .withColumn("n_from_here", F.sum("count").over(frequency_window))
        .join(sets.select("node", "size"), "node")
        .where(col("n_from_here") >= min_overlap(col("size"), threshold))
        .select("node", xxhash64("n_holders", "leader").alias("mark"))
    )
    signatures_df = materialize(signatures_df.distinct(), "marks")
    signature_stats_df = signatures_df.groupBy("mark").agg(
        count("*").alias("n_sets"), F.min("node").alias("lowest")
    )
    return join_summary(signatures_df, signature_stats_df.where("n_sets > 1"), ["mark"])


def _build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a parity sketch for each set by flipping one bit per shingle.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """

    def build_parity_sketch(shingles: np.ndarray) -> bytes:
        n_bits = min(max(1 << len(shingles).bit_length(), 64), MAX_SKETCH_BITS)
        return np.packbits(
            np.bincount((shingles ^ shingles >> 32) % n_bits, minlength=n_bits) & 1
        ).tobytes()

    for batch in batches:
        sketches = [
            build_parity_sketch(shingles)
            for shingles in batch["shingles"].to_numpy(zero_copy_only=False)
        ]
        yield batch.drop_columns("shingles").append_column(
            "sketch", pa.array(sketches, pa.binary())
        )


def _screen_candidates(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting sets that share a signature and pass the bitmap filter.

    When sketch widths differ, the wider sketch is XOR-folded to the narrower width.
    """
    edges = set()
    for rows in map(list, group_sorted_rows(batches, "mark")):
        nodes, sizes, widths = np.array(
            [(row["node"], row["size"], len(row["sketch"]) // 8) for row in rows]
        ).T
        for width in np.unique(widths):
            passes_length_filter = (
                sizes * threshold.numerator
                <= sizes[widths == width].max() * threshold.denominator
            )
            indices = np.flatnonzero((widths >= width) & passes_length_filter)
            sketch_chunks = (
                np.frombuffer(rows[i]["sketch"], np.uint64).reshape(-1, width)
                for i in indices
            )
            roots = _label_candidate_components(
                sizes[indices],
                np.array(list(map(np.bitwise_xor.reduce, sketch_chunks))),
                threshold,
            )
            is_connected = np.bincount(roots)[roots] > 1
            edges.update(
                zip(
                    nodes[indices[is_connected]].tolist(),
                    nodes[indices[roots[is_connected]]].tolist(),
                )
            )
        if len(edges) >= MAX_SCREENED_SETS:
            yield pa.record_batch(list(zip(*edges)), ["src", "dst"])
            edges = set()
    if edges:
        yield pa.record_batch(list(zip(*edges)), ["src", "dst"])


def _label_candidate_components(
    sizes: np.ndarray, sketches: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of candidate matches, skipping visited sets."""
    distance_factor = threshold.denominator + threshold.numerator
    size_factor = threshold.denominator - threshold.numerator
    roots = np.arange(len(sizes))
    unvisited = np.arange(len(sizes))
    while len(unvisited):
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            current = frontier.pop()
            hamming_distances = np.bitwise_count(
                sketches[unvisited] ^ sketches[current]
            ).sum(axis=1, dtype=np.int64)
            is_candidate = (
                hamming_distances * distance_factor
                <= (sizes[unvisited] + sizes[current]) * size_factor
            )
            roots[unvisited[is_candidate]] = roots[current]
            frontier.extend(unvisited[is_candidate])
            unvisited = unvisited[~is_candidate]
    return roots
