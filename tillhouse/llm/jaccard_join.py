"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Unrelated texts are all at distance 1 from each other, so pivot-based partitioning cannot separate
them. Two lossless pruning steps therefore run before the metric join, neither of which emits links:
a prefix filter drops texts with too little overlap to match, and the rest are split into blocks
(islands) that no link can cross. These blocks are the initial partitions for `metric_join`.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import split_batches, list_array, lengths_to_offsets
from tillhouse.llm.corpus import (
    digest,
    compute_and_checkpoint,
    document_key,
    map_in_arrow,
    is_filled,
    unpack_row,
    text_or_empty,
)
from tillhouse.llm.islands import islands, min_overlap
from tillhouse.llm.metric_join import join_sets
from tillhouse.llm.voronoi import shingle_sets
from tillhouse.operators.networks import connected_components
from tillhouse.operators.ordered import first_per_group
from tillhouse.operators.relational import join_summary
from tillhouse.sources.scratch import materialize

MAX_PASSES = 8
MIN_PASS_SHINGLES = 1 << 23


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    count_links: bool = False,
    task_load: int = 512,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in each document's connected component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles of `n_words` words, as 64-bit hashes; a shorter text has one shingle. Two documents
    are linked if their Jaccard similarity is at least `threshold`. `count_links` adds `n_links`, the
    number of linked documents, at the cost of a tiled all-pairs comparison within large groups of
    near-duplicates. `task_load` is roughly how many sets a task compares at once and does not affect results.

    Null texts and texts without words have no shingles or links. Duplicate rows link to each other.
    Rows with a null or non-unique id are treated like any other document, and a cluster with only null
    ids has a null `component_id`. Texts are not truncated, and empty input returns an empty DataFrame.
    Input columns are preserved, except that those named like an output column are overwritten.
    """
    return unpack_row(
        _keyed(docs).join(
            _materialize_clusters(docs, threshold, n_words, count_links, task_load),
            "digest",
        ),
        n_shingles=col("size"),
        component_id=expr("if(size > 0, component_id, row.doc_id)"),
        **({"n_links": col("n_links")} if count_links else {}),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5, task_load: int = 512
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster from `cluster_near_duplicates`."""
    clusters = _materialize_clusters(docs, threshold, n_words, False, task_load)
    representatives = clusters.selectExpr(
        "keeper AS precedence", "true AS is_keeper"
    ).distinct()
    flagged = first_per_group(_keyed(docs), ["precedence"], "precedence").join(
        representatives, "precedence", "left"
    )
    return unpack_row(
        flagged.where(col("is_keeper") | ~is_filled(text_or_empty("row.text")))
    )


def _keyed(docs: DataFrame) -> DataFrame:
    precedence = struct(
        col("doc_id").isNull().alias("has_no_id"), document_key().alias("key")
    ).alias("precedence")
    return docs.select(
        struct("*").alias("row"), digest(text_or_empty()).alias("digest"), precedence
    )


def _materialize_clusters(
    docs: DataFrame, threshold: float, n_words: int, count_links: bool, task_load: int
) -> DataFrame:
    if not 0 < threshold <= 1 or n_words < 1 or task_load < 2:
        raise ValueError(
            "threshold must be in (0, 1], n_words at least 1 and task_load at least 2"
        )
    exact_threshold = Fraction(threshold).limit_denominator()
    texts = _keyed(docs).select(
        "digest", "precedence", "row.doc_id", text_or_empty("row.text").alias("text")
    )

    def build_clusters() -> DataFrame:
        nodes = compute_and_checkpoint(
            docs.sparkSession,
            "distinct-texts",
            lambda: _deduplicate_texts(texts, exact_threshold, n_words),
        )
        # Deduplicate before the shuffle so that a heavily duplicated text does not cause skew.
        candidates = first_per_group(texts, ["digest"], "digest").join(
            nodes.where("may_link"), "digest"
        )
        sets = materialize(
            _with_shingles(candidates.select("node", "copies", "text"), n_words),
            "shingle-sets",
        )
        links = join_sets(
            sets.join(
                islands(sets, exact_threshold, _choose_pass_count(nodes)), "node"
            ),
            exact_threshold,
            task_load,
            count_links,
        )
        return _assign_clusters(nodes, materialize(links, "jaccard-links"))

    return compute_and_checkpoint(docs.sparkSession, "jaccard-classes", build_clusters)


def _with_shingles(texts: DataFrame, n_words: int) -> DataFrame:
    """Replace the `text` column with its sorted `shingles` and their count, `size`."""
    schema = StructType(
        [
            *texts.drop("text").schema,
            *StructType.fromDDL("shingles array<long>, size long"),
        ]
    )
    return map_in_arrow(texts, partial(_shingle_batches, n_words), schema)


def _shingle_batches(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 1 << 20):
        sets = shingle_sets(batch["text"], n_words)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        shingles = list_array(np.concatenate(sets), lengths_to_offsets(sizes))
        yield batch.drop_columns("text").append_column(
            "shingles", shingles
        ).append_column("size", pa.array(sizes))


def _choose_pass_count(nodes: DataFrame) -> int:
    """Choose how many passes to split the candidate shingles into, so each shuffle is smaller than the corpus."""
    n_shingles, n_candidate_shingles = nodes.selectExpr(
        "sum(size)", "sum(size) FILTER (WHERE may_link)"
    ).first()
    return (
        ceil(n_candidate_shingles / max(n_shingles / MAX_PASSES, MIN_PASS_SHINGLES))
        if n_candidate_shingles
        else 1
    )


def _deduplicate_texts(
    texts: DataFrame, threshold: Fraction, n_words: int
) -> DataFrame:
    """Return one row per distinct text, with a `node` id, a `copies` count and a `may_link` candidate flag.

    The flag comes from prefix filtering. A set's prefix (`head`) holds its smallest shingles: as many as
    a matching set can be missing, plus a margin. The first k shingles shared by two matching sets are
    then in both prefixes, where k is the smaller margin. A text with fewer shared prefix shingles has no match.
    """

    def prefix_margin(size: Column) -> Column:
        return F.ceil(min_overlap(size, threshold) / 8)

    size = col("size")
    prefix_size = size - min_overlap(size, threshold) + prefix_margin(size)
    nodes = (
        _with_shingles(texts, n_words)
        .withColumn("head", F.slice("shingles", 1, prefix_size.cast("int")))
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            *(F.min(name).alias(name) for name in ("doc_id", "precedence")),
            *(first(name).alias(name) for name in ("size", "head")),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "shingle-heads"
    )
    unshared_counts = (
        nodes.select("node", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_holders"), F.min("node").alias("node"))
        .where("n_holders = 1")
        .groupBy("node")
        .count()
    )
    n_shared = prefix_size - coalesce("count", lit(0))
    may_link = (size > 0) & (n_shared >= prefix_margin(min_overlap(size, threshold)))
    return (
        nodes.join(unshared_counts, "node", "left")
        .withColumn("may_link", may_link)
        .drop("head", "count")
    )


def _assign_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each text `digest` with its `size`, `n_links`, `component_id` and cluster representative (`keeper`)."""
    members = materialize(
        connected_components(nodes, links.select("src", "dst"), "node"),
        "jaccard-members",
    )
    representatives = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("precedence").alias("keeper")
    )
    link_counts = links.groupBy(col("src").alias("node")).agg(
        F.sum("n_links").alias("n_partners")
    )
    n_links_expr = "if(size > 0, copies - 1 + coalesce(n_partners, 0), 0) AS n_links"
    clustered = join_summary(
        members.join(link_counts, "node", "left"), representatives, ["component"]
    )
    return clustered.selectExpr(
        "digest", "size", "component_id", "keeper", n_links_expr
    )
