"""Approximate nearest neighbour search by inner product, using balanced posting lists."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import product
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, size

from tillhouse.llm.arrays import group_sorted_rows, list_array, lengths_to_offsets
from tillhouse.llm.corpus import (
    compute_and_checkpoint,
    sample_by_key,
    map_in_arrow,
    get_shuffle_partitions,
)
from tillhouse.llm.posting_lists import PostingLists
from tillhouse.operators.ordered import top_per_group
from tillhouse.operators.relational import join_summary, union_all
from tillhouse.sources.scratch import materialize, materialize_with_aggregate

# Neighbouring lists are bundled so that a vector or query is shuffled once per bundle rather than once per list.
LISTS_PER_BUNDLE = 256
# Target number of vectors (and of queries) per cell, reduced if their elements would exceed CELL_VALUES.
CELL_ROWS, CELL_VALUES = 1 << 15, 1 << 21
CALIBRATION_QUERIES = 200

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Allow for rounding error, since graph traversal uses single precision.
_ROUNDING_MARGIN = 1.001
_VALUES_PER_CHUNK = 1 << 17


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    list_size: int = 64,
    max_sample_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns, and a query never matches its own id. Scores are
    exact, in double precision, and ties go to the smaller id.

    The index has about one posting list per `list_size` vectors, at any scale. Centroids are fitted
    per region, on a sample of at most `max_sample_values` vector elements; see `PostingLists`.
    Each vector is assigned to its nearest list and to any list on whose boundary it lies. A query probes
    all lists within a pruning ratio of its nearest centroid's distance. This is the smallest ratio at
    which a few hundred sampled queries reach `target_recall` against brute force over all vectors.
    Queries with fewer than `k` results fall back to brute force.

    Rows are ignored if their id is null, or their vector is null, all zeros, or has a null or non-finite
    element. Inner products require equal dimensions, so each dimension is searched separately.
    Duplicate ids are resolved by keeping the greatest vector. Other columns are dropped. If either
    input is empty, the result is empty.
    """
    spark = vectors.sparkSession

    def search(candidates: DataFrame, query_df: DataFrame) -> DataFrame:
        norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
        n_vectors, dim, max_norm = candidates.selectExpr(
            "count(*)", "max(size(vector))", f"max({norm})"
        ).first()
        if not n_vectors:
            return spark.createDataFrame([], _RESULT_SCHEMA)

        index = PostingLists(
            candidates, list_size, max(max_sample_values // dim, 1), max_norm
        )
        ratio = _calibrate_pruning_ratio(index, candidates, query_df, k, target_recall)
        postings = _assign_to_bundles(
            index.postings.selectExpr("id", "region", "explode(lists) AS list"),
            candidates,
        )
        probes = _assign_to_bundles(index.probes(query_df, ratio), query_df)
        results = materialize(_scan_postings(postings, probes, k), "neighbours-found")

        complete_ids = results.where(col("rank") == k).selectExpr("query_id AS id")
        fallback_queries = materialize(
            query_df.join(complete_ids, "id", "anti"), "neighbours-short"
        )
        if fallback_queries.isEmpty():
            return results
        return results.join(complete_ids.toDF("query_id"), "query_id").union(
            _brute_force_search(candidates, fallback_queries, k)
        )

    return compute_and_checkpoint(
        spark, "neighbours", lambda: _search_by_dimension(search, vectors, queries, k)
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Compute the ground truth for `nearest_neighbours` by scoring blocks of queries against all vectors."""
    return _search_by_dimension(
        lambda candidates, query_df: _brute_force_search(candidates, query_df, k),
        vectors,
        queries,
        k,
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits = exact.join(
        approximate.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _search_by_dimension(
    search: Callable[[DataFrame, DataFrame], DataFrame],
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
) -> DataFrame:
    """Run `search` once per vector dimension, passing candidates and queries as (`id`, `vector`) rows.

    Among identical vectors, only the lowest k + 1 ids can appear in a result, so the rest are dropped.
    """

    def filter_valid(df: DataFrame) -> DataFrame:
        return df.selectExpr("bigint(vec_id) AS id", "embedding AS vector").where(
            "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )

    candidates, query_df = (
        filter_valid(df).groupBy("id").agg(F.max("vector").alias("vector"))
        for df in (vectors, queries)
    )
    candidates = materialize(
        top_per_group(candidates, ["vector"], "id", k + 1).select("id", "vector"),
        "candidates",
    )
    query_df, dims = materialize_with_aggregate(
        query_df, "queries", "collect_set(size(vector))"
    )
    results = [
        search(*(df.where(size("vector") == dim) for df in (candidates, query_df)))
        for dim in dims
    ]
    return (
        union_all(results)
        if results
        else vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    )


def _calibrate_pruning_ratio(
    index: PostingLists,
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    target: float,
) -> float:
    """Return the smallest pruning ratio that reaches the `target` recall on a sample of the queries."""
    distinct = materialize(
        queries.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"),
        "distinct",
    )
    sample = materialize(
        sample_by_key(distinct, "id", CALIBRATION_QUERIES), "trial-queries"
    )
    # Small enough to broadcast: at most k neighbours per sampled query, and a few lists per neighbour.
    exact = materialize(
        _brute_force_search(candidates, sample, k), "trial-neighbours"
    ).selectExpr("query_id", "vec_id AS id")
    exact_lists = index.postings.join(broadcast(exact), "id")
    exact_lists = exact_lists.selectExpr(
        "query_id AS id", "id AS neighbour", "region", "explode(lists) AS list"
    )
    hits = index.probes(sample).join(broadcast(exact_lists), ["id", "region", "list"])
    min_ratios = (
        hits.groupBy("id", "neighbour")
        .agg(F.min("needed").alias("needed"))
        .toArrow()["needed"]
    )
    return _ROUNDING_MARGIN * float(
        np.quantile(min_ratios, target, method="higher") if len(min_ratios) else 1
    )


def _assign_to_bundles(assignments: DataFrame, df: DataFrame) -> DataFrame:
    """Replicate each row once per `bundle` containing a `list` assigned to its id, with those `lists` as a bitmask."""
    bundle = expr(f"xxhash64(region, list div {LISTS_PER_BUNDLE}) AS bundle")
    word = f"list % {LISTS_PER_BUNDLE} div 64"
    bit = "shiftleft(1L, int(list % 64))"
    bitmask = array(
        *(
            expr(f"bit_or(if({word} = {i}, {bit}, 0))")
            for i in range(LISTS_PER_BUNDLE // 64)
        )
    )
    return df.join(assignments.groupBy("id", bundle).agg(bitmask.alias("lists")), "id")


def _brute_force_search(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    return _scan_postings(
        *(
            df.selectExpr("*", "0L AS bundle", "array(1L) AS lists")
            for df in (candidates, queries)
        ),
        k,
    )


def _scan_postings(postings: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Score the probes against the postings in their lists, splitting each bundle into cells of bounded size."""
    sides = [
        postings.withColumn("asks", lit(False)),
        probes.withColumn("asks", lit(True)),
    ]
    combined = materialize(union_all(sides), "posting-lists")
    cell_rows = f"least({CELL_ROWS}, ceil({CELL_VALUES} / max(size(vector))))"
    sizes = combined.groupBy("bundle").agg(
        expr(f"ceil(count_if(NOT asks) / {cell_rows}) AS n_shards"),
        expr(f"ceil(count_if(asks) / {cell_rows}) AS n_blocks"),
    )
    bucket = "pmod(xxhash64(id), if(asks, n_blocks, n_shards))"
    cells = (
        join_summary(combined, sizes.where("n_shards > 0 AND n_blocks > 0"), ["bundle"])
        .withColumn(
            "other", expr("explode(sequence(0, if(asks, n_shards, n_blocks) - 1))")
        )
        .selectExpr(
            *combined.columns,
            f"if(asks, other, {bucket}) AS shard",
            f"if(asks, {bucket}, other) AS block",
        )
    )
    cell_keys = ["bundle", "shard", "block"]
    local_top_k = map_in_arrow(
        cells.repartition(
            get_shuffle_partitions(combined.sparkSession), *cell_keys
        ).sortWithinPartitions(*cell_keys, "id"),
        partial(_top_k_per_cell, k),
        "query_id long, ids array<long>, scores array<double>",
    )
    return map_in_arrow(
        local_top_k.repartition("query_id").sortWithinPartitions("query_id"),
        partial(_merge_top_k, k),
        _RESULT_SCHEMA,
    )


class _TopKAccumulator:
    """Tracks the running top `k` vectors for each query in a cell. The vectors must be sorted by id."""

    def __init__(
        self,
        k: int,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ):
        self._k = k
        self._query_ids = query_ids
        self._queries = queries
        self._ids = ids
        self._vectors = vectors
        self._places = np.full((len(queries), k), len(ids))
        self._scores = np.full((len(queries), k), -np.inf)
        # Matrix product rounding varies between cells, so the top candidates are rescored in a fixed summation order.
        self._tolerances = 1e-12 * np.abs(queries) @ np.abs(vectors).max(axis=0)

    def meet(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        """Score the queries at `query_idx` against the vectors at `vector_idx` and update their top `k`."""
        k = self._k
        thresholds = self._scores[query_idx, -1]
        estimates = self._queries[query_idx] @ self._vectors[vector_idx].T
        if len(vector_idx) > k and (is_underfull := thresholds == -np.inf).any():
            thresholds[is_underfull] = np.partition(estimates[is_underfull], -k - 1)[
                :, -k - 1
            ]
        rows, columns = divmod(
            np.flatnonzero(
                estimates >= (thresholds - self._tolerances[query_idx])[:, None]
            ),
            len(vector_idx),
        )
        step = max(_VALUES_PER_CHUNK // max(self._vectors.shape[1], k), 1)
        for start in range(0, len(rows), step):
            self._admit(
                query_idx[rows[start : start + step]],
                vector_idx[columns[start : start + step]],
            )

    def _admit(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        is_new = (self._ids[vector_idx] != self._query_ids[query_idx]) & (
            self._places[query_idx] != vector_idx[:, None]
        ).all(axis=1)
        query_idx = query_idx[is_new]
        vector_idx = vector_idx[is_new]
        scores = (self._vectors[vector_idx] * self._queries[query_idx]).cumsum(axis=1)[
            :, -1
        ]
        order = np.lexsort((vector_idx, -scores, query_idx))
        query_idx = query_idx[order]
        vector_idx = vector_idx[order]
        scores = scores[order]
        current = self._scores[query_idx]
        ranks_higher = (current > scores[:, None]) | (current == scores[:, None]) & (
            self._places[query_idx] < vector_idx[:, None]
        )
        changed, group_starts, rows = np.unique(
            query_idx, return_index=True, return_inverse=True
        )
        insert_idx = rows * self._k + ranks_higher.sum(axis=1)
        top_k_idx = (np.arange(len(changed)) * self._k + group_starts)[
            :, None
        ] + np.arange(self._k)
        for table, values in (self._places, vector_idx), (self._scores, scores):
            table[changed] = np.insert(table[changed], insert_idx, values)[top_k_idx]

    def as_batch(self) -> pa.RecordBatch:
        is_filled = self._places < len(self._ids)
        offsets = lengths_to_offsets(is_filled.sum(axis=1))
        columns = (
            list_array(values, offsets)
            for values in (self._ids[self._places[is_filled]], self._scores[is_filled])
        )
        return pa.record_batch(
            [pa.array(self._query_ids), *columns], ["query_id", "ids", "scores"]
        )


def _top_k_per_cell(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in map(list, group_sorted_rows(batches, "bundle", "shard", "block")):
        ids, list_masks, is_query = (
            np.array([row[name] for row in rows]) for name in ("id", "lists", "asks")
        )
        if is_query.all() or not is_query.any():
            continue
        vectors = np.array([row["vector"] for row in rows], np.float64)
        top_k = _TopKAccumulator(
            k, ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query]
        )
        for words, bit in product(
            zip(list_masks[is_query].T, list_masks[~is_query].T), range(64)
        ):
            query_idx, vector_idx = (np.flatnonzero(word >> bit & 1) for word in words)
            for vector_chunk in _iter_chunks(vector_idx, isqrt(_VALUES_PER_CHUNK)):
                for query_chunk in _iter_chunks(
                    query_idx, _VALUES_PER_CHUNK // len(vector_chunk)
                ):
                    top_k.meet(query_chunk, vector_chunk)
        yield top_k.as_batch()


def _iter_chunks(indices: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in group_sorted_rows(batches, "query_id"):
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for row in rows:
            ids, scores = _select_top_k(
                np.append(ids, row["ids"]), np.append(scores, row["scores"]), k
            )
        ranks = np.arange(1, len(ids) + 1, dtype=np.int32)
        query_ids = np.full_like(ids, row["query_id"])
        yield pa.record_batch(
            {"query_id": query_ids, "rank": ranks, "vec_id": ids, "score": scores}
        )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` highest-scoring distinct ids and their scores. Ties go to the smaller id."""
    ids, first_idx = np.unique(ids, return_index=True)
    order = np.argsort(-scores[first_idx], kind="stable")[:k]
    return ids[order], scores[first_idx][order]
