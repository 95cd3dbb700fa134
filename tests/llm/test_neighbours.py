from math import inf, nan

import numpy as np

from tests.llm.samples import with_conflicting_columns
from tests.support import make_df, collect_rows, settings
from tillhouse.llm import neighbours
from tillhouse.llm.centroids import Centroids
from tillhouse.llm.corpus import sample_by_key
from tillhouse.llm.neighbours import (
    CALIBRATION_QUERIES,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tillhouse.llm.posting_lists import PostingLists


def table(rows):
    return make_df(rows, "vec_id long, embedding array<float>")


def make_clustered_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))[rng.zipf(1.5, n_vectors) % 12]
    return (
        (centres + rng.normal(size=(n_vectors, 16)) * 0.7)
        .astype(np.float32)
        .astype(np.float64)
    )


def test_posting_lists_are_balanced_replicated_and_pruned():
    vectors = make_clustered_vectors(8000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = Centroids(vectors, 200, 1.0)
    assignments = list(centroids.assign(vectors))
    assert np.bincount([assigned[0] for assigned in assignments]).max() < 2.5 * 40
    assert 1.1 < np.mean([len(assigned) for assigned in assignments]) < 4
    probes = list(centroids.probe(vectors[:300], 1.3))
    assert (
        np.mean(
            [assigned[0] in probed for assigned, probed in zip(assignments, probes)]
        )
        > 0.99
    )
    assert np.mean([len(probed) for probed in probes]) < 20


def test_recall_with_unequal_norms_and_heavily_duplicated_vector(spark):
    vectors = make_clustered_vectors(9000)
    vectors[::3] = vectors[0]
    vectors_df = table(enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    exact_df = exact_neighbours(vectors_df, queries_df, 10)
    approx_df = nearest_neighbours(vectors_df, queries_df, 10)

    expected = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(collect_rows(exact_df)) == expected
    assert recall(approx_df, exact_df) >= 0.9
    assert sorted(collect_rows(approx_df, "query_id", "rank")) == [
        row[:2] for row in expected
    ]


def make_unit_vectors_df(n_vectors: int):
    vectors = np.random.default_rng(1).normal(size=(n_vectors, 4))
    return table(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )


def test_list_size_and_probe_count_stay_bounded_as_index_grows(spark):
    mean_probes = []
    for n_vectors in 4000, 32_000:
        vectors_df = make_unit_vectors_df(n_vectors).toDF("id", "vector")
        index = PostingLists(
            vectors_df, list_size=32, sample_rows=200, largest_norm=1.001
        )
        sizes = (
            index.postings.groupBy("region", index.postings.lists[0])
            .count()
            .toArrow()["count"]
            .to_pylist()
        )
        assert sum(sizes) == n_vectors
        assert 24 < np.mean(sizes) <= 33 and max(sizes) < 4 * 32
        mean_probes.append(
            index.probes(vectors_df.where("id < 200"), ratio=3).count() / 200
        )
    assert 1 <= mean_probes[1] < 1.5 * mean_probes[0]


def test_multilevel_index_recall_on_held_out_queries(spark):
    vectors_df = table(enumerate(make_clustered_vectors(9000).tolist()))
    queries_df = vectors_df.where("vec_id % 15 = 0")
    held_out_df = queries_df.join(
        sample_by_key(queries_df, "vec_id", CALIBRATION_QUERIES), "vec_id", "anti"
    )
    approx_df = nearest_neighbours(
        vectors_df, queries_df, 10, list_size=32, max_sample_values=16 * 320
    )
    assert held_out_df.count() == 400
    assert recall(approx_df, exact_neighbours(vectors_df, held_out_df, 10)) >= 0.9


def test_near_identical_vectors_are_all_indexed(spark):
    vectors_df = make_df(
        [(i, [1.0, i * 1e-14]) for i in range(600)], "id long, vector array<double>"
    )
    index = PostingLists(vectors_df, list_size=8, sample_rows=32, largest_norm=1.0)
    assert sorted(collect_rows(index.postings, "id", "vector")) == sorted(
        collect_rows(vectors_df)
    )


def test_region_is_fitted_once_when_aqe_splits_skewed_join(spark):
    vector_expr = (
        "transform(sequence(1, 16), at -> float(hash(id, at) / 2e9)) AS vector"
    )
    vectors_df = spark.range(2000, numPartitions=4).selectExpr("id", vector_expr)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        index = PostingLists(
            vectors_df, list_size=64, sample_rows=2000, largest_norm=5.0
        )
        assert sorted(collect_rows(index.postings, "id")) == [(i,) for i in range(2000)]


def test_probes_of_adjacent_lists_are_bundled_into_one_row(spark):
    probes_df = spark.range(200).selectExpr("1L AS id", "0L AS region", "id AS list")
    bundled_df = neighbours._assign_to_bundles(
        probes_df, make_df([(1, [1.0])], "id long, vector array<float>")
    )
    assert collect_rows(bundled_df, "lists") == [([-1, -1, -1, 255],)]


def test_skips_invalid_rows_and_searches_each_dimensionality_separately(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [1, 0]),
        (2, [1, 0]),
        (3, [-1, 0]),
        (3, [-2, 5]),
        (4, [1, 1]),
    ]
    valid_rows += [(5, [1, 2, 3]), (6, [0, 0, 2]), (7, [5])]
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [1, -inf]]
    df = with_conflicting_columns(
        table([*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]),
        "vector",
        "score",
    )
    assert sorted(
        collect_rows(nearest_neighbours(df, df.where("vec_id NOT IN (2, 3)")))
    ) == [
        *[(1, 1, 2, 1.0), (1, 2, 4, 1.0), (1, 3, 3, -1.0)],
        *[(4, 1, 1, 1.0), (4, 2, 2, 1.0), (4, 3, 3, -1.0)],
        *[(5, 1, 6, 6.0), (6, 1, 5, 6.0)],
    ]


def test_no_neighbours_when_index_is_empty_or_holds_only_the_query(spark):
    query_df = table([(1, [1.0])])
    assert (
        nearest_neighbours(table([]), query_df).collect()
        == nearest_neighbours(query_df, query_df).collect()
        == []
    )
