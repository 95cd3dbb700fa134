"""Tests that sliced window operations match pure-Python references and that plans spread hot keys across tasks."""

from collections import Counter, defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
    collect_sorted_rows,
)
from tillhouse.operators import ordered
from tillhouse.operators.relational import join_summary


@pytest.fixture(params=[1, 7, 10**9], ids=["tiny slices", "small slices", "no cuts"])
def slicing(request, spark):
    with settings(spark, {ordered.SLICE_ROWS_SETTING: request.param}):
        yield


def make_random_rows(seed, count=400):
    rng = Random(seed)
    keys = ["hot"] * 10 + [None] * 4 + list("abcdefghijklmnop")
    times = [None, 1, 1, 1, 2, 3, 9]
    values = [None, -2, 5]
    rows = [
        (rng.choice(keys), rng.choice(times), id_, rng.choice(values))
        for id_ in range(count)
    ]
    return sorted(rows, key=lambda row: (row[1] or 0, row[2]))


def make_shuffled_df(rows):
    return make_df(
        Random(0).sample(rows, len(rows)), "key string, time int, id bigint, value int"
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_window_operations_match_python_reference(slicing, keys):
    rows = make_random_rows(1)
    prefix_sums = {}
    row_numbers = {}
    previous_values = {}
    values_by_key = defaultdict(list)
    for key, _, id_, value in rows:
        preceding = values_by_key[key if keys else None]
        non_null = [v for v in preceding if v is not None]
        prefix_sums[id_], row_numbers[id_], previous_values[id_] = (
            sum(non_null),
            len(preceding) + 10,
            non_null[-1] if non_null else None,
        )
        preceding.append(value)

    df = make_shuffled_df(rows)
    order_by = ["time", "id"]
    assert (
        dict(
            collect_rows(
                ordered.with_exclusive_prefix_sum(df, keys, order_by, "value", "x"),
                "id",
                "x",
            )
        )
        == prefix_sums
    )
    assert (
        dict(
            collect_rows(
                ordered.with_row_number(df, keys, order_by, "x", start=10), "id", "x"
            )
        )
        == row_numbers
    )
    assert collect_sorted_rows(
        ordered.with_previous(df, keys, order_by, "value", "x"), "id", "x"
    ) == sorted(previous_values.items())


def test_as_of_join_matches_linear_search(slicing):
    left_rows = make_random_rows(2)
    history_rows = make_random_rows(3)

    def find_latest_id(key, time):
        matches = [
            row
            for row in history_rows
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        return matches[-1][2] if matches else None

    joined_df = ordered.as_of_join(
        make_shuffled_df(left_rows),
        make_shuffled_df(history_rows),
        ["key"],
        "time",
        "id",
        "found",
    )
    expected = sorted(
        (id_, find_latest_id(key, time)) for key, time, id_, _ in left_rows
    )
    assert (
        collect_sorted_rows(joined_df.selectExpr("id", "found.id AS found")) == expected
    )


def test_exact_median(slicing):
    rng = Random(4)
    groups = {
        size: [rng.randint(0, 12) for _ in range(size)]
        for size in (1, 2, 3, 4, 6, 50, 51)
    }
    histogram = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    medians_df = ordered.exact_median(
        make_df(histogram, "key int, value int, n bigint"),
        ["key"],
        "value",
        "n",
        "median",
    )
    assert dict(collect_rows(medians_df)) == {
        key: median(values) for key, values in groups.items()
    }


def test_row_number_spreads_hot_key_across_tasks(spark):
    df = spark.range(60_000).selectExpr("id", "'hot' AS key", "0 AS time")
    with settings(
        spark,
        {
            ordered.SLICE_ROWS_SETTING: 500,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        numbered_df = ordered.with_row_number(
            df, ["key"], ["time", "id"], "place", start=0
        )
        rows_per_partition = Counter(
            collect_rows(numbered_df.where("place = id").select(spark_partition_id()))
        )
    assert rows_per_partition.total() == 60_000
    assert max(rows_per_partition.values()) < 60_000 / 3


def test_top_per_group_prunes_before_the_shuffle(spark):
    top_df = ordered.top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id DESC", 2
    )
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]


def test_join_summary_uses_skew_join_for_hot_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": 32,
    }
    df = spark.range(0, 90_000, 1, 8).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    counts_df = df.groupBy("key").count()
    with settings(spark, skew_join_conf):
        baseline_df = df.join(counts_df, "key").selectExpr("sum(id * count)")
        skew_join_df = join_summary(df, counts_df, ["key"]).selectExpr(
            "sum(id * count)"
        )
        assert skew_join_df.collect() == baseline_df.collect()
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert "skew=true" not in get_physical_plan(baseline_df)
