"""Tests for key-partitioned tables: partition-pruned upserts, append-only tables and the bucketed order book."""

import json
from pathlib import Path

from tests.support import (
    add_export_file,
    assert_results_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    collect_sorted_rows,
    unreadable,
)
from tests.test_second_day import read_with_duckdb
from tillhouse import Store, open_shop
from tillhouse.defaults import RUN_TIME
from tillhouse.operators.merge import upsert
from tillhouse.plans.customers.purchases import order_history, returned_items
from tillhouse.plans.graph.projection import graph_purchased_edges
from tillhouse.plans.loading.jobs import variant_upsert
from tillhouse.plans.loading.order_book import (
    BOOK_TABLES,
    open_order_book,
    order_book_load,
)
from tillhouse.sources.keyed import KeyedTable, Layout
from tillhouse.statements import load_statement
from tillhouse.streaming import tables

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_upsert_rewrites_only_affected_partitions(spark, shop_of, target):
    shop = shop_of(product_variants=[{"sku": f"S{i}"} for i in range(2000)])
    store = Store(spark, target)
    variant_upsert(spark, shop, target, partitions=30)
    initial_paths = set(store.paths("product_variants"))

    skus = [f"S{250 * i}" for i in range(10)]
    payloads = (json.dumps({"sku": sku, "product_id": 1, "price": 7}) for sku in skus)
    add_export_file(
        Path(shop),
        "incoming_rows",
        [
            {"target_table": "product_variants", "row_json": payload}
            for payload in payloads
        ],
    )
    ddl = "sku string, product_id long, price int, currency string, status string"
    changes_df = make_df([(sku, 1, 7, "USD", "active") for sku in skus], ddl)
    layout = Layout("sku", 30)
    affected_paths = set(
        layout.folders(initial_paths, layout.partitions_of(changes_df))
    )
    with unreadable(*initial_paths - affected_paths):
        merged_df = variant_upsert(spark, shop, target)

    expected_df = upsert(open_shop(spark, shop).variants, changes_df, ["sku"], RUN_TIME)
    assert_results_equal(merged_df, expected_df.drop("qty_reserved"))
    assert_results_equal(
        read_with_duckdb(target, "product_variants"), expected_df.drop("action")
    )
    assert (
        initial_paths - set(store.paths("product_variants"))
        == affected_paths
        == set(store.superseded("product_variants"))
    )
    assert len(affected_paths) <= 10 and len(store.paths("product_variants")) == 30


def test_first_upsert_repartitions_table_with_different_layout(spark, target):
    store = Store(spark, target)
    expected = {1: "a", 2: "b", -3: "c"}
    store.replace("t", make_df(expected.items(), KEY_VALUE_SCHEMA))
    for layout, changes in (
        (Layout("key", 4), {2: None}),
        (Layout("key", 3, width=2), {-3: "d", 9: "e"}),
    ):
        with store.commit() as commit:
            KeyedTable(store, "t", KEY_VALUE_SCHEMA, layout).upsert(
                commit, make_df(changes.items(), "key int, value string")
            )
        expected |= changes
        assert collect_sorted_rows(store.read("t")) == sorted(expected.items())
        assert all(map(layout.divides, store.paths("t")))

    with store.commit() as commit:
        KeyedTable(store, "t", KEY_VALUE_SCHEMA, layout).replace_keys(
            commit, store.read("t"), make_df([], KEY_VALUE_SCHEMA)
        )
    assert (
        store.read("t").dtypes == make_df([], KEY_VALUE_SCHEMA).dtypes
        and store.read("t").isEmpty()
    )


def test_files_read_per_batch_stay_bounded_as_table_grows(spark, target, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    store, file_counts = Store(spark, target), []
    table = tables.Journal(store, "t", "id bigint", Layout("id", 100, width=100))
    for batch_df in (
        spark.range(10 * i, 10 * i + 10, numPartitions=1) for i in range(30)
    ):
        file_counts.append(len(table.near(batch_df).inputFiles()))
        with store.commit() as commit:
            table.add(commit, batch_df)
    assert file_counts[:10] == file_counts[20:] and max(file_counts) == 3
    assert len(store.paths("t")) == 3 and collect_sorted_rows(store.read("t")) == [
        (i,) for i in range(300)
    ]
    assert collect_rows(table.near(spark.range(7, 8))) == [(7,)]


def test_compaction_skips_large_parts_of_append_only_table(spark, target, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    monkeypatch.setattr(tables, "SMALL_PART_BYTES", 10_000)
    store = Store(spark, target)
    table = tables.Journal(store, "t", "id bigint")
    for n_rows in (50_000, 1, 1, 1):
        with store.commit() as commit:
            table.add(commit, spark.range(0, n_rows, numPartitions=1))
    assert [spark.read.parquet(path).count() for path in store.paths("t")] == [
        50_000,
        3,
    ]


def test_order_book_joins_avoid_shuffle_after_repeated_loads(spark, messy_shop, target):
    shop = open_shop(spark, messy_shop)
    even_key_tables = {
        table.name: shop.table(table.name).where(f"{table.key} % 2 = 0")
        for table in BOOK_TABLES
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" not in get_physical_plan(
            order_book_load(
                spark, shop.with_tables(**even_key_tables), target, buckets=4
            )
        )
        for buckets, n_loads in ((None, 2), (3, 1)):
            totals_df = order_book_load(spark, shop, target, buckets)
            assert (
                "Exchange" not in get_physical_plan(totals_df)
                and len(Store(spark, target).paths("order_items")) == n_loads
            )
            assert_results_equal(
                totals_df, run_sql(messy_shop, load_statement("order_book_load"))
            )
            for report in (order_history, returned_items, graph_purchased_edges):
                result_df = report(spark, open_order_book(spark, target, shop))
                assert "Exchange hashpartitioning(order_id" in get_physical_plan(
                    report(spark, shop)
                )
                assert "Exchange hashpartitioning(order_id" not in get_physical_plan(
                    result_df
                )
                assert_results_equal(
                    result_df, run_sql(messy_shop, load_statement(report.__name__))
                )
    assert not spark.catalog.listTables()
