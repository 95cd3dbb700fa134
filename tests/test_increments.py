"""Tests that incremental loads of the graph and customer history match a full rebuild."""

from contextlib import nullcontext
from pathlib import Path
from random import Random

import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import (
    add_export_file,
    assert_results_equal,
    at,
    write_shop_exports,
    collect_rows,
    run_sql,
    collect_sorted_rows,
    unreadable,
)
from tillhouse import Store, open_shop
from tillhouse.plans.customers.history import (
    CROSS_OWNER_LINES_TABLE,
    append_customer_history,
    customer_history_store,
    customer_reports,
    describe_history,
)
from tillhouse.plans.graph.increments import extend_graph
from tillhouse.plans.graph.projection import BUILD_LABEL, graph_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.arrivals import Arrivals
from tillhouse.sources.schema import EVENTS
from tillhouse.statements import load_statement


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Load the messy shop in three random batches so that rows arrive out of order and before their parents."""
    shop_dir, graph_dir, history_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("shop", "graph", "history")
    )
    rng, batches = Random(5), [{}, {}, {}]
    full_export = write_shop_exports(
        tmp_path_factory.mktemp("whole"), **(tables := generate_messy_tables(seed=1))
    )
    for name in tables:
        for row in run_sql(full_export, f"FROM {name}").to_pylist():
            rng.choice(batches).setdefault(name, []).append(row)

    def run_jobs(history_job):
        jobs = [lambda: extend_graph(spark, shop_dir, graph_dir), history_job]
        return list(run_concurrently(spark, lambda job: job(), jobs).values())

    write_shop_exports(Path(shop_dir), **batches[0])
    run_jobs(
        lambda: customer_history_store(
            spark, shop_dir, history_dir, rows_per_partition=50
        )
    )
    for batch in batches[1:]:
        with (
            unreadable(f"{shop_dir}/event_log.parquet")
            if batch is batches[2]
            else nullcontext()
        ):
            for name, rows in batch.items():
                add_export_file(Path(shop_dir), name, rows)
            reports = run_jobs(
                lambda: append_customer_history(
                    spark, shop_dir, history_dir, max_folders=2
                )
            )
    return shop_dir, graph_dir, history_dir, reports


def test_incremental_graph_matches_full_rebuild(spark, delivered):
    shop_dir, graph_dir, _, (report, _) = delivered
    expected = graph_tables(open_shop(spark, shop_dir))
    store = Store(spark, graph_dir)

    def assert_table_matches(name):
        assert_results_equal(
            store.read(name).select(*expected[name].columns), expected[name]
        )

    run_concurrently(spark, assert_table_matches, expected)
    assert_results_equal(
        report.drop("n_added"), run_sql(shop_dir, load_statement("graph_build"))
    )


def test_incremental_history_matches_full_rebuild(spark, delivered):
    shop_dir, _, history_dir, (_, report) = delivered
    assert_results_equal(
        describe_history(spark, history_dir),
        run_sql(shop_dir, load_statement("customer_history_store")),
    )
    assert dict(collect_rows(report, "table_name", "n_refiled"))["order_items"] > 0
    cross_owner_sql = """SELECT DISTINCT order_item_id, returner.user_id AS owner_id
                  FROM return_items JOIN order_items USING (order_item_id)
                  LEFT JOIN shop_orders returner ON returner.order_id = return_items.order_id
                  LEFT JOIN shop_orders buyer ON buyer.order_id = order_items.order_id
                  WHERE returner.user_id IS DISTINCT FROM buyer.user_id"""
    stored_df = Store(spark, history_dir).read(CROSS_OWNER_LINES_TABLE)
    assert_results_equal(
        stored_df.select("order_item_id", "owner_id"),
        run_sql(shop_dir, cross_owner_sql),
    )


def test_customer_reports_cover_all_batches_within_folder_limit(spark, delivered):
    shop_dir, _, history_dir, _ = delivered
    reports = customer_reports(spark, history_dir, shop_dir, 1)
    for name, actual in run_concurrently(
        spark, lambda name: reports[name].toArrow(), reports
    ).items():
        assert_results_equal(
            actual,
            run_sql(shop_dir, f"FROM ({load_statement(name)}) WHERE user_id = 1"),
        )
    partitions = [
        path.rpartition("=")[2] for path in Store(spark, history_dir).paths("event_log")
    ]
    assert max(map(partitions.count, partitions)) <= 2


def test_redelivered_pending_order_item_creates_one_edge(spark, shop_of, target):
    tables = dict.fromkeys(
        ("shop_users", "products", "shop_orders", "order_items", "return_items"), [{}]
    )
    shop = open_shop(
        spark, shop_of(**tables, product_variants=[{"sku": "x", "status": "active"}])
    )
    initial_shop = shop.with_tables(
        order_items=shop.order_items, return_items=shop.return_items
    )
    extend_graph(
        spark, initial_shop.with_tables(shop_orders=shop.orders.limit(0)), target
    )
    added_counts = dict(
        collect_rows(extend_graph(spark, shop, target), "name", "n_added")
    )
    assert {name: count for name, count in added_counts.items() if count} == {
        "PURCHASED": 1,
        "RETURNED": 1,
    }


def test_append_requires_existing_history(spark, empty_shop, target):
    with pytest.raises(FileNotFoundError):
        append_customer_history(spark, empty_shop, target)


def test_files_are_reingested_after_interruption_or_rebuild(spark, shop_of, target):
    shop = open_shop(spark, shop_of(event_log=[{"created_at": at("2025-03-01")}]))
    store = Store(spark, target)

    def ingest_events(interrupt=False):
        with store.commit("daily") as commit:
            event_ids = collect_sorted_rows(
                Arrivals(shop, commit, "daily", BUILD_LABEL).take(EVENTS), "event_id"
            )
            if interrupt:
                raise InterruptedError
        return event_ids

    with pytest.raises(InterruptedError):
        ingest_events(interrupt=True)
    assert (ingest_events(), ingest_events()) == ([(1,)], [])
    with store.commit(BUILD_LABEL):
        pass
    assert ingest_events() == [(1,)]
