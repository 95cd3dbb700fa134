"""Tests for syncing later order exports into the history store, which is partitioned by customer."""

from pathlib import Path

from tests.support import (
    add_export_file,
    assert_results_equal,
    at,
    collect_rows,
    run_sql,
    collect_sorted_rows,
    unreadable,
)
from tests.test_catching_up import run_with_commit_failure
from tillhouse import Store
from tillhouse.plans.customers.history import (
    OWNER_COLUMN,
    customer_history_store,
    customer_report,
)
from tillhouse.plans.customers.history_sync import customer_history_sync
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import Layout
from tillhouse.statements import load_statement


def test_status_update_reads_only_the_affected_orders_partition(spark, shop_of, target):
    def make_export_rows(export_id, status, exported_at):
        return [
            {
                "export_id": export_id,
                "order_id": 7,
                "user_id": 7,
                "status": status,
                "exported_at": at(exported_at),
            }
        ]

    def get_order_statuses():
        return collect_rows(customer_report(spark, shop, target, 7), "order_status")

    shop = shop_of(
        products=[{}],
        product_variants=[{"sku": "A"}],
        shop_orders=[
            {"user_id": user_id, "status": "paid"} for user_id in range(1, 41)
        ],
        order_items=[{"order_id": 7, "sku": "A"}],
        order_exports=make_export_rows(1, "shipped", "2025-10-02"),
    )
    store = Store(spark, target)
    customer_history_store(spark, shop, target, rows_per_partition=10)
    initial_paths = set(store.paths("shop_orders"))
    layout = Layout(OWNER_COLUMN, 4)
    affected_paths = set(
        layout.folders(
            initial_paths, layout.partitions_of(spark.range(7, 8).toDF(OWNER_COLUMN))
        )
    )
    with unreadable(*initial_paths - affected_paths, Path(target, "order_items")):
        customer_history_sync(spark, shop, target)
    assert initial_paths - set(store.paths("shop_orders")) == affected_paths and (
        len(affected_paths),
        len(initial_paths),
    ) == (1, 4)

    add_export_file(
        Path(shop), "order_exports", make_export_rows(2, "placed", "2025-10-01")
    )
    customer_history_sync(spark, shop, target)
    assert get_order_statuses() == [("shipped",)] and store.labels() == [
        "customers",
        "history_sync",
    ]

    customer_history_store(spark, shop, target)
    assert get_order_statuses() == [("paid",)]
    customer_history_sync(spark, shop, target)
    assert get_order_statuses() == [("shipped",)]


def test_reassigning_an_order_moves_its_items_payments_and_returns(
    spark, shop_of, target, monkeypatch
):
    shop = shop_of(
        products=[{}],
        product_variants=[{"sku": "A"}],
        shop_orders=[{"user_id": user_id} for user_id in (1, 1, 3)],
        order_items=[{"order_id": order_id, "sku": "A"} for order_id in (1, 2, 3, 9)],
        payment_transactions=[{"order_id": order_id} for order_id in (1, 2, 9, 10)],
        return_items=[
            {"order_id": order_id, "order_item_id": item_id}
            for order_id, item_id in ((2, 1), (1, 3), (9, 4))
        ],
        order_exports=[{"order_id": 1, "user_id": 3}, {"order_id": 9, "user_id": 5}],
    )
    initial_summary = collect_sorted_rows(
        customer_history_store(spark, shop, target, rows_per_partition=1)
    )
    run_with_commit_failure(monkeypatch, customer_history_sync, spark, shop, target)
    assert (
        collect_sorted_rows(
            customer_history_sync(spark, shop, target, cutoff=at("2025-01-01"))
        )
        == initial_summary
    )
    assert_results_equal(
        customer_history_sync(spark, shop, target),
        run_sql(shop, load_statement("customer_history_sync")),
    )

    cases = [
        (user_id, report)
        for user_id in (1, 3, 5)
        for report in ("order_history", "returned_items")
    ]
    reports = run_concurrently(
        spark, lambda case: customer_report(spark, shop, target, *case).toArrow(), cases
    )
    for (user_id, report), actual in reports.items():
        all_users_sql = f"WITH shop_orders AS ({load_statement('newest_orders')}) FROM ({load_statement(report)})"
        assert_results_equal(
            actual, run_sql(shop, f"{all_users_sql} WHERE user_id = {user_id}")
        )
        assert actual.num_rows
