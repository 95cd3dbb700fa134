"""Tests for incrementally applying deliveries, order exports and refunds to existing tables."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    add_export_file,
    assert_results_equal,
    at,
    collect_rows,
    collect_sorted_rows,
    unreadable,
)
from tests.test_second_day import make_purchase_events, read_with_duckdb
from tillhouse import Store, open_shop
from tillhouse.defaults import RUN_TIME
from tillhouse.plans.back_office.increments import book_closed_sessions
from tillhouse.plans.back_office.refunds import REFUND_QUARANTINE, refund_posting_run
from tillhouse.plans.back_office.replenishment import QUARANTINE, replenish_stock
from tillhouse.plans.customers.purchases import order_history, returned_items
from tillhouse.plans.loading.history import daily_history_load
from tillhouse.plans.loading.order_sync import apply_order_exports
from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed import IDS_PER_RANGE_PARTITION


def run_with_commit_failure(monkeypatch, job, *args):
    def failing_touch(folder, marker):
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "touch", failing_touch)
        job(*args)


def test_replenishment_restocks_sold_out_sku_and_applies_receipts_exactly_once(
    spark, shop_of, target, monkeypatch
):
    def make_delivery(delivery_id, sku, quantity, day="2025-03-05"):
        return {
            "delivery_id": delivery_id,
            "sku": sku,
            "quantity": quantity,
            "received_at": day and at(day),
        }

    stock_levels = {"A": 1, "B": -9, "C": None, "D": -2}
    shop = shop_of(
        shop_sessions=[{}, {}],
        product_variants=[
            {"sku": sku, "qty_available": level} for sku, level in stock_levels.items()
        ],
        event_log=make_purchase_events(1, "2025-03-01", 2)
        + make_purchase_events(2, "2025-04-01", 3),
        stock_deliveries=[
            *[make_delivery(1, "A", 2)] * 2,
            make_delivery(2, "B", 4),
            make_delivery(3, "a", 1),
            make_delivery(4, "A", 0),
        ],
        order_items=[{"sku": "C"}],
        return_items=[{"restocked": True, "quantity": 5}, {"restocked": False}],
    )
    cutoff = at("2025-04-01")
    assert book_closed_sessions(spark, shop, target, cutoff).isEmpty()
    run_with_commit_failure(monkeypatch, replenish_stock, spark, shop, target, cutoff)
    assert dict(collect_rows(replenish_stock(spark, shop, target, cutoff))) == {
        "A": 3,
        "B": 0,
        "C": None,
        "D": -2,
    }
    assert collect_rows(
        book_closed_sessions(spark, shop, target), "order_id", "units"
    ) == [(2, 3)]

    add_export_file(
        Path(shop),
        "stock_deliveries",
        [
            make_delivery(1, "A", 2),
            make_delivery(5, "A", 7),
            make_delivery(6, "B", 1, None),
        ],
    )
    for _ in range(2):
        assert dict(collect_rows(replenish_stock(spark, shop, target))) == {
            "A": 7,
            "B": 1,
            "C": 5,
            "D": -2,
        }
    quarantined_rows = collect_sorted_rows(
        Store(spark, target).read(QUARANTINE), "receipt_id", "refusal"
    )
    assert quarantined_rows == [(3, "unknown_sku"), (4, "bad_quantity")]


def test_order_upsert_rewrites_only_affected_partitions_and_ignores_stale_exports(
    spark, shop_of, target, monkeypatch
):
    def make_export(export_id, order_id, status, order_date, exported_at):
        timestamps = {
            "order_date": order_date and at(order_date),
            "exported_at": exported_at and at(exported_at),
        }
        return {
            "export_id": export_id,
            "order_id": order_id,
            "status": status,
        } | timestamps

    days = ["2025-03-01", "2025-03-02", "2025-03-02", "2025-03-03", None]
    shop = shop_of(
        products=[{}],
        product_variants=[{"sku": "A"}],
        shop_orders=[{"status": "paid", "order_date": day and at(day)} for day in days],
        order_items=[{"order_id": 2, "sku": "A"}],
        order_exports=[
            make_export(2, 2, "shipped", "2025-03-09", "2025-10-02"),
            make_export(3, 5, None, "2025-03-09", None),
        ],
    )
    store = Store(spark, target)
    daily_history_load(spark, shop, target)
    unaffected_paths = [
        path
        for path in store.partitions("shop_orders")
        if path.endswith(("03-01", "03-03"))
    ]
    run_with_commit_failure(monkeypatch, apply_order_exports, spark, shop, target)
    assert_results_equal(store.read("shop_orders"), open_shop(spark, shop).orders)
    apply_order_exports(spark, shop, target)

    late_exports = [
        make_export(9, 2, "placed", days[0], "2025-10-01"),
        make_export(8, 6, "paid", None, None),
    ]
    add_export_file(Path(shop), "order_exports", late_exports)
    expected = sorted(
        [
            (2, "shipped", 2),
            (5, None, 3),
            (6, "paid", 8),
            *((n, "paid", None) for n in (1, 3, 4)),
        ]
    )
    assert (
        collect_sorted_rows(
            apply_order_exports(spark, shop, target),
            "order_id",
            "status",
            "last_export_id",
        )
        == expected
    )
    partition_paths = store.partitions("shop_orders")
    daily_history_load(spark, shop, target)
    assert (
        collect_sorted_rows(
            apply_order_exports(spark, shop, target),
            "order_id",
            "status",
            "last_export_id",
        )
        == expected
    )
    assert store.partitions("shop_orders") == partition_paths and set(
        unaffected_paths
    ) < set(partition_paths)

    ids_by_partition = {
        path.rpartition("=")[2]: collect_sorted_rows(
            spark.read.parquet(path), "order_id"
        )
        for path in partition_paths
    }
    assert (ids_by_partition["2025-03-02"], ids_by_partition["2025-03-09"]) == (
        [(3,)],
        [(2,), (5,)],
    )
    assert read_with_duckdb(target, "shop_orders").num_rows == 6
    warehouse = open_shop(spark, target)
    history_df = order_history(
        spark, open_shop(spark, shop).with_tables(shop_orders=warehouse.orders)
    )
    assert collect_rows(history_df, "order_id", "order_status") == [(2, "shipped")]
    with unreadable(*unaffected_paths):
        assert collect_rows(
            warehouse.on_days("shop_orders", "DATE '2025-03-02'", "DATE '2025-03-02'"),
            "order_id",
        ) == [(3,)]


def test_refunds_propagate_to_orders_payments_and_reports_exactly_once(
    spark, shop_of, target
):
    def make_return_item(
        return_id, order_id, order_item_id, status="received", **extra_fields
    ):
        return {
            "return_id": return_id,
            "order_id": order_id,
            "order_item_id": order_item_id,
            "status": status,
        } | extra_fields

    fee_rate = Decimal("0.10")
    payments = [
        (1, "captured"),
        (1, "declined"),
        (2, "partially_refunded"),
        (3, "captured"),
    ]
    shop = shop_of(
        products=[{}],
        product_variants=[{"sku": "A", "price": Decimal("30")}],
        shop_orders=[{"status": "delivered"}] * 3,
        order_items=[
            {"order_id": order_id, "sku": "A", "quantity": 2} for order_id in (1, 2, 3)
        ],
        payment_transactions=[
            {"order_id": order_id, "status": status} for order_id, status in payments
        ],
        return_items=[
            *(
                make_return_item(1, 1, 1, "refunded"),
                make_return_item(2, 1, 1, fee_rate=fee_rate),
                make_return_item(3, 2, 2),
                make_return_item(4, 3, 3),
                make_return_item(4, 3, 1),
            ),
            *(
                make_return_item(5, 9, 3),
                make_return_item(6, 3, 3, fee_rate=fee_rate, quantity=10**8),
            ),
        ],
    )
    store = Store(spark, target)
    expected_refunds = [
        (2, 2, 1, 27, 3, "refunded", 1),
        (3, 3, 2, 1, 1, "partially_refunded", 1),
    ]
    assert (
        collect_sorted_rows(refund_posting_run(spark, shop, target)) == expected_refunds
    )
    assert refund_posting_run(spark, target, target, at("2030-01-01")).isEmpty()

    reasons = ["not_a_line_of_the_order"] * 2 + ["unknown_order", "amount_too_large"]
    assert collect_sorted_rows(
        store.read(REFUND_QUARANTINE), "return_item_id", "refusal"
    ) == list(enumerate(reasons, 4))
    statuses = collect_sorted_rows(
        returned_items(spark, target), "return_item_id", "refund_status"
    )
    assert statuses == [
        *((n, "refunded") for n in (1, 2, 3)),
        *((n, "received") for n in (4, 5, 7)),
    ]
    assert collect_sorted_rows(
        order_history(spark, target), "payment_txn_id", "order_status", "payment_status"
    ) == [
        *((1, "refunded", "refunded"), (2, "refunded", "declined")),
        *(
            (3, "partially_refunded", "partially_refunded"),
            (4, "delivered", "captured"),
        ),
    ]
    for name, updated_ids in {
        "return_items": [2, 3],
        "payment_transactions": [1],
    }.items():
        updated_df = store.read(name).dropna(subset="updated_at")
        assert collect_sorted_rows(updated_df, updated_df.columns[0], "updated_at") == [
            (row_id, RUN_TIME) for row_id in updated_ids
        ]
    for name in ("return_items", "payment_transactions", "shop_orders"):
        assert store.read(name).dtypes == open_shop(spark, shop).table(name).dtypes


def test_warehouse_refund_rewrites_only_affected_date_and_range_partitions(
    spark, shop_of, target
):
    dates_by_id = {1: "2025-03-01", 3 * IDS_PER_RANGE_PARTITION: "2025-03-02"}
    store = Store(spark, target)
    old_return, new_return = (
        {"return_item_id": n, "return_id": n, "order_id": n, "order_item_id": n}
        for n in dates_by_id
    )
    shop = shop_of(
        shop_orders=[
            {"order_id": n, "status": "delivered", "order_date": at(day)}
            for n, day in dates_by_id.items()
        ],
        order_items=[{"order_item_id": n, "order_id": n} for n in dates_by_id],
        payment_transactions=[
            {"payment_txn_id": n, "order_id": n, "status": "captured"}
            for n in dates_by_id
        ],
        return_items=[old_return | {"status": "received"}],
    )
    refund_posting_run(spark, shop, target)
    with store.commit() as commit:
        batch_path = shop_of(return_items=[new_return | {"status": "received"}])
        commit.append("return_items", open_shop(spark, batch_path).return_items)

    partitions_before = {
        name: store.partitions(name)
        for name in ("shop_orders", "payment_transactions", "return_items")
    }
    assert collect_rows(
        refund_posting_run(spark, target, target), "order_id", "n_payments"
    ) == [(new_return["order_id"], 1)]
    for name, (unaffected_path, rewritten_path) in partitions_before.items():
        assert unaffected_path in store.partitions(
            name
        ) and rewritten_path not in store.partitions(name)
        assert collect_rows(store.read(name), "status") == [("refunded",)] * 2
