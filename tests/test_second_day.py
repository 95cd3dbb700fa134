"""Tests for incremental runs and reruns against a populated target after new input arrives."""

import json
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from tests.support import (
    add_export_file,
    assert_results_equal,
    at,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    collect_sorted_rows,
    unreadable,
)
from tillhouse import Store, open_shop
from tillhouse.plans.back_office.increments import book_closed_sessions
from tillhouse.plans.back_office.jobs import returns_settlement, shop_full_run
from tillhouse.plans.back_office.posting import shop_posting_run
from tillhouse.plans.catalog.products import sku_catalog
from tillhouse.plans.customers.activity import last_viewed
from tillhouse.plans.customers.purchases import order_history, returned_items
from tillhouse.plans.loading.history import consistent_snapshot_run, daily_history_load
from tillhouse.plans.loading.jobs import shop_initial_load
from tillhouse.sources.keyed import IDS_PER_RANGE_PARTITION
from tillhouse.sources.schema import ADDRESS_FIELDS, RELATIONAL_TABLES
from tillhouse.statements import load_statement

CAPTURED_PAYMENT = {"payment_type": "credit_card", "payment_status": "captured"}


def make_purchase_events(session_id, day, qty, checkout_metadata=CAPTURED_PAYMENT):
    """Return a cart_add event for SKU A followed by a checkout event."""
    steps = enumerate(
        [("cart_add", {"qty": qty}), ("checkout", checkout_metadata)], 10 * session_id
    )
    common_fields = {"session_id": session_id, "sku": "A", "created_at": at(day)}
    return [
        common_fields
        | {
            "event_id": event_id,
            "event_type": event_type,
            "metadata_json": json.dumps(metadata),
        }
        for event_id, (event_type, metadata) in steps
    ]


def assert_declared_types(store):
    for table in RELATIONAL_TABLES:
        if not store.read(table.name, table.ddl).isEmpty():
            assert store.read(table.name).dtypes == make_df([], table.ddl).dtypes


def read_with_duckdb(target, table):
    """Read a table as an external tool would, using the manifest named after the latest commit marker."""
    latest_commit = max(path.name for path in Path(target, "_commits").glob("[0-9]*"))
    parts = json.loads(Path(target, "_contents", f"{latest_commit}.json").read_text())[
        table
    ]
    files = [
        str(file)
        for part in parts
        for file in Path(target, part).rglob("part-*.parquet")
    ]
    return duckdb.read_parquet(files).to_arrow_table()


def test_incremental_runs_book_each_session_once_with_prices_and_stock_as_of_run(
    spark, shop_of, target
):
    shop = shop_of(
        shop_sessions=[{"expires_at": at("2025-03-02")}] * 4,
        product_variants=[{"sku": "A", "price": Decimal("10"), "qty_available": 5}],
        event_log=[
            *(
                make_purchase_events(1, "2025-03-01", 2)
                + make_purchase_events(2, "2025-03-01", 9)
                + make_purchase_events(3, "2025-04-01", 2)
            ),
            *(
                make_purchase_events(4, "2025-03-01", 1)[:1]
                + make_purchase_events(5, "2025-03-01", 1)
            ),
        ],
    )
    store = Store(spark, target)

    def run_increment(source, cutoff=None):
        orders_df = book_closed_sessions(spark, source, target, cutoff)
        return collect_sorted_rows(orders_df, "order_id", "run_number", "total_amount")

    assert run_increment(shop, at("2025-04-01")) == [(1, 1, 20)]
    assert collect_rows(store.read("ended_cart"), "cart_id", "status") == [
        (4, "abandoned")
    ]

    add_export_file(Path(shop), "event_log", make_purchase_events(4, "2025-03-01", 1))
    add_export_file(Path(shop), "shop_sessions", [{"session_id": 5}])
    new_catalog = open_shop(
        spark,
        shop_of(
            product_variants=[{"sku": "A", "price": Decimal("7"), "qty_available": 99}]
        ),
    )
    updated_shop = open_shop(spark, shop).with_tables(
        product_variants=new_catalog.variants
    )
    assert (
        run_increment(updated_shop)
        == run_increment(updated_shop)
        == [(1, 1, 20), (4, 2, 7), (5, 2, 7)]
    )
    assert collect_rows(store.read("stock")) == [("A", 1)]
    assert collect_sorted_rows(store.read("cart"), "cart_id", "run_number") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
    ]
    assert (
        store.read("ended_cart").isEmpty()
        and store.read("payment_transactions").count() == 3
    )


def test_incremental_run_skips_processed_event_files_and_unchanged_carts(
    spark, shop_of, target
):
    old_id, new_id = 1, 3 * IDS_PER_RANGE_PARTITION
    shop = shop_of(
        shop_sessions=[
            {"session_id": session_id, "expires_at": at("2025-03-02")}
            for session_id in (old_id, new_id)
        ],
        product_variants=[{"sku": "A", "qty_available": 5}],
        event_log=make_purchase_events(old_id, "2025-03-01", 1)[:1]
        + make_purchase_events(new_id, "2025-03-01", 2)[:1],
    )
    assert book_closed_sessions(spark, shop, target).isEmpty()
    with unreadable(
        Path(shop, "event_log.parquet"), *Path(target).glob("*/*/key_part=0of*")
    ):
        add_export_file(
            Path(shop), "event_log", make_purchase_events(new_id, "2025-03-01", 2)[1:]
        )
        assert collect_rows(
            book_closed_sessions(spark, shop, target), "order_id", "units"
        ) == [(new_id, 2)]
    assert collect_rows(Store(spark, target).read("ended_cart"), "cart_id") == [
        (old_id,)
    ]


def test_posting_is_idempotent_and_visible_in_reports(spark, shop_of, target):
    # Dummy credentials for this test.
    signup = json.dumps(
        {
            "email": "new@example.test",
            "password_hash": "made-up",
            "address": {"zip": "007"},
        }
    )
    shop = shop_of(
        shop_users=[{"address": dict.fromkeys(ADDRESS_FIELDS, "x")}],
        shop_sessions=[{}, {"user_id": 2}, {}],
        products=[{}],
        product_variants=[{"sku": "A", "qty_available": 9}],
        return_items=[{"order_id": 70, "order_item_id": 80}],
        event_log=make_purchase_events(1, "2025-03-01", 1, {})
        + make_purchase_events(2, "2025-03-01", 1)
        + make_purchase_events(3, "2025-03-01", 2),
        incoming_rows=[{"target_table": "shop_users", "row_json": signup}],
    )
    store = Store(spark, target)
    assert collect_rows(shop_posting_run(spark, shop, target)) == [
        (81, "A", 2, 71, 1, 1, 2, 3, 1, 7)
    ]
    rejected_rows = collect_sorted_rows(
        store.read("quarantine/shop_orders"), "session_id", "refusal"
    )
    assert rejected_rows == [(1, "incomplete_payment"), (2, "incomplete_address")]

    posted_tables = {
        name: store.read(name).toArrow()
        for name in ("carts", "shop_orders", "product_variants")
    }
    assert collect_rows(shop_posting_run(spark, target, target)) == []
    assert collect_rows(shop_posting_run(spark, open_shop(spark, target), target)) == []
    for name, expected in posted_tables.items():
        assert_results_equal(store.read(name), expected)
    assert collect_rows(
        order_history(spark, target), "order_id", "payment_status", "quantity"
    ) == [(71, "captured", 2)]
    assert collect_sorted_rows(
        open_shop(spark, target).users.select("user_id", "address.zip")
    ) == [(1, "x"), (2, "007")]
    assert_declared_types(store)


def test_completed_full_run_processes_new_input_on_rerun(spark, shop_of, target):
    variants = [{"sku": "A", "qty_available": 9}]
    shop = shop_of(
        shop_sessions=[{}, {}],
        product_variants=variants,
        event_log=make_purchase_events(1, "2025-03-01", 1),
    )
    shop_full_run(spark, shop, target)
    add_export_file(Path(shop), "event_log", make_purchase_events(2, "2025-03-02", 1))
    assert ("orders", 2, 2) in collect_rows(shop_full_run(spark, shop, target))


def test_returns_settlement_updates_in_place_and_preserves_schema(
    spark, shop_of, target
):
    pending_return = {"fee_rate": Decimal("0.05"), "restocked": True}
    shop = shop_of(
        **dict.fromkeys(["shop_users", "products", "shop_orders"], [{}]),
        product_variants=[{"sku": "A", "price": Decimal("22.50")}],
        order_items=[{"sku": "A"}],
        return_items=[pending_return, pending_return | {"quantity": 2**31 - 1}],
    )
    shop_initial_load(spark, shop, target)
    assert returns_settlement(spark, target, target).count() == 2
    assert returns_settlement(spark, target, target).count() == 1

    store = Store(spark, target)
    assert collect_sorted_rows(returned_items(spark, target), "refund_amount") == [
        (1,),
        (Decimal("21.37"),),
    ]
    assert collect_rows(
        store.read("quarantine/settlements"), "return_item_id", "refusal"
    ) == [(2, "amount_too_large")]
    assert collect_rows(store.read("units_restocked")) == [("A", 1)]
    assert_declared_types(store)


def test_history_load_supports_out_of_order_data_and_reads_by_day(
    spark, messy_shop, shop_of, target
):
    store, event_log = Store(spark, target), run_sql(messy_shop, "FROM event_log")
    daily_history_load(
        spark, shop_of(event_log=event_log.slice(len(event_log) // 2)), target
    )
    (first_load_path,) = store.paths("event_log")
    daily_history_load(spark, messy_shop, target)
    assert_results_equal(
        daily_history_load(spark, messy_shop, target),
        run_sql(messy_shop, load_statement("daily_history_load")),
    )
    assert store.paths("event_log")[0] == first_load_path
    assert len(read_with_duckdb(target, "event_log")) == len(
        event_log["event_id"].unique()
    )

    single_day_df = open_shop(spark, target).on_days(
        "event_log", "DATE '2025-03-09'", "DATE '2025-03-09'"
    )
    assert_results_equal(
        single_day_df,
        run_sql(
            messy_shop,
            "SELECT DISTINCT * FROM event_log WHERE created_at::DATE = '2025-03-09'",
        ),
    )


def test_last_viewed_lookback_prunes_older_partitions(spark, shop_of, target):
    views = [
        {"user_id": 1, "sku": "A", "created_at": day and at(day)}
        for day in ("2025-03-29", "2025-03-30", None)
    ]
    shop = shop_of(
        shop_users=[{}], products=[{}], product_variants=[{"sku": "A"}], event_log=views
    )
    shop_initial_load(spark, shop, target)
    for file in Path(target).glob("event_log/*/stored_day=2025-03-29/part-*"):
        file.write_text("damage made up for the test")
    recent_df = last_viewed(spark, target, months=6)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "PartitionFilters: [isnotnull(stored_day" in get_physical_plan(recent_df)
    assert recent_df.count() == 1
    with pytest.raises(Exception, match="2025-03-29"):
        last_viewed(spark, target).count()


def test_external_readers_see_current_snapshot_after_rerun(spark, messy_shop, target):
    store = Store(spark, target)
    sku_catalog(spark, messy_shop, target)
    old_paths = store.paths("sku_catalog")
    assert_results_equal(
        sku_catalog(spark, messy_shop, target), read_with_duckdb(target, "sku_catalog")
    )
    assert store.superseded("sku_catalog") == old_paths


def test_missing_product_cascades_quarantine_to_dependent_rows(spark, shop_of, target):
    shop = shop_of(
        shop_users=[{}],
        product_variants=[{"sku": "A"}],
        carts=[{"cart_items": [{"sku": None}, {"sku": "A"}]}, {}],
        shop_orders=[{"cart_id": 1}, {"cart_id": 2}],
        order_items=[{"sku": "A"}],
        payment_transactions=[{}],
        event_log=[{"event_id": 1}, {"event_id": 1}],
    )
    assert collect_sorted_rows(
        consistent_snapshot_run(spark, shop, target), "depth", "check_name"
    ) == [
        (1, "product_variants.product_id"),
        (2, "carts.cart_items.sku"),
        (2, "order_items.sku"),
        (3, "shop_orders.cart_id"),
        (4, "payment_transactions.order_id"),
    ]
    store = Store(spark, target)
    snapshot = open_shop(spark, target)
    assert (
        collect_rows(snapshot.orders, "order_id") == [(2,)]
        and snapshot.events.count() == 1
    )
    assert collect_rows(
        store.read("quarantine/shop_orders"), "order_id", "ship_zip", "depth"
    ) == [(1, "x", 3)]
    assert_declared_types(store)
