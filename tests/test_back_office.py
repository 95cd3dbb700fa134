"""Tests for cart replay, stock allocation, pricing, returns and the full run."""

import json
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings, strategies

from tests.support import (
    assert_results_equal,
    at,
    make_df,
    collect_rows,
    collect_sorted_rows,
)
from tillhouse import Shop, Store, open_shop
from tillhouse.operators import carts, orders, stock
from tillhouse.operators.rules import CheckFailed
from tillhouse.plans.back_office import jobs
from tillhouse.sources.schema import EVENTS

NOON = at("2025-01-30T12:00")


def make_event(session_id, event_type, sku=None, **metadata):
    return {
        "session_id": session_id,
        "event_type": event_type,
        "sku": sku,
        "metadata_json": json.dumps(metadata),
        "created_at": NOON,
    }


@pytest.fixture
def shop(shop_of):
    checkout_metadata = {
        "tax_rate": 0.08,
        "shipping_option": "standard",
        "pay_delay_minutes": 5,
    }
    checkout_metadata |= {"handling_days": 2, "transit_days": 3}
    return shop_of(
        shop_users=[{"address": {"city": "Northam"}}],
        shop_sessions=[{"expires_at": at("2025-01-30T13:00")}] * 6,
        product_variants=[
            {"sku": "A", "price": Decimal("100.00"), "qty_available": 3},
            {"sku": "B", "price": Decimal("22.50"), "qty_available": 5},
            {"sku": "C", "qty_available": -7},
        ],
        event_log=[
            *(
                make_event(1, "cart_add", "A", qty=2),
                make_event(1, "cart_add", "B", qty=1),
                make_event(1, "checkout", **checkout_metadata),
            ),
            make_event(2, "cart_add", "A", qty=1),
            *(make_event(3, "cart_add", "A", qty=1), make_event(3, "cart_remove", "A")),
            *(
                make_event(4, "cart_add", "A", qty=1),
                make_event(4, "cart_remove", "A"),
                make_event(4, "checkout"),
            ),
            make_event(5, "checkout"),
            *(make_event(6, "cart_add", "A", qty=2), make_event(6, "checkout")),
        ],
        order_items=[{"sku": "B", "quantity": 8}],
        return_items=[
            {"order_item_id": 1, "fee_rate": Decimal("0.05"), "restocked": True},
            {"order_item_id": 99, "fee_rate": Decimal("0.10")},
            {"order_item_id": 1, "refund_amount": Decimal("7.00"), "restocked": True},
        ],
    )


ACTIONS = strategies.tuples(
    strategies.sampled_from(
        ["cart_add"] * 4 + ["cart_remove", "cart_remove", "checkout"]
    ),
    strategies.sampled_from(["A", "B", None]),
    strategies.integers(-2, 3),
    strategies.sampled_from([NOON, NOON, at("2025-01-30T11:00"), None]),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.lists(ACTIONS, max_size=10), min_size=25, max_size=25)
)
def test_replay_matches_sequential_event_processing(actions_by_session):
    events, expected = [], []
    for session_id, actions in enumerate(actions_by_session):
        for event_type, sku, qty, event_time in actions:
            events.append(
                (
                    len(events),
                    None,
                    session_id,
                    None,
                    event_type,
                    sku,
                    json.dumps({"qty": qty}),
                    event_time,
                )
            )
        cart = {}
        timestamped_actions = [action for action in actions if action[3]]
        for event_type, sku, qty, _ in sorted(
            timestamped_actions, key=lambda action: action[3]
        ):
            if event_type == "checkout":
                break
            cart[sku] = cart.get(sku, 0) + qty if event_type == "cart_add" else 0
        expected += [
            (session_id, sku, qty) for sku, qty in cart.items() if sku and qty > 0
        ]

    session_rows = [
        (session_id, 1, None) for session_id in range(len(actions_by_session))
    ]
    sessions_df = make_df(
        session_rows, "session_id bigint, user_id bigint, expires_at timestamp"
    )
    lines_df = carts.replay(
        carts.cart_activity(make_df(events[::-1] + events[::3], EVENTS.ddl)),
        sessions_df,
    ).lines
    assert collect_sorted_rows(
        carts.final_lines(lines_df), "cart_id", "sku", "quantity"
    ) == sorted(expected)


@pytest.mark.parametrize("small_stock", [0, 6, stock.SMALL_STOCK])
def test_allocation_matches_sequential_fifo_processing(small_stock):
    rng = Random(small_stock)
    sizes = [1, 1, 2, 3, 8, 30, 70]
    queues = {
        f"random{n}": (rng.randint(-1, 90), rng.choices(sizes, k=rng.randint(1, 30)))
        for n in range(80)
    }
    queues["skips a line"] = (3, [2, 2, 1])
    queues["no stock record"] = (None, [1])
    queues["always just too much"] = (
        300,
        [size for remaining in range(300, 0, -1) for size in (1, remaining)],
    )
    queues["huge"] = (2**31 - 1, [2**31, 5, 2**31 - 1, 2**30, 2**30, 1])

    expected = []
    for sku, (opening_stock, quantities) in queues.items():
        remaining = opening_stock or 0
        for position, quantity in enumerate(quantities):
            expected.append((sku, position, quantity, quantity <= remaining))
            remaining -= quantity if quantity <= remaining else 0
    expected.append(("unknown", 0, 1, False))

    lines_df = make_df(
        [row[:3] for row in rng.sample(expected, len(expected))],
        "sku string, arrival int, quantity bigint",
    )
    variants_df = make_df(
        [(sku, opening_stock) for sku, (opening_stock, _) in queues.items()],
        "sku string, qty_available int",
    )
    assert collect_sorted_rows(
        stock.allocate(lines_df, variants_df, ["arrival"], small_stock)
    ) == sorted(expected)


def test_checkout_writes_order_and_related_rows_idempotently(spark, shop, target):
    jobs.checkout_run(spark, shop, target)
    orders_df = jobs.checkout_run(spark, shop, target)
    amounts = tuple(map(Decimal, ("222.50", "17.80", "5.99", "246.29")))
    assert collect_rows(orders_df) == [
        (
            1,
            1,
            "paid",
            NOON,
            at("2025-01-30T12:05"),
            "standard",
            *amounts,
            None,
            "Northam",
            None,
            None,
            None,
        )
    ]

    store = Store(spark, target)
    assert_results_equal(store.read("orders"), orders_df)
    statuses = [
        (1, "converted"),
        (2, "abandoned"),
        (3, "active"),
        (4, "abandoned"),
        (6, "abandoned"),
    ]
    assert collect_sorted_rows(store.read("cart"), "cart_id", "status") == statuses
    assert collect_sorted_rows(store.read("cart_items"), "cart_id", "sku") == [
        (1, "A"),
        (1, "B"),
        (2, "A"),
        (6, "A"),
    ]
    assert collect_sorted_rows(store.read("order_items")) == [
        (1, 1, "A", 2, Decimal("100")),
        (2, 1, "B", 1, Decimal("22.5")),
    ]
    assert collect_rows(store.read("payment_transactions"), "order_id", "amount") == [
        (1, amounts[-1])
    ]
    assert collect_rows(store.read("shipments")) == [
        (
            1,
            None,
            None,
            at("2025-02-01T12:00"),
            at("2025-02-04T12:00"),
            date(2025, 2, 2),
            date(2025, 2, 5),
        )
    ]
    assert collect_sorted_rows(store.read("units_sold")) == [("A", 2), ("B", 1)]


def test_returns_settlement_is_idempotent(spark, shop, target):
    jobs.returns_settlement(spark, shop, target)
    jobs.returns_settlement(spark, shop, target)
    store = Store(spark, target)
    assert collect_sorted_rows(
        store.read("return_items"), "return_item_id", "restocking_fee", "refund_amount"
    ) == [
        (1, Decimal("1.13"), Decimal("21.37")),
        (2, Decimal("2.00"), Decimal("18.00")),
        (3, Decimal("1.00"), Decimal("7.00")),
    ]
    assert collect_rows(store.read("units_restocked")) == [("B", 1)]
    assert jobs.returns_settlement(
        spark, Shop.of(spark, return_items=store.read("return_items"))
    ).isEmpty()


def test_stock_is_netted_before_clamping_to_zero(spark, shop, target):
    jobs.inventory_update(spark, shop, target)
    jobs.inventory_update(spark, shop, target)
    store = Store(spark, target)
    assert collect_sorted_rows(store.read("inventory"), "sku", "qty_available") == [
        ("A", 3),
        ("B", 0),
        ("C", -7),
    ]
    assert collect_rows(store.read("inventory_summary"), "n_skus_moved") == [(1,)]


def test_interrupted_full_run_resumes_without_rewriting_orders(
    spark, shop, target, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    store = Store(spark, target)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(orders, "settle_returns", raise_interrupt)
        jobs.shop_full_run(spark, shop, target)
    order_paths_before = store.paths("orders")
    assert order_paths_before and not store.has("inventory")

    report = {
        name: metrics
        for name, *metrics in collect_rows(jobs.shop_full_run(spark, shop, target))
    }
    assert store.paths("orders") == order_paths_before
    assert report["orders"] == report["payment_transactions"] == [1, Decimal("246.29")]
    assert report["inventory"] == [3, 1 + 5 - 7]


@pytest.mark.parametrize(
    ("table", "damage", "problem"),
    [
        ("orders", lambda df: df.limit(0), "shipments without orders"),
        ("cart", lambda df: df.where("cart_id != 2"), "cart_items without cart"),
        ("order_items", lambda df: df.where("sku = 'A'"), "do not add up"),
        (
            "orders",
            lambda df: df.withColumn("tax_amount", df.shipping_fee),
            "do not add up",
        ),
    ],
)
def test_verification_detects_orphaned_rows_and_mismatched_totals(
    spark, shop, table, damage, problem
):
    tables = jobs.BookingPipeline(open_shop(spark, shop)).tables()
    with pytest.raises(CheckFailed, match=problem):
        jobs.verify_booking(tables | {table: damage(tables[table])})
