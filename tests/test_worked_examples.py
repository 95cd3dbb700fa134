"""Edge-case tests for each job, using small datasets with hand-calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import at, write_shop_exports, collect_sorted_rows
from tillhouse.cli import find_jobs

JOBS = find_jobs()
MARCH = date(2025, 3, 1)


def hour(hours: float, seconds: int = 0):
    return at("2025-03-01") + timedelta(hours=hours, seconds=seconds)


def rows(columns: str, *values) -> list[dict]:
    return [
        dict(
            zip(columns.split(), row if isinstance(row, tuple) else (row,), strict=True)
        )
        for row in values
    ]


def make_product_spec(sku, category, **attributes) -> dict:
    return {"sku": sku, "category": category, "attributes_json": json.dumps(attributes)}


def make_price_change(price, sent_at) -> dict:
    row_json = json.dumps({"sku": "A", "product_id": 1, "price": price})
    return {
        "target_table": "product_variants",
        "row_json": row_json,
        "sent_at": sent_at,
    }


def make_delivery(transit_hours, courier=None) -> dict:
    delivery_window = {
        "estimated_delivery_start": date(2025, 3, 2),
        "estimated_delivery_end": date(2025, 3, 2),
    }
    return {
        "courier": courier,
        "shipped_at": hour(0),
        "delivered_at": hour(transit_hours),
        **delivery_window,
    }


VARIANTS = rows(
    "sku product_id status",
    ("A", 1, "active"),
    ("A2", 1, "active"),
    ("B", 2, "discontinued"),
)
SPECS = [
    make_product_spec("A", "Fashion", color="Blue", size="L"),
    make_product_spec("A", "Fashion", color="blue", size=40),
    make_product_spec("B", "Fashion", color="Red", material=None),
    make_product_spec("C", "Fashion"),
    make_product_spec("D", None, size="L"),
]
# Synthetic malformed payloads.
ARRAY_INJECTION_JSON = '{"a":1},{}] junk', '{"a":1},null]'
PURCHASES = {
    "shop_users": [{}],
    "product_variants": VARIANTS,
    "shop_orders": rows(
        "user_id order_date", (1, at("2025-03-01T08:05:09.9")), (9, None)
    ),
    "order_items": rows(
        "order_id sku quantity", (1, "A", 2), (1, "A", -1), (1, "B", 1), (2, "A2", 1)
    ),
    "return_items": rows("order_id order_item_id", (1, 4), (2, 1), (1, 3), (1, 99)),
}

# Job name -> (input tables, columns to compare or "" for all, expected rows in sorted order).
EXAMPLES = {
    "encode_events": (
        {
            "shop_sessions": [{"device_id": 7}],
            "carts": rows(
                "session_id status cart_items",
                (1, "converted", None),
                (2, "Converted", rows("quantity", 2, 2, None)),
            ),
        },
        "device_id event_type metadata_json",
        [
            *[(None, "cart_add", '{"qty":2}')] * 2,
            (None, "cart_add", "{}"),
            (7, "checkout", '{"channel":"web"}'),
        ],
    ),
    "category_specs": (
        {"product_specs": SPECS[1:]},
        "doc_id attribute value",
        [
            (1, "color", "blue"),
            (1, "size", "40"),
            (2, "color", "Red"),
            (2, "material", None),
            (3, None, None),
        ],
    ),
    "specs_matching_any": (
        {"product_specs": SPECS},
        "",
        [(1, "A", "Fashion", "Blue", "L", None)],
    ),
    "spec_attribute_profile": (
        {"product_specs": SPECS},
        "",
        [
            (None, "size", 1, 1.0, 1, "L", 1),
            ("Fashion", "color", 2, 2 / 3, 2, "Red", 1),
            ("Fashion", "size", 1, 1 / 3, 1, "40", 1),
        ],
    ),
    "return_rates_by_attribute": (
        {
            "product_specs": SPECS,
            "order_items": rows("sku", "A", "A", "D"),
            "return_items": [{}, {}],
        },
        "",
        [
            (None, "size", "L", 1, 0, 0.0),
            ("Fashion", "color", "blue", 2, 1, 0.5),
            ("Fashion", "size", "40", 2, 1, 0.5),
        ],
    ),
    "sku_catalog": (
        {
            "products": rows("product_id category", (2, "Home"), (3, "Outdoor")),
            "product_variants": VARIANTS,
        },
        "",
        [("B", 2, "Home", 1, None)],
    ),
    "user_profiles": (
        {
            "shop_users": [{"address": {"zip": "007"}}, {}],
            "shop_sessions": rows("device_id", 5, None, 3, 5),
            "event_log": rows(
                "user_id device_id created_at",
                (1, 9, hour(1)),
                (1, 8, hour(1)),
                (1, None, hour(2)),
                (1, 7, None),
            ),
        },
        "user_id zip device_ids last_device_id last_active_at",
        [(1, "007", [3, 5], 8, hour(2)), (2, None, [], None, None)],
    ),
    "customer_summary": (
        {
            "shop_users": [{}, {}],
            "shop_sessions": [{}] * 3,
            "event_log": rows(
                "event_id user_id event_type",
                (1, 1, "view"),
                (1, 1, "view"),
                (2, 1, "search"),
            ),
            "carts": rows("status", "abandoned", None),
            "shop_orders": rows(
                "order_date total_amount", (hour(5), 10), (None, 20), (hour(1), 30)
            ),
            "return_items": rows("return_id order_id", (4, 1), (4, 2), (5, 99)),
        },
        "",
        [
            (1, 3, 1, 1, 1, 3, 60, hour(1), hour(5), 1, 2, 58),
            (2, 0, 0, 0, 0, 0, 0, None, None, 0, 0, 0),
        ],
    ),
    "cohort_retention": (
        {
            "shop_orders": rows(
                "user_id status order_date",
                *(
                    (1, "cancelled", hour(0, -1)),
                    (1, None, hour(0)),
                    (2, "paid", at("2025-03-31T23:59:59")),
                ),
                *(
                    (2, "paid", at("2026-01-01")),
                    (2, "paid", at("2026-01-31")),
                    (3, "paid", None),
                ),
            )
        },
        "",
        [(MARCH, 0, 2, 2, 2, 1.0), (MARCH, 10, 2, 1, 2, 0.5)],
    ),
    "normalize_events": (
        # The malformed payloads are synthetic.
        {
            "event_log": rows(
                "metadata_json",
                None,
                "null",
                '{"a":1},{}] junk',
                '{"a": [19.90, {"b": 1e2}], "c": null}',
            )
        },
        "event_id member value",
        [
            *[(1, None, None), (2, "raw", "null"), (3, "raw", '{"a":1},{}] junk')],
            *[(4, "a", '[19.90,{"b":1e2}]'), (4, "c", None)],
        ],
    ),
    "event_log_stream_ingest": (
        {"event_log": rows("metadata_json", *ARRAY_INJECTION_JSON, "{}")},
        "event_id",
        [(3,)],
    ),
    "variant_rows_conform": (
        {
            "incoming_rows": [
                {"target_table": "product_variants", "row_json": text}
                for text in ARRAY_INJECTION_JSON
            ]
        },
        "error",
        [("bad_json",)] * 2,
    ),
    "graph_purchased_edges": (
        PURCHASES,
        "",
        [
            (1, 1, "A", "2025-03-01T08:05:09", 2, 1),
            (2, 1, "A", "2025-03-01T08:05:09", -1, 1),
        ],
    ),
    "graph_returned_edges": (PURCHASES, "", [(1, 1, "A2", None, 1, 1)]),
    "graph_edge_list": (
        PURCHASES,
        "",
        [
            ("Customer:1", "Variant:A", "PURCHASED", 2),
            ("Customer:1", "Variant:A2", "RETURNED", 1),
        ],
    ),
    "order_line_price_snapshot": (
        {
            "product_variants": VARIANTS,
            "incoming_rows": [
                *(make_price_change(price, hour(1)) for price in (5, 6, -7)),
                make_price_change(8, None),
            ],
            "shop_orders": rows("order_date", hour(1, -1), hour(1), None),
            "order_items": rows(
                "order_id sku quantity",
                (1, "A", 2),
                (2, "A", 2),
                (3, "A", 2),
                (2, "a", 2),
            ),
        },
        "order_item_id price_row_id line_amount",
        [(1, None, 2), (2, 2, 12), (3, None, 2), (4, None, None)],
    ),
    "sales_ledger_build": (
        {
            "product_variants": VARIANTS,
            "shop_orders": rows(
                "subtotal_amount tax_amount shipping_fee",
                *[(10, Decimal("-0.01"), 0)] * 2,
            ),
            "order_items": rows(
                "order_id sku quantity",
                *[(1, "?", 1)] * 3,
                (2, "A", 1),
                (2, "A", -5),
                (2, "B", 1),
            ),
            "return_items": rows("order_item_id", 4, 4),
        },
        "order_item_id subtotal tax net",
        [
            (order_item_id, *map(Decimal, amounts.split()))
            for order_item_id, amounts in enumerate(
                [
                    "3.33 0 3.33",
                    "3.34 -0.01 3.33",
                    "3.33 0 3.33",
                    "5 -0.01 2.99",
                    "0 0 0",
                    "5 0 5",
                ],
                1,
            )
        ],
    ),
    "payment_reconciliation": (
        {
            "shop_orders": rows("total_amount", 2, 2, 0, 2),
            "payment_transactions": rows(
                "order_id status amount",
                *(
                    (1, "captured", 1),
                    (1, "refunded", 1),
                    (1, "declined", 2),
                    (2, "Declined", 3),
                ),
                *((3, "declined", 0), (4, "captured", 0), (5, "captured", 1)),
            ),
        },
        "order_id n_payments difference outcome",
        [
            *[(1, 3, 0, "matched"), (2, 1, 1, "overpaid"), (3, 1, 0, "unpaid")],
            *[(4, 1, -2, "underpaid"), (5, 1, None, "no_order")],
        ],
    ),
    "courier_performance": (
        {
            "shop_orders": [
                {
                    "shipments": [
                        make_delivery(0),
                        make_delivery(24),
                        make_delivery(47.5),
                        make_delivery(48.5),
                        make_delivery(-1, "Post"),
                    ]
                }
            ]
        },
        "",
        [(None, None, 4, 4, 1, 1, 30.0, 35.75), ("Post", None, 1, 0, 0, 0, None, None)],
    ),
    "revenue_rollup": (
        {
            "shop_orders": rows(
                "status order_date ship_state",
                *(
                    (None, hour(0), "N"),
                    ("paid", hour(1), "S"),
                    ("cancelled", hour(1), "S"),
                ),
            ),
            "return_items": rows("order_id", 1, 1, 3),
        },
        "level ship_state n_orders n_buyers net",
        [
            *[("country", None, 2, 1, 0), ("month", None, 2, 1, 0)],
            *[
                ("state", "N", 1, 1, -1),
                ("state", "S", 1, 1, 1),
                ("total", None, 2, 1, 0),
            ],
        ],
    ),
    "abandoned_cart_recovery": (
        {
            "carts": [
                {
                    "status": "abandoned",
                    "updated_at": hour(0),
                    "cart_items": rows("sku", *"AABCD", None),
                }
            ],
            "shop_orders": rows(
                "order_date", hour(0), hour(168), hour(168), hour(168, 1)
            ),
            "order_items": rows("order_id sku", *enumerate("ABCD", 1)),
        },
        "",
        [(1, 1, 4, 2, 2, hour(168))],
    ),
    "conversion_funnel": (
        {
            "shop_sessions": rows("created_at", *[hour(0)] * 5),
            "carts": rows("session_id", 5, 5),
            "event_log": [
                {
                    "session_id": session_id,
                    "event_type": event_type,
                    "created_at": hour(1),
                }
                for session_id, steps in enumerate(
                    [
                        "view cart_add checkout",
                        "view checkout cart_add",
                        "cart_add view",
                    ],
                    1,
                )
                for event_type in steps.split()
            ],
        },
        "",
        [(MARCH, None, 4, 3, 2, 1, 0.25)],
    ),
    "search_conversion": (
        {
            "event_log": [
                {
                    "session_id": 1,
                    "event_type": event_type,
                    "metadata_json": json.dumps(metadata),
                    "created_at": hour(1),
                }
                for event_type, metadata in [
                    *[("search", {"query": " Tent ", "term": "no"}), ("view", {})],
                    *[("search", {"q": "tent"}), ("search", {}), ("cart_add", {})],
                ]
            ]
        },
        "",
        [("tent", 2, 1, 1, 0, 0.0)],
    ),
    "view_to_purchase_attribution": (
        {
            "product_variants": VARIANTS,
            "event_log": rows(
                "user_id sku created_at",
                (1, "A", hour(0)),
                (1, "A2", hour(0)),
                (2, "A", hour(1)),
            ),
            "shop_orders": rows(
                "order_date", hour(0, -1), hour(0), hour(168), hour(168, 1)
            ),
            "order_items": rows("order_id sku", *enumerate("AAAA", 1)),
        },
        "order_item_id view_event_id",
        [(1, None), (2, 2), (3, 2), (4, None)],
    ),
    "product_scorecard": (
        {
            "products": [{}] * 3,
            "product_variants": VARIANTS,
            "event_log": rows(
                "event_id event_type sku",
                (1, "view", "A"),
                (1, "view", "A"),
                (2, "cart_add", "A2"),
            ),
            "order_items": rows("sku quantity", ("A", 3), ("A2", -1), ("B", 2)),
            "return_items": [{}],
        },
        "product_id n_views n_adds units_sold return_rate category_rank",
        [(1, 1, 1, 2, 0.5, 1), (2, 0, 0, 2, 0.0, 1), (3, 0, 0, 0, None, 3)],
    ),
    "popularity_concentration": (
        {
            "products": [{}] * 3,
            "product_variants": VARIANTS,
            "event_log": rows("sku", *"BBBA?"),
        },
        "",
        [(1, 1, 3, 0.75, 0.75), (4, 1, 1, 0.25, 1.0), (7, 1, 0, 0.0, 1.0)],
    ),
    "viewed_next": (
        {
            "product_variants": rows("sku product_id", *zip("ABCDE", range(1, 6))),
            "event_log": rows(
                "session_id created_at sku",
                *((1, hour(0), sku) for sku in "AAE?AEADACAB"),
            ),
        },
        "",
        [
            (1, 1, 5, 2, 0.4),
            (1, 2, 2, 1, 0.2),
            (1, 3, 3, 1, 0.2),
            (3, 1, 1, 1, 1),
            (4, 1, 1, 1, 1),
            (5, 1, 1, 2, 1),
        ],
    ),
    "reorder_suggestions": (
        {
            "products": [{"status": "active"}],
            "product_variants": rows(
                "sku status qty_available",
                ("A", "active", 10),
                ("A2", "discontinued", 10),
            ),
            "shop_orders": rows("order_date", at("2025-07-30"), at("2025-09-03")),
            "order_items": rows(
                "order_id sku quantity",
                (1, "A", 9),
                (1, "A", -3),
                (1, "A2", 9),
                (2, "A", 50),
            ),
            "return_items": rows(
                "restocked created_at",
                (True, at("2025-09-02")),
                (True, at("2025-09-03")),
            ),
        },
        "",
        [("A", 1, 5, 0.5, pytest.approx(7.2), 3)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future for each selected example. Small jobs spend most of their time waiting, so run them concurrently."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    shops = {
        name: write_shop_exports(tmp_path_factory.mktemp("shop"), **EXAMPLES[name][0])
        for name in names
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda job: JOBS[job](spark, shops[job]).toArrow(), name)
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    _, columns, expected = EXAMPLES[name]
    assert collect_sorted_rows(results[name].result(), *columns.split()) == expected
