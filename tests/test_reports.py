"""Tests for reports, graph builds and data quality checks: results, options, sort order and persisted output."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_results_equal,
    at,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    collect_sorted_rows,
)
from tillhouse import Store, open_shop
from tillhouse.cli import find_jobs
from tillhouse.operators import events
from tillhouse.operators.rules import CheckFailed
from tillhouse.plans.affinity.baskets import bought_together
from tillhouse.plans.browsing.log import first_events
from tillhouse.plans.catalog.products import product_views
from tillhouse.plans.customers.activity import last_viewed, recent_views
from tillhouse.plans.customers.purchases import avg_days_between_orders
from tillhouse.plans.graph.projection import (
    graph_build,
    graph_searched_edges,
    graph_viewed_edges,
)
from tillhouse.plans.quality.validation import validate_load
from tillhouse.plans.reporting.daily import business_report_run
from tillhouse.plans.sales.carts import cart_abandonment
from tillhouse.plans.sales.orders import sample_order_lines
from tillhouse.statements import load_statement

JOBS = find_jobs()
SINGLE_PRODUCT_TABLES = {
    "shop_users": [{}],
    "products": [{"status": "active"}],
    "product_variants": [{"sku": "A", "status": "active"}],
}


def view(day, sku="A"):
    return {"user_id": 1, "sku": sku, "created_at": day and at(day)}


def descending_time_key(ts):
    return -ts.timestamp() if ts else float("inf")


SORT_KEYS = {
    "low_stock": lambda row: -row["qty_available"],
    "product_views": lambda row: -row["n_views"],
    "cart_summary": lambda row: -row["total_price"],
    "search_terms_by_daypart": lambda row: (
        row["user_id"],
        -row["search_count"],
        row["search_term"] or "",
    ),
    "order_history": lambda row: (
        row["user_id"],
        descending_time_key(row["order_date"]),
        -row["order_id"],
        row["order_item_id"],
    ),
    "returned_items": lambda row: (
        row["user_id"],
        descending_time_key(row["return_created_at"]),
    ),
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_row_order(spark, messy_shop, name):
    keys = [
        SORT_KEYS[name](row)
        for row in JOBS[name](spark, messy_shop).toArrow().to_pylist()
    ]
    assert len(set(keys)) > 1
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "name",
    [
        "last_viewed",
        "search_terms_by_daypart",
        "order_history",
        "returned_items",
        "avg_days_between_orders",
        "customer_recency",
    ],
)
def test_user_filter_is_pushed_down(spark, messy_shop, name):
    result_df = JOBS[name](spark, messy_shop, user_id=1)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(user_id,1)" in get_physical_plan(result_df)
    assert_results_equal(
        result_df,
        run_sql(messy_shop, f"FROM ({load_statement(name)}) WHERE user_id = 1"),
    )


def test_product_views_pushes_down_filter_and_prunes_columns(spark, messy_shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(product_views(spark, messy_shop))
    assert "EqualTo(event_type,view)" in plan
    assert not any(
        unwanted in plan for unwanted in ("metadata_json", "description", "Expand")
    )


def test_last_viewed_skips_unknown_skus_and_supports_lookback_window(spark, shop_of):
    days = [
        "2025-01-01",
        "2025-01-02",
        "2025-03-29T23:59",
        "2025-03-30",
        "2025-09-30T23:59",
        None,
    ]
    shop = shop_of(
        **SINGLE_PRODUCT_TABLES,
        event_log=[*map(view, days), view("2025-09-30", "unknown")],
    )
    assert collect_sorted_rows(last_viewed(spark, shop), "position", "sku") == [
        (position, "A") for position in range(1, 6)
    ]
    assert last_viewed(spark, shop, months=6).count() == 2


def test_recent_views_stores_pages_and_returns_full_list(spark, shop_of, target):
    skus = [f"S{i}" for i in range(2 * events.VIEWS_PER_PAGE + 1)]
    shop = shop_of(
        event_log=[view("2025-03-01", sku) for sku in skus] + [view(None, "undated")]
    )
    assert collect_rows(recent_views(spark, shop, target)) == [
        (1, "user:1:recent_views", [*skus[::-1], "undated"])
    ]
    pages_df = (
        Store(spark, target).read("recent_views").selectExpr("page", "size(skus)")
    )
    assert collect_sorted_rows(pages_df) == [
        (0, events.VIEWS_PER_PAGE),
        (1, events.VIEWS_PER_PAGE),
        (2, 2),
    ]


def test_avg_days_between_orders_uses_calendar_days(spark, shop_of):
    timestamps = [
        "2025-01-01T23:59",
        "2025-01-02T00:01",
        "2025-01-02T09:00",
        "2025-01-11",
    ]
    shop = shop_of(
        shop_orders=[*({"order_date": at(ts)} for ts in timestamps), {}, {"user_id": 2}]
    )
    assert collect_sorted_rows(avg_days_between_orders(spark, shop)) == [
        (1, Decimal("3.3333")),
        (2, None),
    ]


def test_cart_abandonment_cutoff_is_start_of_report_date(spark, shop_of):
    carts = {
        "2025-01-01": "converted",
        "2025-01-15": "active",
        "2025-01-31": "abandoned",
        "2025-01-31T09:00": "converted",
    }
    shop = shop_of(
        carts=[{"created_at": at(ts), "status": status} for ts, status in carts.items()]
    )
    assert collect_rows(cart_abandonment(spark, shop, date(2025, 1, 31))) == [
        (3, 2, Decimal("66.67"))
    ]


def test_bought_together_counts_orders_per_product_name(spark, shop_of):
    names = ["Headphones", "Earbuds", "Dress", "Dress", "Vase"]
    shop = shop_of(
        shop_users=[{}],
        shop_orders=[{}] * 3,
        products=[{"name": name, "status": "active"} for name in names],
        product_variants=[
            {"sku": str(id_), "product_id": id_, "status": "active"}
            for id_ in range(1, 6)
        ],
        order_items=[
            {"order_id": id_, "sku": sku}
            for id_, skus in enumerate(["123", "245", "5"], 1)
            for sku in skus
        ],
    )
    assert collect_rows(bought_together(spark, shop)) == [
        ("Dress", 2, 1),
        ("Vase", 1, 2),
    ]
    assert collect_rows(bought_together(spark, shop, ["VASE"], k=1)) == [
        ("Dress", 1, 1)
    ]


def test_sample_has_exact_size_and_varies_by_seed(spark, shop_of):
    shop = shop_of(
        shop_orders=[{}] * 100,
        order_items=[{"order_id": order_id} for order_id in range(1, 101)],
    )
    samples = [
        collect_sorted_rows(sample_order_lines(spark, shop, rate=0.29, seed=seed))
        for seed in (1, 2)
    ]
    assert [len(sample) for sample in samples] == [29, 29]
    assert samples[0] != samples[1]


@pytest.mark.parametrize(("limit", "kept"), [(2, 2), (9, 3), (0, 3), (None, 3)])
def test_first_events_limit(spark, shop_of, limit, kept):
    shop = shop_of(event_log=[{"event_id": id_} for id_ in (2**62, *[-5] * 6, 7)])
    expected = [(-5, 1), (7, 2), (2**62, 3)][:kept]
    assert (
        collect_sorted_rows(first_events(spark, shop, limit), "event_id", "position")
        == expected
    )


def test_viewed_edges_use_arrival_order_not_event_time(spark, shop_of):
    shop = shop_of(
        **SINGLE_PRODUCT_TABLES, event_log=[view("2025-01-05"), view("2025-01-03")]
    )
    assert collect_rows(graph_viewed_edges(spark, shop)) == [
        (1, 1, "2025-01-05T00:00:00", "2025-01-03T00:00:00")
    ]


def test_searched_edges_writes_search_term_vertices(spark, messy_shop, target):
    graph_searched_edges(spark, messy_shop, target)
    assert_results_equal(
        Store(spark, target).read("SearchTerm"),
        run_sql(messy_shop, load_statement("graph_search_term_vertices")),
    )


def test_graph_build_overwrites_atomically_and_only_if_valid(spark, shop_of, target):
    tables = SINGLE_PRODUCT_TABLES | {
        "product_specs": [{"sku": "A", "attributes_json": '{"color":"Red"}'}],
        "event_log": [view(None) | {"event_type": "cart_add"}] * 3,
    }
    store = Store(spark, target)

    def read_graph_summary():
        return (
            collect_rows(store.read("Variant"), "color"),
            store.read("ADDED_TO_CART").count(),
        )

    graph_build(spark, shop_of(**tables), target)
    assert read_graph_summary() == ([("Red",)], 3)
    graph_build(spark, shop_of(**tables), target, enrich=False, event_limit=2)
    assert read_graph_summary() == ([(None,)], 2)
    with pytest.raises(CheckFailed, match="Customer"):
        graph_build(spark, shop_of(shop_users=[{"user_id": 1}] * 2), target)
    assert read_graph_summary() == ([(None,)], 2)


def test_report_run_overwrites_only_its_report_date(spark, shop_of, target):
    orders = [
        {"user_id": user_id, "order_date": at("2025-01-01")} for user_id in (1, 2)
    ]
    shop = shop_of(shop_users=[{}, {}], shop_orders=orders)
    store = Store(spark, target)
    business_report_run(spark, shop, target, date(2025, 1, 10))
    business_report_run(spark, shop, target, date(2025, 1, 11))
    business_report_run(spark, shop, target, date(2025, 1, 11), user_id=2)
    assert collect_sorted_rows(store.read("customer_recency/2025-01-10")) == [
        (1, 9, 1),
        (2, 9, 1),
    ]
    assert collect_rows(store.read("customer_recency/2025-01-11")) == [(2, 10, 1)]


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if name.startswith("check_") and name != "check_volumes"],
)
def test_strict_checks_fail_on_violations_only(spark, messy_shop, shop_of, name):
    JOBS[name](spark, shop_of(**SINGLE_PRODUCT_TABLES), strict=True)
    with pytest.raises(CheckFailed):
        JOBS[name](spark, messy_shop, strict=True)


def test_check_domains_counts_rows_missing_required_values(spark, shop_of):
    report_df = JOBS["check_domains"](
        spark, shop_of(order_items=[{"sku": None, "quantity": None}, {}])
    )
    assert collect_rows(report_df.where("violations > 0")) == [
        ("order_items", "required", 1)
    ]


def test_check_unique_counts_duplicate_keys_when_enabled(spark, shop_of):
    report_df = JOBS["check_unique"](
        spark, shop_of(products=[{"product_id": 4}] * 3), keys=True
    )
    assert collect_rows(report_df.where("violations > 0")) == [
        ("products.product_id", 1, 2)
    ]


def test_validate_load_writes_report_before_raising(spark, shop_of, target):
    shop = open_shop(spark, shop_of(**SINGLE_PRODUCT_TABLES))
    min_counts = {"users": 1, "products": 1, "orders": 0, "events": 0}
    assert validate_load(spark, shop, target, min_counts).where("NOT ok").isEmpty()
    with pytest.raises(CheckFailed, match="products"):
        validate_load(spark, shop, target, min_counts | {"products": 2})
    assert collect_rows(
        Store(spark, target).read("validation_report").where("NOT ok")
    ) == [("products", 1, None, False)]
