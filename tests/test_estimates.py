"""Tests comparing sketch-based estimates against exact counts."""

from collections import defaultdict

import pytest

from tests.support import assert_results_equal, collect_rows, run_sql
from tillhouse import Shop, Store
from tillhouse.plans.browsing import estimates
from tillhouse.plans.sales.orders import approx_order_value_quantiles
from tillhouse.statements import load_statement


@pytest.fixture(params=["large_shop", "messy_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_product_viewers(spark, shop):
    query = """SELECT category, product_id, count(DISTINCT user_id)
               FROM event_log JOIN product_variants USING (sku) JOIN products USING (product_id)
               WHERE event_type = 'view' AND user_id IS NOT NULL GROUP BY ROLLUP (category, product_id)"""
    exact_counts = {
        (category, product): n
        for category, product, n in collect_rows(run_sql(shop, query))
    }
    approx_rows = collect_rows(estimates.approx_product_viewers(spark, shop))
    assert len(approx_rows) == len(exact_counts)
    for level, category, product, n in approx_rows:
        assert level == (
            "total"
            if category is None
            else "category" if product is None else "product"
        )
        assert n == pytest.approx(exact_counts[category, product], rel=0.05, abs=1)


def test_active_users(spark, shop, target):
    query = """WITH active AS (SELECT DISTINCT created_at::DATE AS day, user_id FROM event_log WHERE user_id NOTNULL)
               SELECT ends.day, count(DISTINCT user_id) FILTER (active.day = ends.day),
                      count(DISTINCT user_id) FILTER (active.day > ends.day - 7), count(DISTINCT user_id)
               FROM (SELECT DISTINCT day FROM active) ends JOIN active ON active.day BETWEEN ends.day - 29 AND ends.day
               GROUP BY ALL"""
    expected = {
        day: pytest.approx(counts, rel=0.03, abs=1)
        for day, *counts in collect_rows(run_sql(shop, query))
    }
    approx_df = estimates.approx_active_users(spark, shop, target)
    assert {day: counts for day, *counts in collect_rows(approx_df)} == expected
    from_storage_df = estimates.estimate_active_users(
        Store(spark, target).read("daily_user_sketches"), [1]
    )
    assert_results_equal(from_storage_df, approx_df.select("activity_date", "users_1d"))


def test_order_value_quantiles(spark, shop):
    query = """SELECT date_trunc('month', order_date)::DATE, shipping_option, total_amount
               FROM shop_orders WHERE order_date IS NOT NULL"""
    amounts_by_group = defaultdict(list)
    for month, option, amount in collect_rows(run_sql(shop, query)):
        amounts_by_group[month, option].append(amount)
    approx_rows = collect_rows(approx_order_value_quantiles(spark, shop))
    assert len(approx_rows) == len(amounts_by_group)
    for month, option, n_orders, *quantiles in approx_rows:
        group = amounts_by_group[month, option]
        assert n_orders == len(group)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in group
            assert (
                sum(amount < value for amount in group) / n_orders
                <= probability + 0.005
            )
            assert (
                sum(amount <= value for amount in group) / n_orders
                >= probability - 0.005
            )


def assert_top_terms(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        term for term, n in exact_counts.items() if n >= 0.005 * total
    } <= approx_counts.keys()
    assert all(
        exact_counts[term] >= 0.004 * total
        and abs(n - exact_counts[term]) <= 0.001 * total
        for term, n in approx_counts.items()
    )


def test_top_search_terms(spark, shop):
    query = f"""SELECT coalesce(meta ->> 'query', meta ->> 'term', meta ->> 'q') AS term, count(*)
                FROM ({load_statement("distinct_events")}) WHERE event_type = 'search' AND term IS NOT NULL GROUP BY ALL"""
    assert_top_terms(
        dict(collect_rows(estimates.approx_top_search_terms(spark, shop))),
        dict(collect_rows(run_sql(shop, query))),
    )


def test_top_search_terms_with_long_tail_exceeding_sketch_capacity(spark):
    term_expr = "string(if(id % 2 = 0, int(sqrt(id % 10000)), -id))"
    searches_df = spark.range(0, 400_000, 1, 4).selectExpr("id", f"{term_expr} AS term")
    events_df = searches_df.selectExpr(
        "id AS event_id",
        "'search' AS event_type",
        "to_json(struct(term)) AS metadata_json",
    )
    approx_counts = dict(
        collect_rows(
            estimates.approx_top_search_terms(
                spark, Shop.of(spark, event_log=events_df)
            )
        )
    )
    assert approx_counts
    assert_top_terms(
        approx_counts, dict(collect_rows(searches_df.groupBy("term").count()))
    )
