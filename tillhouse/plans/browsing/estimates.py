"""Approximate audience and search metrics using sketches, which shuffle kilobytes per group instead of raw rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.utc import utc_date
from tillhouse.operators.events import with_search_term
from tillhouse.operators.relational import with_null_row
from tillhouse.sources.shop import Source, open_shop
from tillhouse.sources.store import open_store

# HyperLogLog sketches use 2^bits registers, giving standard errors of about 1.6% and 0.4% respectively.
PRODUCT_SKETCH_BITS = 12
DAILY_SKETCH_BITS = 16


def approx_product_viewers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct viewers per product, and merge the sketches to roll up to category and shop totals."""
    shop = open_shop(spark, source)
    sku_sketches = (
        shop.events.where("event_type = 'view' AND user_id IS NOT NULL")
        .groupBy("sku")
        .agg(expr(f"hll_sketch_agg(user_id, {PRODUCT_SKETCH_BITS}) AS viewers"))
    )
    enriched_sketches = sku_sketches.join(shop.sku_products, "sku").join(
        shop.products, "product_id"
    )
    return (
        with_null_row(enriched_sketches.select("category", "product_id", "viewers"))
        .rollup("category", "product_id")
        .agg(
            expr(
                "array('product', 'category', 'total')[bit_count(grouping_id())] AS level"
            ),
            expr("hll_sketch_estimate(hll_union_agg(viewers)) AS n_viewers"),
        )
        .where("n_viewers > 0 OR level = 'total'")
        .select("level", "category", "product_id", "n_viewers")
    )


def approx_active_users(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    spans: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Write one user sketch per day, and estimate active users over trailing windows of `spans` days."""
    daily_sketches = (
        open_shop(spark, source)
        .events.where("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(utc_date("created_at").alias("activity_date"))
        .agg(expr(f"hll_sketch_agg(user_id, {DAILY_SKETCH_BITS}) AS users"))
    )
    return estimate_active_users(
        open_store(spark, target).replace("daily_user_sketches", daily_sketches), spans
    )


def estimate_active_users(daily_sketches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimate active users over trailing windows of `spans` days from daily sketches, without rescanning events."""
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {max(spans) - 1})) AS age")
        .groupBy(expr("date_add(activity_date, age) AS activity_date"))
        .agg(
            expr("min(age) AS youngest"),
            *(
                expr(
                    f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age < {days})) AS users_{days}d"
                )
                for days in spans
            ),
        )
        .where("youngest = 0")
        .drop("youngest")
    )


def approx_top_search_terms(
    spark: SparkSession,
    source: Source,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return terms with at least `min_share` of all searches, most frequent first, using a frequent-items sketch.

    The count error is less than `tolerance` times the total number of searches. Terms with a
    share below `min_share - tolerance` are never returned.
    """
    searches = (
        open_shop(spark, source)
        .events.where("event_type = 'search'")
        .select("event_id", "metadata_json")
    )
    # A sketch that tracks m terms overcounts by at most 3.5 / m of all searches.
    max_items_tracked = ceil(8 / tolerance)
    top_k = ceil(1 / (min_share - tolerance))
    return (
        with_search_term(searches)
        .where("term IS NOT NULL")
        .distinct()
        .selectExpr(
            "count(*) AS total",
            f"approx_top_k(term, {top_k}, {max(max_items_tracked, top_k)}) AS top",
        )
        .selectExpr("total", "inline(top) AS (term, n_searches)")
        .where(f"n_searches >= {min_share - tolerance / 2} * total")
        .drop("total")
    )
