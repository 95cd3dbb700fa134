"""Queries on stored carts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tillhouse.defaults import REPORT_DATE
from tillhouse.functions.utc import SECONDS_PER_HOUR, timestamp_literal, add_seconds
from tillhouse.operators.ordered import as_of_join
from tillhouse.sources.shop import Source, open_shop


def cart_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cart's device type, item counts and value, sorted by `total_price` descending.

    `item_count` and `total_price` count each line once; `unit_count` and `total_value` are weighted by quantity.
    """
    shop = open_shop(spark, source)
    totals = (
        shop.carts.selectExpr("cart_id", "session_id", "inline(cart_items)")
        .join(shop.variants.select("sku", "price"), "sku")
        .groupBy("cart_id", "session_id")
        .agg(
            expr("count(*) AS item_count"),
            expr("sum(price) AS total_price"),
            expr("coalesce(sum(quantity), 0) AS unit_count"),
            expr(
                "CAST(coalesce(sum(price * quantity), 0) AS decimal(20,2)) AS total_value"
            ),
        )
    )
    return (
        totals.join(shop.sessions.where("device_id IS NOT NULL"), "session_id")
        .select(
            "cart_id",
            "device_type",
            "item_count",
            "total_price",
            "unit_count",
            "total_value",
        )
        .orderBy(desc("total_price"), "cart_id")
    )


def cart_abandonment(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Return the percentage of carts created in the `days` before the report date that did not convert to orders.

    The window ends at midnight at the start of the report date, and both bounds are inclusive.
    """
    recent_carts = open_shop(spark, source).carts.where(
        col("created_at").between(
            timestamp_literal(report_date - timedelta(days=days)),
            timestamp_literal(report_date),
        )
    )
    return recent_carts.selectExpr(
        "count(*) AS n_carts", "count_if(status != 'converted') AS n_not_converted"
    ).selectExpr(
        "*",
        "CAST(try_divide(100.0 * n_not_converted, n_carts) AS decimal(5,2)) AS pct_abandoned",
    )


def abandoned_cart_recovery(
    spark: SparkSession, source: Source, hours: int = 168
) -> DataFrame:
    """For each abandoned cart, count the SKUs its owner ordered within `hours` and identify the first such order."""
    shop = open_shop(spark, source)
    # The as-of join looks backward, so reverse the ordering of timestamps and order ids to find the next order.
    abandoned_items = shop.carts.where(
        "status = 'abandoned' AND updated_at IS NOT NULL"
    ).selectExpr(
        "cart_id",
        "user_id",
        "updated_at",
        "explode(array_compact(array_distinct(cart_items.sku))) AS sku",
        "-unix_micros(updated_at) - 1 AS countdown",
        "cart_id AS tie",
    )
    purchases = shop.order_items.join(shop.orders, "order_id").selectExpr(
        "user_id",
        "sku",
        "order_id",
        "order_date",
        "-unix_micros(order_date) AS countdown",
        "~order_id AS tie",
    )
    return (
        as_of_join(
            abandoned_items,
            purchases.distinct(),
            ["user_id", "sku"],
            "countdown",
            "tie",
            "next",
        )
        .withColumn(
            "is_recovered",
            col("next.order_date")
            <= add_seconds("updated_at", hours * SECONDS_PER_HOUR),
        )
        .groupBy("cart_id", "user_id")
        .agg(
            expr("count(*) AS n_skus"),
            expr("count_if(is_recovered) AS n_recovered_skus"),
            expr(
                "min(struct(next.order_date, next.order_id)) FILTER (WHERE is_recovered) AS first"
            ),
        )
        .selectExpr(
            "* EXCEPT (first)",
            "first.order_id AS first_order_id",
            "first.order_date AS recovered_at",
        )
    )
