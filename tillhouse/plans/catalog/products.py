"""Queries on products: stock, traffic and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tillhouse.operators.ordered import with_row_number, with_exclusive_prefix_sum
from tillhouse.operators.orders import with_returned_sku
from tillhouse.operators.relational import join_summary, union_all
from tillhouse.sources.scratch import materialize, materialize_with_aggregate
from tillhouse.sources.shop import Source, open_shop
from tillhouse.sources.store import open_store


def low_stock(spark: SparkSession, source: Source, threshold: int = 5) -> DataFrame:
    """Return active variants with fewer than `threshold` units in stock, highest stock first."""
    shop = open_shop(spark, source)
    return (
        shop.variants.where(f"status = 'active' AND qty_available < {int(threshold)}")
        .join(shop.products, "product_id")
        .select("sku", "name", "brand", "manufacturer", "qty_available")
        .orderBy(desc("qty_available"), "sku")
    )


def sku_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the lookup table that maps each SKU to its price, category and available stock."""
    shop = open_shop(spark, source)
    enriched_variants = shop.variants.join(shop.products, "product_id")
    lookup = enriched_variants.select(
        "sku", "product_id", "category", "price", "qty_available"
    )
    return open_store(spark, target).replace("sku_catalog", lookup)


def product_views(spark: SparkSession, source: Source) -> DataFrame:
    """Count page views and distinct viewers per viewed product, most viewed first. Guests count toward views only."""
    shop = open_shop(spark, source)
    views = shop.events.where("event_type = 'view'").join(shop.sku_products, "sku")
    # A two-stage aggregation shuffles each view once; two distinct counts in one aggregation would double the rows.
    view_counts = (
        views.groupBy("product_id", "user_id")
        .agg(expr("count(DISTINCT event_id) AS n_views"))
        .groupBy("product_id")
        .agg(expr("sum(n_views) AS n_views"), expr("count(user_id) AS n_user"))
    )
    return (
        view_counts.join(shop.products, "product_id")
        .select("product_id", "name", "brand", "n_views", "n_user")
        .orderBy(desc("n_views"), "product_id")
    )


def product_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's views, cart adds, sales, returns and stock, with its sales rank within its category."""
    shop = open_shop(spark, source)
    events = (
        shop.events.where("event_type IN ('view', 'cart_add')")
        .select("event_id", "event_type", "sku")
        .distinct()
    )
    activity = union_all(
        [
            events.selectExpr(
                "sku",
                "int(event_type = 'view') AS n_views",
                "int(event_type = 'cart_add') AS n_adds",
            ),
            shop.order_items.selectExpr("sku", "quantity AS units_sold"),
            with_returned_sku(shop.return_items, shop.order_items).selectExpr(
                "sku", "quantity AS units_returned"
            ),
        ]
    )
    agg_exprs = [
        expr(f"sum({name}) AS {name}")
        for name in ("n_views", "n_adds", "units_sold", "units_returned")
    ]
    metrics = (
        shop.variants.join(activity.groupBy("sku").agg(*agg_exprs), "sku", "left")
        .groupBy("product_id")
        .agg(
            *agg_exprs,
            expr("CAST(sum(units_sold * price) AS decimal(24,2)) AS sales_value"),
            expr("sum(qty_available) AS stock"),
        )
    )
    scorecards = (
        shop.products.select("product_id", "category")
        .join(metrics, "product_id", "left")
        .fillna(0)
    )
    scorecards = materialize(
        scorecards.selectExpr("*", "-sales_value AS best_first"), "scorecards"
    )

    tie_counts = scorecards.groupBy("category", "best_first").count()
    ranks = with_exclusive_prefix_sum(
        tie_counts, ["category"], ["best_first"], "count", "n_better"
    )
    return join_summary(scorecards, ranks, ["category", "best_first"]).selectExpr(
        "product_id",
        "category",
        "n_views",
        "n_adds",
        "units_sold",
        "sales_value",
        "units_returned",
        "stock",
        "if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate",
        "n_better + 1 AS category_rank",
    )


def popularity_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of traffic for each product popularity decile, most popular first."""
    shop = open_shop(spark, source)
    sku_counts = shop.events.groupBy("sku").agg(
        expr("count(DISTINCT event_id) AS n_events")
    )
    product_counts = (
        sku_counts.join(shop.sku_products, "sku")
        .groupBy("product_id")
        .agg(expr("sum(n_events) AS n_events"))
    )
    traffic, n_products = materialize_with_aggregate(
        shop.products.select("product_id")
        .join(product_counts, "product_id", "left")
        .fillna(0),
        "traffic",
        "count(*)",
    )
    ranked = with_row_number(
        traffic.selectExpr("*", "-n_events AS busiest_first"),
        [],
        ["busiest_first", "product_id"],
        "place",
        start=0,
    )
    deciles = ranked.groupBy(
        expr(f"int(10 * place div {max(n_products, 1)}) + 1 AS decile")
    ).agg(expr("count(*) AS n_products"), expr("sum(n_events) AS n_events"))
    # Unpartitioned windows are safe here because there are at most ten rows.
    return deciles.selectExpr(
        "*",
        "try_divide(n_events, sum(n_events) OVER ()) AS share",
        "try_divide(sum(n_events) OVER (ORDER BY decile), sum(n_events) OVER ()) AS cumulative_share",
    )
