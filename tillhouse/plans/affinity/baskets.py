"""Market basket analysis of co-purchased and co-viewed products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tillhouse.operators import graph
from tillhouse.operators.baskets import baskets, frequent_sets, names_any, top_partners
from tillhouse.operators.overlap import overlaps, with_group_counts
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Source, open_shop

# Product name keywords that identify the audio products tracked for cross-selling.
AUDIO_KEYWORDS = ("headphones", "earbuds")


def bought_together(
    spark: SparkSession,
    source: Source,
    keywords: Sequence[str] = AUDIO_KEYWORDS,
    k: int = 3,
) -> DataFrame:
    """Return the `k` product names most often ordered with a product whose name matches a keyword.

    Only purchases present in the graph are counted. Orders containing a matching product are found
    first and used to filter the other lines, which avoids a self-join on order lines.
    """
    shop = open_shop(spark, source)
    keyword_skus = graph.of_product_edges(
        shop.variants, shop.products.where(names_any(keywords))
    )
    keyword_order_ids = (
        shop.order_items.join(keyword_skus, "sku", "semi").select("order_id").distinct()
    )
    keyword_orders = shop.orders.join(keyword_order_ids, "order_id", "semi").join(
        shop.users, "user_id", "semi"
    )
    co_purchased_lines = (
        shop.order_items.join(keyword_orders, "order_id", "semi")
        .join(shop.variants.where(graph.ACTIVE_FILTER), "sku")
        .join(
            graph.product_vertices(shop.products).where(~names_any(keywords)),
            "product_id",
        )
    )
    return most_ordered_names(co_purchased_lines, k)


def most_ordered_names(lines: DataFrame, k: int) -> DataFrame:
    """Return the top `k` product `name` values by distinct `order_id` count, with their rank as `position`."""
    order_counts = lines.groupBy("name").agg(expr("count(DISTINCT order_id) AS cnt"))
    top_k = order_counts.orderBy(desc("cnt"), "name").limit(k)
    top_k_array = top_k.selectExpr(
        "sort_array(collect_list(struct(-cnt, name, cnt))) AS best"
    )
    return top_k_array.selectExpr("posexplode(best)").selectExpr(
        "col.name", "col.cnt", "pos + 1 AS position"
    )


def co_purchase_partners(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top `k` co-purchased products for each product, with confidence and lift."""
    shop = open_shop(spark, source)
    return top_partners(baskets(shop.order_items, shop.variants), k)


def frequent_bundles(
    spark: SparkSession, source: Source, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find bundle candidates: all frequent itemsets of two to `max_size` products in at least `min_orders` orders."""
    shop = open_shop(spark, source)
    return frequent_sets(
        baskets(shop.order_items, shop.variants), min_orders, max_size
    ).selectExpr(
        "array_join(CAST(products AS array<string>), ',') AS product_ids",
        "size(products) AS n_products",
        "n_orders",
    )


def similar_products_by_viewers(
    spark: SparkSession, source: Source, min_viewers: int = 5, min_jaccard: float = 0.3
) -> DataFrame:
    """Find likely substitutes: all product pairs whose viewer sets have high Jaccard similarity. The search is exact."""
    shop = open_shop(spark, source)
    views = shop.events.where("event_type = 'view' AND user_id IS NOT NULL").join(
        shop.sku_products, "sku"
    )
    product_viewers = materialize(
        views.selectExpr("product_id AS item", "user_id AS grp").distinct(), "audiences"
    )
    pairs = overlaps(
        with_group_counts(product_viewers).where(f"n >= {int(min_viewers)}"),
        1,
        min_jaccard,
    ).pairs
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "n_shared",
        "n_shared / n_either AS jaccard",
    )
