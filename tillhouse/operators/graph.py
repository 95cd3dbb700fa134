"""The property graph of customers and products, as one table per vertex label and edge type.

An edge exists only if both endpoints are vertices. Edge timestamps are ISO strings, as graph clients expect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.utc import format_iso_timestamp
from tillhouse.operators.events import with_search_term
from tillhouse.operators.orders import with_returned_sku
from tillhouse.operators.specs import current_specs

VERTEX_KEYS = {
    "Customer": "user_id",
    "Product": "product_id",
    "Variant": "sku",
    "SearchTerm": "term",
}

# Each edge type's source label, target label, and the column that distinguishes parallel edges.
EDGE_ENDPOINTS = {
    "OF_PRODUCT": ("Variant", "Product", None),
    "VIEWED": ("Customer", "Product", None),
    "ADDED_TO_CART": ("Customer", "Variant", "event_id"),
    "REMOVED_FROM_CART": ("Customer", "Variant", "event_id"),
    "SEARCHED": ("Customer", "SearchTerm", "event_id"),
    "PURCHASED": ("Customer", "Variant", "order_item_id"),
    "RETURNED": ("Customer", "Variant", "return_item_id"),
}

# Only products and variants that match this predicate become vertices.
ACTIVE_FILTER = "status = 'active'"


def customer_vertices(users: DataFrame) -> DataFrame:
    """Return one vertex per user. Email, password hash and street are excluded from the graph."""
    return users.select(
        "user_id", "first_name", "last_name", "address.city", "address.state"
    )


def product_vertices(products: DataFrame) -> DataFrame:
    """Return one vertex per active product."""
    return products.where(ACTIVE_FILTER).select(
        "product_id", "name", "brand", "category"
    )


def variant_vertices(variants: DataFrame, specs: DataFrame | None) -> DataFrame:
    """Return the active variants, with color and size from their current spec document if `specs` is provided."""
    active_variants = variants.where(ACTIVE_FILTER).select("sku", "currency")
    if specs is None:
        return active_variants.selectExpr(
            "*", "string(NULL) AS color", "string(NULL) AS size"
        )
    attributes = current_specs(specs).selectExpr(
        "sku", "attributes['color'] AS color", "attributes['size'] AS size"
    )
    return active_variants.join(attributes, "sku", "left")


def search_term_vertices(searches: DataFrame) -> DataFrame:
    """Return the distinct search terms referenced by `searched_edges`."""
    return searches.select("term").distinct()


def of_product_edges(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Return an edge from each active variant to its product, if the product is also active.

    A semi-join keeps the planner's size estimate at that of the variants; an inner join would multiply it.
    """
    return (
        variants.where(ACTIVE_FILTER)
        .join(products.where(ACTIVE_FILTER), "product_id", "semi")
        .select("sku", "product_id")
    )


def single_view_spans(
    events: DataFrame, users: DataFrame, sku_products: DataFrame
) -> DataFrame:
    """Convert each view of a Product by a Customer to a span that starts and ends at that event."""
    return (
        events.where("event_type = 'view'")
        .join(sku_products, "sku")
        .join(users, "user_id", "semi")
        .selectExpr(
            "user_id",
            "product_id",
            "event_id AS first_id",
            "created_at AS first_at",
            "event_id AS last_id",
            "created_at AS last_at",
        )
    )


def merge_view_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one per customer and product. First and last are chosen by event id, which is arrival order."""
    return spans.groupBy("user_id", "product_id").agg(
        expr("min(first_id) AS first_id"),
        expr("min_by(first_at, first_id) AS first_at"),
        expr("max(last_id) AS last_id"),
        expr("max_by(last_at, last_id) AS last_at"),
    )


def spans_to_edges(spans: DataFrame) -> DataFrame:
    """Convert merged spans to VIEWED edges."""
    timestamps = format_iso_timestamp("first_at").alias(
        "first_ts"
    ), format_iso_timestamp("last_at").alias("last_ts")
    return spans.select("user_id", "product_id", *timestamps)


def viewed_edges(
    events: DataFrame, users: DataFrame, sku_products: DataFrame
) -> DataFrame:
    """Return one edge per customer and viewed product, with the first and last view timestamps."""
    return spans_to_edges(
        merge_view_spans(single_view_spans(events, users, sku_products))
    )


def cart_edges(events: DataFrame, users: DataFrame, variants: DataFrame) -> DataFrame:
    """Return one edge per cart change, with `edge_type` set to ADDED_TO_CART or REMOVED_FROM_CART."""
    changes = events.where("event_type IN ('cart_add', 'cart_remove')").drop(
        "metadata_json"
    )
    return (
        _filter_valid_endpoints(changes, users, variants)
        .distinct()
        .select(
            "event_id",
            expr(
                "if(event_type = 'cart_add', 'ADDED_TO_CART', 'REMOVED_FROM_CART') AS edge_type"
            ),
            "user_id",
            "sku",
            format_iso_timestamp("created_at").alias("ts"),
            "session_id",
            "device_id",
        )
    )


def customer_searches(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return known users' search events that have a `term`, without deduplicating."""
    searches = events.where("event_type = 'search'").join(users, "user_id", "semi")
    return with_search_term(searches).where("term IS NOT NULL")


def searched_edges(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return one edge per search that has a term."""
    return (
        customer_searches(events, users)
        .select("event_id", "user_id", "term", "created_at", "session_id", "device_id")
        .distinct()
        .select(
            "event_id",
            "user_id",
            "term",
            format_iso_timestamp("created_at").alias("ts"),
            "session_id",
            "device_id",
        )
    )


def purchased_edges(
    order_items: DataFrame, orders: DataFrame, users: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return one edge per order line, regardless of order status.

    Uses inner joins: Spark would push semi-joins below the `order_id` join, which needs no shuffle in the order book.
    """
    lines = order_items.join(
        orders.select("order_id", "user_id", "order_date"), "order_id"
    )
    valid_lines = lines.join(variants.where(ACTIVE_FILTER).select("sku"), "sku").join(
        users.select("user_id"), "user_id"
    )
    return valid_lines.select(
        "order_item_id",
        "user_id",
        "sku",
        format_iso_timestamp("order_date").alias("ts"),
        expr("quantity AS qty"),
        "order_id",
    )


def returned_edges(
    return_items: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """Build one edge per return line, from the customer who placed the order, regardless of return status."""
    lines = with_returned_sku(return_items, order_items).join(
        orders.select("order_id", "user_id"), "order_id"
    )
    return _filter_valid_endpoints(lines, users, variants).select(
        "return_item_id",
        "user_id",
        "sku",
        format_iso_timestamp("created_at").alias("ts"),
        expr("quantity AS qty"),
        "return_id",
    )


def _filter_valid_endpoints(
    edges: DataFrame, users: DataFrame, variants: DataFrame
) -> DataFrame:
    return edges.join(variants.where(ACTIVE_FILTER), "sku", "semi").join(
        users, "user_id", "semi"
    )
