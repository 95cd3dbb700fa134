"""User journey analysis: funnels, transitions and attribution. Events are ordered by timestamp, then ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillhouse.functions.json_text import members
from tillhouse.functions.utc import SECONDS_PER_HOUR, add_seconds, utc_date
from tillhouse.operators.events import with_search_term
from tillhouse.operators.ordered import as_of_join, top_per_group, with_previous
from tillhouse.operators.relational import join_summary
from tillhouse.sources.shop import Shop, Source, open_shop

_EVENT_ORDER_COLUMNS = ("created_at", "event_id")


def _session_events(shop: Shop, *event_types: str) -> DataFrame:
    valid_events = shop.events.where(
        "session_id IS NOT NULL AND created_at IS NOT NULL"
    )
    return valid_events.where(col("event_type").isin(*event_types))


def conversion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sessions reaching each stage of the ordered view, cart add, checkout funnel, per day and device type.

    Sessions with a stored cart log no cart events and are excluded. A session completes the funnel
    if a cart add falls between its first view and its last checkout, so no sort is needed.
    """
    shop = open_shop(spark, source)
    ordering_key = "struct(created_at, event_id)"
    bounds = (
        _session_events(shop, "view", "checkout")
        .groupBy("session_id")
        .agg(
            expr(
                f"min({ordering_key}) FILTER (WHERE event_type = 'view') AS first_view"
            ),
            expr(
                f"max({ordering_key}) FILTER (WHERE event_type = 'checkout') AS last_checkout"
            ),
        )
        .where("first_view IS NOT NULL")
    )
    cart_adds = _session_events(shop, "cart_add").selectExpr(
        "session_id", f"{ordering_key} AS added"
    )
    stored_cart_sessions = shop.carts.select("session_id").distinct()
    sessions = shop.sessions.where("created_at IS NOT NULL").join(
        stored_cart_sessions, "session_id", "anti"
    )
    # Add a placeholder row per session so that view-only sessions are also assigned a stage.
    stages = (
        join_summary(
            cart_adds.unionByName(
                sessions.select("session_id"), allowMissingColumns=True
            ),
            bounds,
            ["session_id"],
        )
        .groupBy("session_id")
        .agg(
            expr(
                "max(if(added > first_view, if(added < last_checkout, 3, 2), 1)) AS stage"
            )
        )
    )
    return (
        sessions.join(stages, "session_id", "left")
        .groupBy(utc_date("created_at").alias("session_date"), "device_type")
        .agg(
            expr("count(*) AS n_sessions"),
            expr("count_if(stage >= 1) AS n_viewed"),
            expr("count_if(stage >= 2) AS n_added"),
            expr("count_if(stage >= 3) AS n_checked_out"),
        )
        .selectExpr("*", "n_checked_out / n_sessions AS conversion_rate")
    )


def search_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """For each search term, count the searches followed by a view or cart add before the session's next search."""
    events = _session_events(
        open_shop(spark, source), "search", "view", "cart_add"
    ).selectExpr(
        "session_id",
        *_EVENT_ORDER_COLUMNS,
        "event_type",
        "if(event_type = 'search', metadata_json, NULL) AS metadata_json",
    )
    tagged_events = (
        with_search_term(events)
        .distinct()
        .selectExpr(
            "* EXCEPT (term)",
            "if(event_type = 'search', struct(event_id, trim(lower(term)) AS term), NULL) AS search",
        )
    )
    searches = (
        with_previous(
            tagged_events, ["session_id"], _EVENT_ORDER_COLUMNS, "search", "last_search"
        )
        .selectExpr(
            "session_id", "event_type", "coalesce(search, last_search) AS owner"
        )
        .where("owner.term != ''")
        .groupBy("session_id", "owner.event_id", "owner.term")
        .agg(
            expr("bool_or(event_type = 'view') AS has_view"),
            expr("bool_or(event_type = 'cart_add') AS has_add"),
        )
    )
    return (
        searches.groupBy("term")
        .agg(
            expr("count(*) AS n_searches"),
            expr("count(DISTINCT session_id) AS n_sessions"),
            expr("count_if(has_view) AS n_with_view"),
            expr("count_if(has_add) AS n_with_add"),
        )
        .selectExpr("*", "n_with_add / n_searches AS add_rate")
    )


def viewed_next(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """For each product, return the `k` other products most often viewed immediately after it."""
    shop = open_shop(spark, source)
    views = _session_events(shop, "view").join(shop.sku_products, "sku")
    views = views.select(
        "session_id", *_EVENT_ORDER_COLUMNS, expr("product_id AS next_product_id")
    ).distinct()
    transitions = (
        with_previous(
            views, ["session_id"], _EVENT_ORDER_COLUMNS, "next_product_id", "product_id"
        )
        .where("product_id != next_product_id")
        .groupBy("product_id", "next_product_id")
        .agg(expr("count(*) AS n_moves"))
    )
    totals = transitions.groupBy("product_id").agg(expr("sum(n_moves) AS all_moves"))
    return (
        top_per_group(transitions, ["product_id"], "n_moves DESC, next_product_id", k)
        .join(totals, "product_id")
        .selectExpr(
            "product_id",
            "position",
            "next_product_id",
            "n_moves",
            "n_moves / all_moves AS share",
        )
    )


def view_to_purchase_attribution(
    spark: SparkSession, source: Source, hours: int = 168
) -> DataFrame:
    """Attribute each order line to the buyer's last view of that product in the `hours` up to the order, if any."""
    shop = open_shop(spark, source)
    join_keys = ["user_id", "product_id"]
    order_lines = (
        shop.order_items.join(shop.orders.where("order_date IS NOT NULL"), "order_id")
        .join(shop.sku_products, "sku")
        .selectExpr(*join_keys, "order_date AS at", "order_item_id AS id")
    )
    views = (
        shop.events.where("event_type = 'view'")
        .join(shop.sku_products, "sku")
        .selectExpr(*join_keys, "created_at AS at", "event_id AS id", "metadata_json")
    )
    # Bucket time by the lookback length: only views in a purchase's bucket or the previous one can match.
    lookback_seconds = hours * SECONDS_PER_HOUR
    bucket_expr = f"floor(unix_seconds(at) / {lookback_seconds + 1})"
    buckets = order_lines.selectExpr(
        *join_keys, f"explode(array({bucket_expr} - 1, {bucket_expr})) AS period"
    ).distinct()
    bucketed_views = join_summary(
        views.selectExpr("*", f"{bucket_expr} AS period"),
        buckets,
        buckets.columns,
        "semi",
    )
    candidate_views = bucketed_views.drop("period").distinct()
    is_within_lookback = col("view.at") >= add_seconds("at", -lookback_seconds)
    return (
        as_of_join(order_lines, candidate_views, join_keys, "at", "id", "view")
        .withColumn("view", when(is_within_lookback, col("view")))
        .select(
            expr("id AS order_item_id"),
            *join_keys,
            expr("view.id AS view_event_id"),
            expr("view.at AS viewed_at"),
            members("view.metadata_json")["surface"].alias("surface"),
        )
    )
