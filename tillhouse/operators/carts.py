"""Reconstruct cart state by replaying cart events.

A cart is not adds minus removes: a remove deletes the whole line, and events after the first
checkout are ignored. Both cutoffs are a minimum or maximum, so the replay needs only aggregations
and joins, and no task ever holds all events of one session.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.json_text import as_integer, with_members
from tillhouse.operators.relational import join_summary, union_all


@dataclass(frozen=True)
class CartReplay:
    """The result of replaying cart events. Each cart's id is its session id.

    `lines` has a row for every SKU that was ever added to a cart, with its final quantity,
    which may be 0 or less. `checkouts` has the timestamp and metadata of each cart's first checkout.
    """

    lines: DataFrame
    checkouts: DataFrame


def cart_events(events: DataFrame) -> DataFrame:
    """Filter to the events that can change a cart."""
    return events.where(
        """session_id IS NOT NULL AND created_at IS NOT NULL
           AND (event_type = 'checkout' OR event_type IN ('cart_add', 'cart_remove') AND sku IS NOT NULL)"""
    )


def cart_activity(events: DataFrame) -> DataFrame:
    """Return `cart_events` with the quantity parsed for add events. Only checkouts keep their metadata."""
    parsed_events = with_members(
        cart_events(events), "if(event_type = 'cart_add', metadata_json, NULL)"
    )
    return parsed_events.select(
        "session_id",
        "created_at",
        "event_id",
        "event_type",
        "sku",
        as_integer("members['qty']").alias("qty"),
        expr("if(event_type = 'checkout', metadata_json, NULL) AS metadata_json"),
    )


def replay(activity: DataFrame, sessions: DataFrame) -> CartReplay:
    """Replay the `cart_activity` of known sessions, ordered by timestamp and event id. Duplicate events count once."""
    keyed_events = activity.selectExpr(
        "session_id AS cart_id", "struct(created_at, event_id) AS moment", "*"
    )
    checkouts = (
        keyed_events.where("event_type = 'checkout'")
        .groupBy("cart_id")
        .agg(
            expr("min(moment) AS checkout"),
            expr("min_by(metadata_json, moment) AS metadata_json"),
        )
    )
    changes = keyed_events.where("event_type != 'checkout'").select(
        "cart_id", "sku", "moment", "event_type", "qty"
    )
    pre_checkout = join_summary(
        changes, checkouts.select("cart_id", "checkout"), ["cart_id"], "left"
    ).where("checkout IS NULL OR moment < checkout")
    last_removals = (
        pre_checkout.where("event_type = 'cart_remove'")
        .groupBy("cart_id", "sku")
        .agg(expr("max(moment) AS removed"))
    )
    after_removal_filter = "FILTER (WHERE removed IS NULL OR moment > removed)"
    # Only the sum needs deduplication, and deduplicating after the join reuses that join's shuffle.
    lines = (
        join_summary(
            pre_checkout.where("event_type = 'cart_add'"),
            last_removals,
            ["cart_id", "sku"],
            "left",
        )
        .distinct()
        .groupBy("cart_id", "sku")
        .agg(
            expr(f"min(moment.event_id) {after_removal_filter} AS cart_item_id"),
            expr(f"coalesce(sum(qty) {after_removal_filter}, 0) AS quantity"),
            expr("min(moment.created_at) AS first_added_at"),
            expr("min(checkout.created_at) AS checkout_ts"),
        )
    )
    known_sessions = sessions.selectExpr(
        "session_id AS cart_id", "user_id", "expires_at"
    )
    return CartReplay(
        lines=lines.join(known_sessions, "cart_id"),
        checkouts=checkouts.selectExpr(
            "cart_id", "checkout.created_at AS checkout_ts", "metadata_json"
        ),
    )


def final_lines(lines: DataFrame) -> DataFrame:
    """Return each cart's remaining lines, with `added_at` set to the checkout time or else the session expiry."""
    return lines.where("quantity > 0").selectExpr(
        "cart_id",
        "sku",
        "cart_item_id",
        "quantity",
        "coalesce(checkout_ts, expires_at) AS added_at",
    )


def checkout_lines(lines: DataFrame) -> DataFrame:
    """Return the final lines of the carts that were checked out."""
    checked_out = lines.where("quantity > 0 AND checkout_ts IS NOT NULL")
    return checked_out.select(
        "cart_id", "cart_item_id", "user_id", "sku", "quantity", "checkout_ts"
    )


def status(is_sold: str, has_lines: str) -> Column:
    """Derive cart status from two SQL predicates and `checkout_ts`. Only empty carts with no checkout stay active."""
    return expr(f"""CASE WHEN {is_sold} THEN 'converted'
                 WHEN checkout_ts IS NOT NULL OR {has_lines} THEN 'abandoned'
                 ELSE 'active' END""")


def cart_statuses(lines: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Return one row per cart with its final status. A cart is converted if it has a line in `accepted_lines`."""
    carts = (
        lines.join(
            accepted_lines.selectExpr("cart_id", "sku", "true AS is_sold"),
            ["cart_id", "sku"],
            "left",
        )
        .groupBy("cart_id", "user_id", "checkout_ts", "expires_at")
        .agg(
            status("bool_or(is_sold)", "max(quantity) > 0").alias("status"),
            expr("min(first_added_at) AS created_at"),
        )
    )
    return carts.selectExpr(
        "cart_id",
        "user_id",
        "status",
        "created_at",
        "if(status = 'active', created_at, coalesce(checkout_ts, expires_at)) AS updated_at",
    )


def stored_cart_events(carts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Derive events from stored carts: one add per line, plus a checkout if the cart converted."""
    adds = carts.selectExpr("user_id", "session_id", "inline(cart_items)").selectExpr(
        "user_id",
        "session_id",
        "'cart_add' AS event_type",
        "sku",
        "quantity AS qty",
        "added_at AS created_at",
    )
    checkouts = carts.where("status = 'converted'").selectExpr(
        "user_id",
        "session_id",
        "'checkout' AS event_type",
        "'web' AS channel",
        "updated_at AS created_at",
    )
    return union_all([adds, checkouts]).join(
        sessions.select("session_id", "device_id"), "session_id", "left"
    )
