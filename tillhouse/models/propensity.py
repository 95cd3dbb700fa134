"""Propensity models for cart conversion, order line returns and repeat purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.utc import timestamp_literal, utc_date
from tillhouse.models.classifier import train_and_score, with_target_encoding
from tillhouse.operators.relational import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Source, open_shop
from tillhouse.sources.store import open_store

# Lookback windows, in days, for counting a customer's orders and visits.
ACTIVITY_WINDOW_DAYS = (30, 90, 150)


def cart_conversion_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2025, 8, 15),
) -> DataFrame:
    """Return the conversion probability and actual outcome for each closed cart created on or after `cutoff`.

    Features are cart size and value, device type, and the user's conversion history before the cutoff.
    """
    shop = open_shop(spark, source)
    carts = (
        shop.carts.where(
            "created_at IS NOT NULL AND status IN ('converted', 'abandoned')"
        )
        .withColumn("converted", expr("status = 'converted'"))
        .withColumn("is_training", col("created_at") < timestamp_literal(cutoff))
        .selectExpr(
            "cart_id",
            "user_id",
            "session_id",
            "converted",
            "is_training",
            "inline(cart_items)",
        )
        .join(shop.variants.select("sku", "price"), "sku", "left")
        .groupBy("cart_id", "user_id", "session_id", "converted", "is_training")
        .agg(
            expr("ln(count(*)) AS lines"),
            expr("log1p(greatest(sum(quantity), 0)) AS units"),
            expr("log1p(greatest(sum(price * quantity), 0)) AS value"),
            expr("log1p(greatest(max(price), 0)) AS top_price"),
            expr("avg(int(price IS NULL)) AS unknown_share"),
        )
        .join(shop.sessions.select("session_id", "device_type"), "session_id", "left")
        .drop("session_id")
    )
    with open_store(spark, target).commit("train") as commit:
        examples = with_target_encoding(
            materialize(carts, "cart-examples"), "converted", {"user_id": 5}, commit
        )
        return train_and_score(examples, "cart_id", "converted", commit)


def return_risk_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict the return probability of each line ordered on or after `cutoff`, alongside the actual outcome.

    Features are category, price, quantity, and the user's and product's return history before the cutoff.
    """
    shop = open_shop(spark, source)
    order_lines = (
        shop.order_items.join(shop.orders.where("order_date IS NOT NULL"), "order_id")
        .join(
            shop.return_items.selectExpr(
                "order_item_id", "true AS is_returned"
            ).distinct(),
            "order_item_id",
            "left",
        )
        .join(shop.variants.join(shop.products, "product_id", "left"), "sku", "left")
        .withColumn("is_training", col("order_date") < timestamp_literal(cutoff))
        .selectExpr(
            "order_item_id",
            "is_training",
            "is_returned IS NOT NULL AS returned",
            "user_id",
            "product_id",
            "category",
            "log1p(greatest(price, 0)) AS price",
            "log1p(greatest(quantity, 0)) AS units",
        )
    )
    with open_store(spark, target).commit("train") as commit:
        prior_weights = {"user_id": 20, "product_id": 50}
        examples = with_target_encoding(
            materialize(order_lines, "line-examples"), "returned", prior_weights, commit
        )
        return train_and_score(examples, "order_item_id", "returned", commit)


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2025, 9, 1),
    days: int = 30,
) -> DataFrame:
    """Return each past buyer's repeat purchase probability and actual outcome for the `days` starting at `cutoff`.

    The model is trained on the same task one period earlier, so no data from the cutoff onward leaks into it.
    """
    shop = open_shop(spark, source)
    activity = union_all(
        [
            shop.orders.select(
                "user_id", utc_date("order_date").alias("day"), expr("true AS is_order")
            ),
            shop.sessions.select(
                "user_id",
                utc_date("created_at").alias("day"),
                expr("false AS is_order"),
            ),
        ]
    )
    training_cutoff = cutoff - timedelta(days=days)
    as_of_dates = f"stack(2, true, DATE '{training_cutoff}', false, DATE '{cutoff}') AS (is_training, today)"
    activity_with_age = activity.selectExpr("*", as_of_dates).selectExpr(
        "*", "datediff(today, day) AS age"
    )

    feature_exprs = []
    for name, predicate in (("orders", "is_order"), ("visits", "NOT is_order")):
        feature_exprs.append(
            f"ln(least(min(age) FILTER (WHERE {predicate} AND age > 0), {max(ACTIVITY_WINDOW_DAYS)})) AS {name}_recency"
        )
        feature_exprs += [
            f"log1p(count_if({predicate} AND age BETWEEN 1 AND {lookback})) AS {name}_{lookback}d"
            for lookback in ACTIVITY_WINDOW_DAYS
        ]
    buyers = (
        activity_with_age.groupBy("user_id", "is_training")
        .agg(
            expr("count_if(is_order AND age > 0) > 0 AS has_bought"),
            expr(
                f"count_if(is_order AND -age BETWEEN 0 AND {days - 1}) > 0 AS ordered_again"
            ),
            *map(expr, feature_exprs),
        )
        .where("has_bought")
        .drop("has_bought")
    )
    with open_store(spark, target).commit("train") as commit:
        return train_and_score(
            materialize(buyers, "buyer-examples"), "user_id", "ordered_again", commit
        )
