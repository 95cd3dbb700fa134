"""Customer purchases and returns. Passing `user_id` pushes a single-customer filter down to the scan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, desc, expr, lit

from tillhouse.defaults import REPORT_DATE
from tillhouse.functions.utc import utc_date, utc_month
from tillhouse.operators.orders import revenue_orders, with_returned_sku
from tillhouse.operators.relational import filter_by_user, union_all
from tillhouse.sources.shop import Shop, Source, open_shop


def _product_names(shop: Shop) -> DataFrame:
    return shop.sku_products.join(shop.products, "product_id").selectExpr(
        "sku", "name AS product_name", "brand"
    )


def order_history(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return each user's orders, newest first, with one row per line and payment attempt. Includes unpaid orders."""
    shop = open_shop(spark, source)
    return (
        filter_by_user(shop.orders, user_id)
        .withColumnRenamed("status", "order_status")
        .join(shop.order_items, "order_id")
        .join(
            shop.payments.withColumnRenamed("status", "payment_status"),
            "order_id",
            "left",
        )
        .join(_product_names(shop), "sku")
        .select(
            "user_id",
            "order_id",
            "order_item_id",
            "payment_txn_id",
            "order_date",
            "order_status",
            "shipping_option",
            "payment_type",
            "payment_status",
            "quantity",
            "product_name",
            "brand",
        )
        .orderBy(
            "user_id",
            desc("order_date"),
            desc("order_id"),
            "order_item_id",
            "payment_txn_id",
        )
    )


def returned_items(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """List each user's returned items, newest first, with the recorded refund status, amount and restocking fee."""
    shop = open_shop(spark, source)
    returns = shop.return_items.join(
        filter_by_user(shop.orders, user_id).select("order_id", "user_id"), "order_id"
    )
    return (
        with_returned_sku(returns, shop.order_items)
        .join(_product_names(shop), "sku")
        .selectExpr(
            "return_item_id",
            "user_id",
            "order_id",
            "return_id",
            "status AS refund_status",
            "created_at AS return_created_at",
            "product_name",
            "brand",
            "quantity AS returned_qty",
            "refund_amount",
            "restocking_fee",
        )
        .orderBy("user_id", desc("return_created_at"), "return_item_id")
    )


def avg_days_between_orders(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Compute each user's mean calendar days between consecutive orders, or null for fewer than two orders.

    The gaps sum to the span between the first and last order, so no sort is needed.
    """
    mean_gap_expr = (
        "CAST(datediff(max(day), min(day)) AS decimal(10,0)) / (count(day) - 1)"
    )
    return (
        filter_by_user(open_shop(spark, source).orders, user_id)
        .withColumn("day", utc_date("order_date"))
        .groupBy("user_id")
        .agg(
            expr(
                f"CAST(if(count(day) > 1, {mean_gap_expr}, NULL) AS decimal(14,4)) AS avg_days_between_order"
            )
        )
    )


def customer_recency(
    spark: SparkSession,
    source: Source,
    user_id: int | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the order count and days from the last order to the report date for each user with an order."""
    shop = open_shop(spark, source)
    return (
        filter_by_user(shop.orders, user_id)
        .groupBy("user_id")
        .agg(
            datediff(lit(report_date), utc_date("max(order_date)")).alias(
                "days_since_last_order"
            ),
            expr("count(*) AS total_orders"),
        )
        .join(shop.users, "user_id", "semi")
    )


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize browsing, carts, orders and returns in one row per user.

    The tables are unioned and aggregated together to avoid join fan-out.
    """
    shop = open_shop(spark, source)
    browsing = shop.events.where(
        "event_type IN ('view', 'search') AND user_id IS NOT NULL"
    )
    returns = (
        shop.return_items.join(shop.orders.select("order_id", "user_id"), "order_id")
        .groupBy("user_id", "return_id")
        .agg(expr("sum(refund_amount) AS refund"))
    )
    combined = union_all(
        [
            shop.users.selectExpr("user_id", "true AS is_user"),
            shop.sessions.selectExpr("user_id", "true AS is_session"),
            browsing.selectExpr("event_id", "user_id", "event_type = 'view' AS is_view")
            .distinct()
            .drop("event_id"),
            shop.carts.where("status = 'abandoned'").selectExpr(
                "user_id", "true AS is_abandoned"
            ),
            shop.orders.select("user_id", "total_amount", "order_date"),
            returns.drop("return_id"),
        ]
    )
    summaries = combined.groupBy("user_id").agg(
        expr("bool_or(is_user) AS is_user"),
        expr("count(is_session) AS n_sessions"),
        expr("count_if(is_view) AS n_views"),
        expr("count_if(NOT is_view) AS n_searches"),
        expr("count(is_abandoned) AS n_abandoned_carts"),
        expr("count(total_amount) AS n_orders"),
        expr("CAST(coalesce(sum(total_amount), 0) AS decimal(20,2)) AS order_total"),
        expr("min(order_date) AS first_order_at"),
        expr("max(order_date) AS last_order_at"),
        expr("count(refund) AS n_returns"),
        expr("CAST(coalesce(sum(refund), 0) AS decimal(20,2)) AS refund_total"),
    )
    return summaries.where("is_user").selectExpr(
        "* EXCEPT (is_user)",
        "CAST(order_total - refund_total AS decimal(20,2)) AS net_total",
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    monthly_user_revenue = (
        revenue_orders(open_shop(spark, source).orders)
        .groupBy("user_id", utc_month("order_date").alias("month"))
        .agg(expr("sum(total_amount) AS revenue"))
    )
    # In both windows, each partition has one row per month, regardless of the user's or cohort's order count.
    cohorts = (
        monthly_user_revenue.withColumn(
            "cohort_month", expr("min(month) OVER (PARTITION BY user_id)")
        )
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS month_offset"),
        )
        .agg(
            expr("count(*) AS n_buyers"),
            expr("CAST(sum(revenue) AS decimal(20,2)) AS revenue"),
        )
        .withColumn(
            "cohort_size", expr("max(n_buyers) OVER (PARTITION BY cohort_month)")
        )
    )
    return cohorts.selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "n_buyers",
        "revenue",
        "n_buyers / cohort_size AS retention",
    )
