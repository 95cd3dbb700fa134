"""Queries on booked orders."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.utc import SECONDS_PER_HOUR, utc_date, utc_month
from tillhouse.operators import changes
from tillhouse.operators.ordered import as_of_join, exact_median, with_row_number
from tillhouse.operators.orders import revenue_orders
from tillhouse.operators.relational import with_null_row
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Source, open_shop

# Accuracy for approx_percentile: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def sample_order_lines(
    spark: SparkSession, source: Source, rate: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return the lines of exactly floor(rate * N) orders, sampled by a seeded hash for reproducibility."""
    shop = open_shop(spark, source)
    sample_size = int(shop.orders.count() * Fraction(str(rate)))
    hashed_orders = shop.orders.selectExpr(
        "order_id", f"md5(concat('{int(seed)}:', order_id)) AS draw"
    )
    sampled_orders = with_row_number(
        hashed_orders, [], ["draw", "order_id"], "place"
    ).where(f"place <= {sample_size}")
    return shop.order_items.join(sampled_orders, "order_id", "semi").select(
        "order_item_id", "order_id", "sku", "quantity"
    )


def order_line_price_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Price each order line using the latest price change as of the order time, falling back to the catalogue price."""
    shop = open_shop(spark, source)
    accepted_changes = changes.accepted_rows(changes.variant_rows(shop.incoming_rows))
    price_history = accepted_changes.selectExpr(
        "sku", "sent_at AS at", "row_id AS id", "price"
    )
    lines = shop.order_items.join(shop.orders, "order_id").selectExpr(
        "sku", "order_date AS at", "order_item_id AS id", "order_id", "quantity"
    )
    lines_with_price = lines.join(shop.variants.select("sku", "price"), "sku", "left")
    return as_of_join(
        lines_with_price, price_history, ["sku"], "at", "id", "change"
    ).selectExpr(
        "id AS order_item_id",
        "order_id",
        "sku",
        "change.id AS price_row_id",
        "coalesce(change.price, price) AS unit_price",
        "CAST(coalesce(change.price, price) * quantity AS decimal(20,2)) AS line_amount",
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's charges against its total, and report payments with no matching order."""
    shop = open_shop(spark, source)
    charges = shop.payments.groupBy("order_id").agg(
        expr("count(*) AS n_payments"),
        expr("sum(amount) FILTER (WHERE status != 'declined') AS charged"),
    )
    return shop.orders.join(charges, "order_id", "full").selectExpr(
        "order_id",
        "total_amount",
        "coalesce(n_payments, 0) AS n_payments",
        "coalesce(charged, 0) AS charged_amount",
        "CAST(coalesce(charged, 0) - total_amount AS decimal(20,2)) AS difference",
        """CASE WHEN total_amount IS NULL THEN 'no_order'
                WHEN charged IS NULL THEN 'unpaid'
                WHEN charged = total_amount THEN 'matched'
                WHEN charged > total_amount THEN 'overpaid'
                ELSE 'underpaid' END AS outcome""",
    )


def courier_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipped, delivered, early and late counts and transit hours per courier and shipping option."""
    shipments = (
        open_shop(spark, source)
        .orders.selectExpr("shipping_option", "inline(shipments)")
        .where("shipped_at IS NOT NULL")
        .withColumn("day", utc_date("delivered_at"))
    )
    transit_hours = (
        f"(unix_micros(delivered_at) - unix_micros(shipped_at)) / {SECONDS_PER_HOUR}e6"
    )
    histogram = shipments.groupBy(
        expr("struct(courier, shipping_option) AS service"),
        expr(f"if({transit_hours} >= 0, {transit_hours}, NULL) AS hours"),
    ).agg(
        expr("count(*) AS n"),
        expr("count_if(day < estimated_delivery_start) AS early"),
        expr("count_if(day > estimated_delivery_end) AS late"),
    )
    histogram = materialize(histogram, "transit-times")
    totals = histogram.groupBy("service").agg(
        expr("sum(n) AS n_shipped"),
        expr("sum(if(hours IS NULL, 0, n)) AS n_delivered"),
        expr("sum(if(hours IS NULL, 0, early)) AS n_early"),
        expr("sum(if(hours IS NULL, 0, late)) AS n_late"),
        expr("sum(hours * n) / sum(if(hours IS NULL, NULL, n)) AS mean_transit_hours"),
    )
    medians = exact_median(
        histogram.where("hours IS NOT NULL"),
        ["service"],
        "hours",
        "n",
        "median_transit_hours",
    )
    return totals.join(medians, "service", "left").selectExpr(
        "service.*", "* EXCEPT (service)"
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up orders, buyers, revenue and refunds by month, country and state, with subtotals and a grand total."""
    shop = open_shop(spark, source)
    refunds = shop.return_items.groupBy("order_id").agg(
        expr("sum(refund_amount) AS refund_amount")
    )
    orders_with_month = revenue_orders(shop.orders).withColumn(
        "order_month", utc_month("order_date")
    )
    orders = orders_with_month.join(refunds, "order_id", "left")
    amount_cols = {
        "subtotal": "subtotal_amount",
        "tax": "tax_amount",
        "shipping": "shipping_fee",
        "total": "total_amount",
        "refunds": "refund_amount",
    }
    rollup_df = (
        with_null_row(orders)
        .rollup("order_month", "ship_country", "ship_state")
        .agg(
            expr(
                "array('state', 'country', 'month', 'total')[bit_count(grouping_id())] AS level"
            ),
            expr("count(order_id) AS n_orders"),
            expr("count(DISTINCT user_id) AS n_buyers"),
            *(
                expr(
                    f"CAST(coalesce(sum({amount_cols[name]}), 0) AS decimal(20,2)) AS {name}"
                )
                for name in amount_cols
            ),
        )
    )
    return rollup_df.where("n_orders > 0 OR level = 'total'").selectExpr(
        "level", "* EXCEPT (level)", "CAST(total - refunds AS decimal(20,2)) AS net"
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month and shipping option using mergeable quantile sketches."""
    percentiles = (50, 90, 99)
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = (
        open_shop(spark, source)
        .orders.where("order_date IS NOT NULL")
        .groupBy(utc_month("order_date").alias("order_month"), "shipping_option")
        .agg(
            expr("count(*) AS n_orders"),
            expr(
                f"approx_percentile(bigint(total_amount * 100), array({probabilities_sql}), {QUANTILE_ACCURACY}) AS cents"
            ),
        )
    )
    return quantiles.selectExpr(
        "* EXCEPT (cents)",
        *(
            f"CAST(cents[{index}] * 0.01 AS decimal(10,2)) AS p{percentile}"
            for index, percentile in enumerate(percentiles)
        ),
    )
