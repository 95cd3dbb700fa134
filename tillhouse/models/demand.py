"""Demand forecasts for reordering stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit

from tillhouse.functions.utc import timestamp_literal, utc_date
from tillhouse.operators import stock
from tillhouse.operators.networks import with_degrees
from tillhouse.operators.orders import with_returned_sku
from tillhouse.sources.scratch import materialize, materialize_with_aggregate
from tillhouse.sources.shop import Source, open_shop
from tillhouse.sources.store import open_store

# The shop-wide demand level is averaged over this many periods, or over the available history if shorter.
LEVEL_PERIODS = 3


def demand_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2025, 9, 3),
    days: int = 28,
    half_life_days: int = 120,
) -> DataFrame:
    """Forecast units per product for the `days` starting at `cutoff`, alongside actual and previous-period units.

    Most products sell too rarely to forecast from one period, but total demand is stable. The forecast
    is therefore top-down: the shop's recent demand level is allocated in proportion to each product's
    full sales history, exponentially decayed with `half_life_days`. The `forecast_error` table compares
    the forecast with a naive baseline that repeats the previous period.
    """
    shop = open_shop(spark, source)
    demand = (
        shop.order_items.where("quantity > 0")
        .join(shop.orders.where("order_date IS NOT NULL"), "order_id")
        .join(shop.sku_products, "sku")
        .withColumn("age", datediff(lit(cutoff), utc_date("order_date")))
        .groupBy("product_id")
        .agg(
            expr(f"sum(if(age BETWEEN 1 AND {days}, quantity, 0)) AS previous_units"),
            expr(
                f"sum(if(-age BETWEEN 0 AND {days - 1}, quantity, 0)) AS actual_units"
            ),
            expr(
                f"sum(if(age BETWEEN 1 AND {LEVEL_PERIODS * days}, quantity, 0)) AS recent_units"
            ),
            expr("max(age) AS days_traded"),
            expr(
                f"sum(quantity * pow(0.5, age / {half_life_days})) FILTER (WHERE age > 0) AS history"
            ),
        )
        .where("history IS NOT NULL")
    )
    level_expr = (
        f"sum(recent_units) * {days} / least(max(days_traded), {LEVEL_PERIODS * days})"
    )
    demand, scale = materialize_with_aggregate(
        demand, "demand", f"coalesce(try_divide({level_expr}, sum(history)), 0)"
    )
    allocated = demand.selectExpr(
        "product_id",
        "previous_units",
        "actual_units",
        f"history * {scale}D AS forecast_units",
    )
    with open_store(spark, target).commit("forecast") as commit:
        forecasts = commit.replace("forecasts", allocated)
        errors = forecasts.selectExpr(
            "count(*) AS n_products",
            "sum(actual_units) AS actual_units",
            "sum(forecast_units) AS forecast_units",
            "sum(abs(forecast_units - actual_units)) AS forecast_error",
            "sum(abs(previous_units - actual_units)) AS repeat_error",
        )
        ratio_expr = "try_divide(forecast_error, repeat_error) AS error_ratio"
        commit.replace("forecast_error", errors.selectExpr("*", ratio_expr))
    return forecasts


def reorder_suggestions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2025, 9, 3),
    days: int = 28,
) -> DataFrame:
    """Compute reorder quantities to cover the `days` starting at `cutoff` for active, stocked SKUs with past sales.

    Each product's forecast is allocated to its SKUs in proportion to historical demand. Closing stock
    reflects sales and restocked returns before the cutoff and ignores reservations. The `reorder_list`
    table is overwritten with the SKUs that need reordering.
    """
    shop = open_shop(spark, source)
    sales = (
        shop.order_items.join(
            shop.orders.where(col("order_date") < timestamp_literal(cutoff)),
            "order_id",
            "semi",
        )
        .groupBy("sku")
        .agg(
            expr("sum(quantity) AS quantity"),
            expr("sum(greatest(quantity, 0)) AS demand"),
        )
    )
    sales = materialize(
        sales.join(shop.variants.select("sku", "product_id", "status"), "sku"),
        "sku-sales",
    )
    returns = shop.return_items.where(
        col("restocked") & (col("created_at") < timestamp_literal(cutoff))
    )
    suggestions = (
        with_degrees(sales, ["product_id"], "demand")
        .where("demand > 0 AND status = 'active'")
        .join(shop.products.where("status = 'active'"), "product_id", "semi")
        .join(demand_forecast(spark, shop, cutoff=cutoff, days=days), "product_id")
        .join(
            stock.compute_closing_stock(
                shop.variants, sales, with_returned_sku(returns, shop.order_items)
            ),
            "sku",
        )
        .selectExpr(
            "sku",
            "product_id",
            "greatest(qty_available, 0) AS closing_stock",
            "demand / product_id_degree AS demand_share",
            "demand / product_id_degree * forecast_units AS forecast_units",
        )
        .selectExpr(
            "*", "greatest(ceil(forecast_units - closing_stock), 0) AS units_to_order"
        )
    )
    suggestions = materialize(suggestions, "reorders")
    open_store(spark, target).replace(
        "reorder_list", suggestions.where("units_to_order > 0")
    )
    return suggestions
