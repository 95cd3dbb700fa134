"""Order-line-level sales table whose amounts reconcile to each order's charged amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.ordered import with_exclusive_prefix_sum
from tillhouse.operators.relational import join_summary, sum_by_part
from tillhouse.operators.rules import fail_on_rows
from tillhouse.plans.sales.orders import order_line_price_snapshot
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import open_store

# Maps each ledger column to the order-level amount column it is prorated from.
AMOUNT_COLUMNS = {
    "subtotal": "subtotal_amount",
    "tax": "tax_amount",
    "shipping": "shipping_fee",
}


def sales_ledger_build(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the `sales` table with order amounts prorated across lines to the cent, net of refunds.

    Lines are weighted by their amount at the list price as of the order date, or equally if all
    weights are zero. The table is committed only if every order reconciles. `sales_unassigned` totals
    the amounts that cannot be allocated: orders without lines, and refunds without a sales row.
    """
    shop = open_shop(spark, source)
    refunds = shop.return_items.groupBy("order_item_id").agg(
        expr("sum(refund_amount) AS refunded")
    )
    catalogue = shop.sku_products.join(
        shop.products.select("product_id", "category"), "product_id", "left"
    )
    ledger = (
        _prorate_order_amounts(shop)
        .join(refunds, "order_item_id", "left")
        .join(catalogue, "sku", "left")
        .selectExpr(
            *(
                "order_item_id",
                "order_id",
                "user_id",
                "status AS order_status",
                "order_date",
            ),
            *("sku", "product_id", "category", "quantity", *AMOUNT_COLUMNS),
            "CAST(coalesce(refunded, 0) AS decimal(20,2)) AS refunds",
            f"CAST({' + '.join(AMOUNT_COLUMNS)} - coalesce(refunded, 0) AS decimal(20,2)) AS net",
        )
    )
    with open_store(spark, target).commit("ledger") as commit:
        sales = commit.replace("sales", ledger)
        order_totals = materialize(
            sales.groupBy("order_id").agg(
                *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS)
            ),
            "order-sums",
        )
        mismatch_condition = " OR ".join(
            f"NOT {ledger_col} <=> {order_col}"
            for ledger_col, order_col in AMOUNT_COLUMNS.items()
        )
        fail_on_rows(
            order_totals.join(shop.orders, "order_id")
            .where(mismatch_condition)
            .select("order_id"),
            "Lines do not add up",
        )
        unmatched_orders = shop.orders.join(order_totals, "order_id", "anti")
        unmatched_refunds = shop.return_items.join(sales, "order_item_id", "anti")
        unassigned = {
            "orders_without_lines": unmatched_orders.selectExpr(
                "1L AS n_rows", *AMOUNT_COLUMNS.values()
            ),
            "refunds_without_sale": unmatched_refunds.selectExpr(
                "1L AS n_rows", "refund_amount"
            ),
        }
        commit.replace("sales_unassigned", sum_by_part(unassigned, "kind"))
    return sales


def _prorate_order_amounts(shop: Shop) -> DataFrame:
    """Join lines to their orders and prorate the `AMOUNT_COLUMNS`. Cumulative rounding keeps order totals exact."""
    line_amounts = order_line_price_snapshot(shop.spark, shop).selectExpr(
        "order_item_id",
        "CAST(100 * greatest(line_amount, 0) AS decimal(28,0)) AS cents",
    )
    lines = materialize(
        shop.order_items.join(line_amounts, "order_item_id"), "priced-lines"
    )
    order_totals = lines.groupBy("order_id").agg(
        expr("sum(cents) AS all_cents"), expr("count(*) AS n_lines")
    )
    weighted_lines = join_summary(lines, order_totals, ["order_id"]).selectExpr(
        *lines.columns,
        "if(all_cents = 0, 1, cents) AS weight",
        "if(all_cents = 0, n_lines, all_cents) AS whole",
    )
    weighted_lines = materialize(weighted_lines, "weighed-lines")
    cumulative_weights = with_exclusive_prefix_sum(
        weighted_lines, ["order_id"], ["order_item_id"], "weight", "before"
    )

    def prorate_cents(amount: str, weight: str) -> str:
        """Build SQL for the amount's weighted share in cents, rounded half away from zero using integer arithmetic."""
        return f"(bigint(200 * {amount}) * ({weight}) + if({amount} < 0, -whole, whole)) div (2 * whole)"

    prorated_exprs = (
        f"CAST(0.01 * ({prorate_cents(amount, 'before + weight')} - {prorate_cents(amount, 'before')}) AS decimal(20,2))"
        for amount in AMOUNT_COLUMNS.values()
    )
    return cumulative_weights.join(shop.orders, "order_id").withColumns(
        dict(zip(AMOUNT_COLUMNS, map(expr, prorated_exprs)))
    )
