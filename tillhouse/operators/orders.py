"""Build priced orders, payments and shipments from accepted cart lines, and settle returns.

All monetary amounts are decimals, rounded half-up to cents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, expr

from tillhouse.functions.json_text import as_decimal, as_integer, with_members
from tillhouse.functions.utc import SECONDS_PER_DAY, add_seconds, utc_date
from tillhouse.sources.schema import ADDRESS_FIELDS

# Fee per shipping option. Unlisted options are free.
SHIPPING_FEES = {"standard": "5.99", "expedited": "12.99", "overnight": "24.99"}
# Fallback unit price for refunding a returned line whose SKU is not in the catalogue.
UNKNOWN_SKU_PRICE = "20.00"
# Estimated delivery window, in days after the ship date.
ESTIMATE_FIRST_DAY, ESTIMATE_LAST_DAY = 1, 4
MAX_PLANNED_DAYS = 365


def revenue_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that count as revenue: those that have an order date and are not cancelled."""
    return orders.where(
        "order_date IS NOT NULL AND status IS DISTINCT FROM 'cancelled'"
    )


def order_lines(allocated: DataFrame, variants: DataFrame) -> DataFrame:
    """Convert accepted cart lines to order lines with unit prices. The cart id becomes the order id."""
    return (
        allocated.where("accepted")
        .join(variants.select("sku", "price"), "sku")
        .selectExpr(
            "cart_item_id AS order_item_id",
            "cart_id AS order_id",
            "user_id",
            "sku",
            "quantity",
            "price AS unit_price",
        )
    )


def price_orders(lines: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Aggregate `order_lines` into one priced order per cart, with checkout metadata in the `details` map."""
    subtotals = lines.groupBy("order_id", "user_id").agg(
        expr("CAST(sum(unit_price * quantity) AS decimal(20,2)) AS subtotal_amount")
    )
    order_metadata = checkouts.selectExpr(
        "cart_id AS order_id", "checkout_ts AS order_date", "metadata_json"
    )
    fee_cases = " ".join(
        f"WHEN '{option}' THEN {fee}" for option, fee in SHIPPING_FEES.items()
    )
    return (
        with_members(
            subtotals.join(order_metadata, "order_id"), "metadata_json", "details"
        )
        .withColumn("tax_rate", as_decimal("details['tax_rate']", "decimal(17,12)"))
        .selectExpr(
            "* EXCEPT (metadata_json, tax_rate)",
            "CAST(subtotal_amount * coalesce(tax_rate, 0BD) AS decimal(20,2)) AS tax_amount",
            f"CAST(CASE details['shipping_option'] {fee_cases} ELSE 0 END AS decimal(10,2)) AS shipping_fee",
        )
        .selectExpr(
            "*",
            "CAST(subtotal_amount + tax_amount + shipping_fee AS decimal(20,2)) AS total_amount",
        )
    )


def order_headers(priced_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Build paid order headers with a snapshot of the buyer's address, so later address changes do not affect them."""
    orders_with_address = priced_orders.join(
        users.select("user_id", "address"), "user_id", "left"
    )
    return orders_with_address.withColumn(
        "delay", as_decimal("details['pay_delay_minutes']", "decimal(15,6)")
    ).select(
        "order_id",
        "user_id",
        expr("'paid' AS status"),
        "order_date",
        add_seconds("order_date", "60 * coalesce(delay, 0)").alias("paid_at"),
        expr("details['shipping_option'] AS shipping_option"),
        "subtotal_amount",
        "tax_amount",
        "shipping_fee",
        "total_amount",
        *(expr(f"address.{name} AS ship_{name}") for name in ADDRESS_FIELDS),
    )


def payments(priced_orders: DataFrame) -> DataFrame:
    """Build one payment per order for its total amount, timestamped at checkout."""
    return priced_orders.selectExpr(
        "order_id",
        "details['payment_type'] AS payment_type",
        "details['payment_status'] AS status",
        "total_amount AS amount",
        "details['provider_ref'] AS provider_ref",
        "order_date AS created_at",
    )


def shipments(priced_orders: DataFrame) -> DataFrame:
    """Build one planned shipment per order. Dates derived from a missing or out-of-range day count are null."""

    def add_days(start_col: str, days_col: str) -> Column:
        return add_seconds(
            start_col,
            f"if({days_col} BETWEEN 0 AND {MAX_PLANNED_DAYS}, {days_col}, NULL) * {SECONDS_PER_DAY}",
        )

    return (
        priced_orders.withColumns(
            {
                name: as_integer(f"details['{name}']")
                for name in ("handling_days", "transit_days")
            }
        )
        .withColumn("shipped_at", add_days("order_date", "handling_days"))
        .select(
            "order_id",
            expr("details['courier'] AS courier"),
            expr("details['tracking_number'] AS tracking_number"),
            "shipped_at",
            add_days("shipped_at", "transit_days").alias("delivered_at"),
            date_add(utc_date("shipped_at"), ESTIMATE_FIRST_DAY).alias(
                "estimated_delivery_start"
            ),
            date_add(utc_date("shipped_at"), ESTIMATE_LAST_DAY).alias(
                "estimated_delivery_end"
            ),
        )
    )


def with_returned_sku(
    return_items: DataFrame, order_items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the SKU of the referenced order line to each return line."""
    return return_items.join(
        order_items.select("order_item_id", "sku"), "order_item_id", how
    )


def settle_returns(
    return_items: DataFrame, order_items: DataFrame, variants: DataFrame
) -> DataFrame:
    """Compute the restocking fee and refund for each unsettled return line at the current price."""
    pending_returns = with_returned_sku(
        return_items.where("fee_rate IS NOT NULL"), order_items, "left"
    )
    return (
        pending_returns.join(variants.select("sku", "price"), "sku", "left")
        .withColumn(
            "gross_amount",
            expr(
                f"CAST(coalesce(price, {UNKNOWN_SKU_PRICE}) * quantity AS decimal(20,2))"
            ),
        )
        .withColumn(
            "restocking_fee", expr("CAST(gross_amount * fee_rate AS decimal(20,2))")
        )
        .selectExpr(
            "return_item_id",
            "return_id",
            "sku",
            "quantity",
            "gross_amount",
            "restocking_fee",
            "CAST(greatest(gross_amount - restocking_fee, 0) AS decimal(20,2)) AS refund_amount",
            "coalesce(restocked, false) AS restocked",
        )
    )
