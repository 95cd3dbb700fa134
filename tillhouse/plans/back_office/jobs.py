"""Back-office jobs, as individual stages and as an end-to-end run."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators import carts, orders, stock
from tillhouse.operators.merge import upsert
from tillhouse.operators.relational import sum_by_part, union_all
from tillhouse.operators.rules import fail_on_rows, fits_money_type
from tillhouse.plans.back_office.booking import BookingPipeline
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Source, open_shop
from tillhouse.sources.store import open_store

# Output table of a full run -> SQL expression summed to compute its control total.
CONTROL_TOTALS = {
    "cart": "int(status = 'converted')",
    "cart_items": "quantity",
    "orders": "total_amount",
    "order_items": "quantity",
    "payment_transactions": "amount",
    "shipments": "int(delivered_at IS NOT NULL)",
    "return_items": "refund_amount",
    "inventory": "qty_available",
}

# Booked child table -> (parent table, join key).
FOREIGN_KEYS = {
    "cart_items": ("cart", "cart_id"),
    "order_items": ("orders", "order_id"),
    "payment_transactions": ("orders", "order_id"),
    "shipments": ("orders", "order_id"),
}


def cart_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's final cart lines by replaying add and remove events up to its first checkout."""
    return carts.final_lines(BookingPipeline(open_shop(spark, source)).replay.lines)


def allocate_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate stock to checked-out lines first come, first served, without partially filling any line."""
    return BookingPipeline(open_shop(spark, source)).allocated.select(
        "cart_id", "sku", "quantity", "checkout_ts", "accepted"
    )


def cart_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return the final status of each replayed cart. A checkout with no stock allocated counts as abandoned."""
    booking = BookingPipeline(open_shop(spark, source))
    return carts.cart_statuses(booking.cart_lines, booking.allocated.where("accepted"))


def order_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one payment for each order derived from the cart events."""
    return orders.payments(BookingPipeline(open_shop(spark, source)).priced)


def shipment_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return one planned shipment and its estimated delivery window for each order derived from the cart events."""
    return orders.shipments(BookingPipeline(open_shop(spark, source)).priced)


def checkout_run(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build stock-checked, priced orders from cart events, write them with their related tables, and return them.

    Carts, orders, lines, payments, shipments and units sold are written in a single commit. The job is
    idempotent: IDs are derived from the events, and each run overwrites the previous output.
    """
    tables = BookingPipeline(open_shop(spark, source)).tables()
    tables["units_sold"] = stock.units_per_sku(tables["order_items"])
    with open_store(spark, target).commit("checkout") as commit:
        return commit.replace_all(tables)["orders"]


def returns_settlement(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute the refund and restocking fee for each pending return line, and return these settlements.

    Writes the return lines with the amounts upserted, the cumulative settlement ledger, and the units
    restocked by those settlements. A non-null `fee_rate` marks a line as pending, so it is set to null
    to prevent settling the line twice. Lines whose amounts overflow the money type stay pending and
    are quarantined. `source` and `target` may be the same warehouse.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    settlements = orders.settle_returns(
        shop.return_items, shop.order_items, shop.variants
    )
    history = store.read_or_empty("settlements", settlements.schema).join(
        settlements, "return_item_id", "anti"
    )
    with store.commit("returns") as commit:
        ledger = commit.replace(
            "settlements",
            union_all([settlements.selectExpr("*", "true AS is_latest"), history]),
        )
        in_range = fits_money_type("refund_amount", "restocking_fee")
        latest = ledger.where("is_latest").drop("is_latest")
        updates = latest.where(in_range).selectExpr(
            "return_item_id", "refund_amount", "restocking_fee", "NULL AS fee_rate"
        )
        commit.replace_all(
            {
                "return_items": upsert(
                    shop.return_items, updates, ["return_item_id"]
                ).drop("action"),
                "quarantine/settlements": latest.where(~in_range).selectExpr(
                    "*", "'amount_too_large' AS refusal"
                ),
                "units_restocked": stock.units_per_sku(
                    ledger.where(in_range).where("restocked")
                ),
            }
        )
    return latest


def inventory_update(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply booked sales and restocked returns to the opening stock, and write the updated inventory.

    Every run starts from the opening stock, so no movement is applied twice. The
    `inventory_summary` table records how many SKUs had a net stock change.
    """
    shop = open_shop(spark, source)
    restocked = orders.with_returned_sku(
        shop.return_items.where("restocked"), shop.order_items
    )
    with open_store(spark, target).commit("inventory") as commit:
        inventory = commit.replace(
            "inventory",
            stock.compute_closing_stock(shop.variants, shop.order_items, restocked),
        )
        summary = inventory.selectExpr(
            "count(*) AS n_skus", "count_if(qty_sold != qty_restocked) AS n_skus_moved"
        )
        commit.replace("inventory_summary", summary)
    return inventory


def shop_full_run(
    spark: SparkSession, source: Source, target: str | None = None, run_id: str = "full"
) -> DataFrame:
    """Book orders, settle returns, update stock and verify the result; return each table's row count and control total.

    Each stage is a single commit. Restarting an unverified run with the same `run_id` skips its
    completed stages. Any other run executes all stages from scratch.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    completed_stages = set(
        takewhile(
            lambda label: not label.endswith("-verified"), reversed(store.labels())
        )
    )

    if f"{run_id}-orders" not in completed_stages:
        with store.commit(f"{run_id}-orders") as commit:
            booked_tables = BookingPipeline(shop).tables()
            commit.replace_all(
                {
                    name: df
                    for name, df in booked_tables.items()
                    if name not in FOREIGN_KEYS
                }
            )
            commit.replace_all({name: booked_tables[name] for name in FOREIGN_KEYS})
    if f"{run_id}-returns" not in completed_stages:
        with store.commit(f"{run_id}-returns") as commit:
            commit.replace(
                "return_items",
                orders.settle_returns(
                    shop.return_items, shop.order_items, shop.variants
                ),
            )
    if f"{run_id}-stock" not in completed_stages:
        with store.commit(f"{run_id}-stock") as commit:
            restocked = store.read("return_items").where("restocked")
            commit.replace(
                "inventory",
                stock.compute_closing_stock(
                    shop.variants, store.read("order_items"), restocked
                ),
            )

    with store.commit(f"{run_id}-verified"):
        stored_tables = run_concurrently(spark, store.read, CONTROL_TOTALS)
        verify_booking(stored_tables)
    metrics = {
        name: stored_tables[name].selectExpr(
            "1L AS n_rows", f"CAST({total_expr} AS decimal(24,2)) AS control_total"
        )
        for name, total_expr in CONTROL_TOTALS.items()
    }
    return sum_by_part(metrics, "table_name").withColumn(
        "control_total", expr("CAST(control_total AS decimal(24,2))")
    )


def verify_booking(tables: dict[str, DataFrame]) -> None:
    """Raise if a booked row violates a foreign key, or if an order's amounts, lines and payments do not reconcile."""
    orphans = [
        tables[child]
        .join(tables[parent], key, "anti")
        .selectExpr(f"'{child} without {parent}' AS problem", f"{key} AS id")
        for child, (parent, key) in FOREIGN_KEYS.items()
    ]
    amounts = union_all(
        [
            tables["order_items"].selectExpr(
                "order_id", "unit_price * quantity AS line_amount"
            ),
            tables["payment_transactions"].select("order_id", "amount"),
        ]
    )
    totals = amounts.groupBy("order_id").agg(
        expr("sum(line_amount) AS lines_amount"), expr("sum(amount) AS paid")
    )
    unbalanced = (
        tables["orders"]
        .join(totals, "order_id", "left")
        .where("""NOT (total_amount <=> subtotal_amount + tax_amount + shipping_fee
                AND subtotal_amount <=> lines_amount AND total_amount <=> paid)""")
    )
    violations = union_all(
        [
            *orphans,
            unbalanced.selectExpr(
                "'amounts do not add up' AS problem", "order_id AS id"
            ),
        ]
    )
    fail_on_rows(violations, "The booked tables are inconsistent")
