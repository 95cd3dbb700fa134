"""Post refunds for received returns to the shop tables that the reports read."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, struct, when

from tillhouse.defaults import RUN_TIME
from tillhouse.functions.utc import timestamp_literal
from tillhouse.operators import orders
from tillhouse.operators.merge import update
from tillhouse.operators.relational import join_summary, filter_to_key_range
from tillhouse.operators.rules import fits_money_type
from tillhouse.plans.loading.order_sync import replace_orders
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import KeyedTable, Layout
from tillhouse.sources.schema import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURN_ITEMS,
    VARIANTS,
    Table,
)
from tillhouse.sources.scratch import materialize, materialize_with_aggregate
from tillhouse.sources.shop import Shop, Source, apply_warehouse_layout, open_shop
from tillhouse.sources.store import Commit, open_store

REFUND_QUARANTINE = "quarantine/refunds"

_AMOUNT_COLUMNS = ("refund_amount", "restocking_fee")


def refund_posting_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Refund received returns, update their order and payment statuses, and return the refunded lines.

    Amounts for unsettled lines are computed as in `returns_settlement`. An order and its captured
    payments are marked refunded once every unit of every line is refunded, and partially refunded
    otherwise. If any line is invalid, the entire return keeps its received status and is quarantined.

    These tables, the order lines and the catalogue are written to the `target` warehouse in a single
    commit. A later run can use it as its source without refunding anything twice. An in-place run
    rewrites only the affected date partitions of orders and ID ranges of return lines and payments.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    pending_lines = materialize(_pending_refund_lines(shop), "due-returns")
    rejected_returns = (
        pending_lines.where("refusal IS NOT NULL")
        .groupBy("return_id")
        .agg(expr("min(refusal) AS refusal"))
    )
    accepted_lines = materialize(
        pending_lines.join(rejected_returns, "return_id", "anti"), "refunds"
    )
    statuses = materialize(_order_statuses(shop, accepted_lines), "order-statuses")

    refunds = accepted_lines.selectExpr(
        "return_item_id", *_AMOUNT_COLUMNS, "'refunded' AS status", "NULL AS fee_rate"
    )
    payments = shop.payments.where("status IN ('captured', 'partially_refunded')").join(
        statuses, "order_id"
    )
    payments = payments.where("status != order_status").selectExpr(
        "payment_txn_id", "order_status AS status"
    )
    updates = {
        RETURN_ITEMS: refunds.withColumn("updated_at", timestamp_literal(now)),
        ORDERS: statuses.withColumnRenamed("order_status", "status"),
        PAYMENTS: payments.withColumn("updated_at", timestamp_literal(now)),
    }
    tables = {
        REFUND_QUARANTINE: join_summary(
            pending_lines.drop("refusal"), rejected_returns, ["return_id"]
        )
    }
    with store.commit("refunds") as commit:
        if str(source).rstrip("/") == store.folder.path:
            run_concurrently(
                spark,
                lambda table: _update_in_place(commit, table, updates[table]),
                updates,
            )
        else:
            tables |= {
                table.name: _copy_with_updates(shop, table, df)
                for table, df in updates.items()
            }
            tables |= {
                table.name: shop.table(table.name)
                for table in (ORDER_ITEMS, VARIANTS, PRODUCTS)
            }
        commit.replace_all(tables)

    stored_tables = {table.name: store.read(table.name, table.ddl) for table in updates}
    payment_counts = (
        stored_tables[PAYMENTS.name]
        .join(statuses, "order_id", "semi")
        .groupBy("order_id", "status")
        .count()
    )
    return (
        stored_tables[RETURN_ITEMS.name]
        .join(accepted_lines, "return_item_id", "semi")
        .drop("status")
        .join(stored_tables[ORDERS.name], "order_id")
        .join(payment_counts, ["order_id", "status"], "left")
        .selectExpr(
            *("return_item_id", "return_id", "order_id", *_AMOUNT_COLUMNS),
            *("status AS order_status", "coalesce(count, 0) AS n_payments"),
        )
    )


def _copy_with_updates(shop: Shop, table: Table, updates: DataFrame) -> DataFrame:
    """Return the full table with `updates` applied, partitioned so that later updates avoid a full rewrite."""
    updated_df = update(shop.table(table.name), updates, table.key)
    return (
        apply_warehouse_layout(updated_df, table.name)
        if table is ORDERS
        else Layout.by_range(table.key).arrange(updated_df)
    )


def _update_in_place(commit: Commit, table: Table, updates: DataFrame) -> None:
    updates, n_updates = materialize_with_aggregate(
        updates, "refund-changes", "count(*)"
    )
    if not n_updates:
        return
    existing_df = filter_to_key_range(
        commit.store.read(table.name, table.ddl), updates, table.key
    ).join(updates, table.key, "semi")
    updated_df = materialize(update(existing_df, updates, table.key), "refunded-rows")
    if table is ORDERS:
        replace_orders(commit, updated_df)
    else:
        KeyedTable(
            commit.store, table.name, table.ddl, Layout.by_range(table.key)
        ).replace_keys(commit, updated_df, updated_df)


def _pending_refund_lines(shop: Shop) -> DataFrame:
    """Select received return lines with their amounts to post and rejection reason (`refusal`, null if valid)."""
    received = shop.return_items.where("status = 'received'")
    settlements = orders.settle_returns(received, shop.order_items, shop.variants)
    rejection_reason = (
        when(isnull("has_order"), "unknown_order")
        .when(isnull("has_line"), "not_a_line_of_the_order")
        .when(~fits_money_type(*_AMOUNT_COLUMNS), "amount_too_large")
    )
    order_lines = shop.order_items.selectExpr(
        "order_id", "order_item_id", "true AS has_line"
    )
    return (
        received.join(
            settlements.select(
                "return_item_id", struct(*_AMOUNT_COLUMNS).alias("settled")
            ),
            "return_item_id",
            "left",
        )
        .withColumns(
            {
                column: coalesce(f"settled.{column}", column)
                for column in _AMOUNT_COLUMNS
            }
        )
        .join(
            shop.orders.selectExpr("order_id", "true AS has_order"), "order_id", "left"
        )
        .join(order_lines, ["order_id", "order_item_id"], "left")
        .withColumn("refusal", rejection_reason)
        .select(
            "return_item_id",
            "return_id",
            "order_id",
            "order_item_id",
            "quantity",
            *_AMOUNT_COLUMNS,
            "refusal",
        )
    )


def _order_statuses(shop: Shop, new_refunds: DataFrame) -> DataFrame:
    """Compute the new `order_status` of each order in `new_refunds`, taking earlier refunds into account."""
    line_keys = ["order_id", "order_item_id"]
    prior_refunds = shop.return_items.where("status = 'refunded'").select(
        *line_keys, "quantity"
    )
    refunded_units = (
        prior_refunds.union(new_refunds.select(*prior_refunds.columns))
        .groupBy(*line_keys)
        .agg(expr("sum(quantity) AS refunded"))
    )
    status_expr = "if(bool_and((refunded >= quantity) IS TRUE), 'refunded', 'partially_refunded') AS order_status"
    order_lines = shop.order_items.join(
        new_refunds.select("order_id").distinct(), "order_id", "semi"
    )
    return (
        order_lines.join(refunded_units, line_keys, "left")
        .groupBy("order_id")
        .agg(expr(status_expr))
    )
