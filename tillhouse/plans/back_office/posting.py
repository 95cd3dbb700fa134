"""Post booked records to the shop tables that the reports read."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, when

from tillhouse.defaults import RUN_TIME
from tillhouse.operators import changes, stock
from tillhouse.operators.merge import conform
from tillhouse.operators.ordered import with_row_number
from tillhouse.operators.relational import union_all
from tillhouse.operators.rules import fits_money_type
from tillhouse.plans.back_office.booking import BookingPipeline
from tillhouse.sources.schema import (
    ADDRESS_FIELDS,
    CARTS,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    POSTED_SESSIONS,
    RELATIONAL_TABLES,
    SPECS,
    USERS,
    VARIANTS,
    Table,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Shop, Source, apply_warehouse_layout, open_shop
from tillhouse.sources.store import open_store


def shop_posting_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Write the shop warehouse to `target` with sign-ups, carts and orders posted; return the posted order lines.

    New rows get consecutive IDs above the highest ID used in the tables, and the posted units are
    deducted from stock. Orders that fail validation are quarantined, and their carts, lines and
    payments are not posted. All tables are overwritten in a single commit, so a rerun assigns the same
    IDs. The warehouse tracks its posted sessions and can be used as the source of a later run.
    """
    shop = open_shop(spark, source)
    posted_sessions = shop.posted_sessions
    booked_tables = BookingPipeline(
        shop.with_tables(
            shop_sessions=shop.sessions.join(posted_sessions, "session_id", "anti")
        )
    ).tables()
    orders = materialize(_validate_orders(booked_tables), "checked-orders")
    rejected_orders = orders.where("refusal IS NOT NULL")
    signups = materialize(
        changes.validate_signups(changes.signups(shop.incoming_rows), shop.users),
        "signups",
    )
    max_ids = _get_max_ids(shop)

    inserts = _assign_ids(booked_tables, orders, max_ids)
    inserts[USERS] = changes.assign_signup_ids(
        changes.accepted_rows(signups), max_ids["user_id"] + 1, 1, now
    )
    tables = {
        table.name: shop.table(table.name) for table in (*RELATIONAL_TABLES, SPECS)
    }
    tables |= {
        table.name: tables[table.name].unionByName(conform(df, table, now))
        for table, df in inserts.items()
    }
    tables[VARIANTS.name] = stock.deduct_sold_stock(shop.variants, inserts[ORDER_ITEMS])
    tables[POSTED_SESSIONS.name] = posted_sessions.union(
        inserts[CARTS].select("session_id")
    )
    tables[f"quarantine/{ORDERS.name}"] = rejected_orders
    tables[f"quarantine/{USERS.name}"] = changes.rejected_rows(signups)
    with open_store(spark, target).commit("posting") as commit:
        stored_tables = commit.replace_all(
            {
                name: apply_warehouse_layout(df, name)
                for name, df in reversed(tables.items())
            }
        )

    def select_new_rows(table: Table, *columns: str) -> DataFrame:
        return (
            stored_tables[table.name]
            .where(col(table.key) > max_ids[table.key])
            .select(table.key, *columns)
        )

    return (
        select_new_rows(ORDER_ITEMS, "sku", "quantity", "order_id")
        .join(select_new_rows(ORDERS, "user_id", "cart_id", "total_amount"), "order_id")
        .join(select_new_rows(PAYMENTS, "order_id"), "order_id")
        .join(select_new_rows(CARTS, "session_id"), "cart_id")
        .join(stored_tables[VARIANTS.name], "sku")
        .select(
            *(
                "order_item_id",
                "sku",
                "quantity",
                "order_id",
                "user_id",
                "cart_id",
                "total_amount",
            ),
            *("session_id", "payment_txn_id", "qty_available"),
        )
    )


def _validate_orders(booked_tables: dict[str, DataFrame]) -> DataFrame:
    """Return each session's order with its `payment`, `shipments` and rejection reason (`refusal`, null if valid)."""
    payments = booked_tables["payment_transactions"].selectExpr(
        "order_id", "struct(* EXCEPT (order_id)) AS payment"
    )
    shipments = booked_tables["shipments"].selectExpr(
        "order_id", "array(struct(* EXCEPT (order_id))) AS shipments"
    )
    rejection_reason = (
        when(
            expr(" OR ".join(f"ship_{name} IS NULL" for name in ADDRESS_FIELDS)),
            "incomplete_address",
        )
        .when(
            expr("payment.payment_type IS NULL OR payment.status IS NULL"),
            "incomplete_payment",
        )
        .when(
            ~fits_money_type(
                *(field.name for field in ORDERS.fields if field.type == MONEY)
            ),
            "amount_too_large",
        )
    )
    enriched_orders = (
        booked_tables["orders"].join(payments, "order_id").join(shipments, "order_id")
    )
    return enriched_orders.withColumn("refusal", rejection_reason).withColumnRenamed(
        "order_id", "session_id"
    )


def _get_max_ids(shop: Shop) -> dict[str, int]:
    """Return the maximum ID for each key column.

    Cart, order, order item and payment IDs include foreign key references, so that a
    newly assigned ID never matches an existing orphaned row.
    """
    key_columns = [table.key for table in (CARTS, ORDERS, ORDER_ITEMS, PAYMENTS)]
    id_dfs = [
        shop.table(table.name).select(key)
        for table in RELATIONAL_TABLES
        for key in key_columns
        if key in table.columns
    ]
    ids = union_all([shop.users.select("user_id"), *id_dfs])
    return (
        ids.selectExpr(*(f"coalesce(max({key}), 0) AS {key}" for key in ids.columns))
        .first()
        .asDict()
    )


def _assign_ids(
    booked_tables: dict[str, DataFrame], orders: DataFrame, max_ids: dict[str, int]
) -> dict[Table, DataFrame]:
    """Assign sequential IDs in session order, and matching foreign keys, to the new carts, orders, lines and payments."""

    def with_sequential_id(df: DataFrame, key: str, *order_by: str) -> DataFrame:
        staged_df = materialize(df, "unnumbered")
        return materialize(
            with_row_number(
                staged_df, [], ["session_id", *order_by], key, max_ids[key] + 1
            ),
            "posted",
        )

    line_expr = "struct(sku, try_cast(quantity AS int) AS quantity, added_at)"
    lines = (
        booked_tables["cart_items"]
        .groupBy("cart_id")
        .agg(expr(f"sort_array(collect_list({line_expr})) AS lines"))
    )
    carts = (
        booked_tables["cart"]
        .join(lines, "cart_id", "left")
        .withColumn("cart_items", coalesce("lines", array()))
    )
    carts = carts.withColumnRenamed("cart_id", "session_id")
    carts = with_sequential_id(
        carts.join(orders.where("refusal IS NOT NULL"), "session_id", "anti"), "cart_id"
    )

    orders = with_sequential_id(
        orders.join(carts.select("session_id", "cart_id"), "session_id"), "order_id"
    )
    items = booked_tables["order_items"].selectExpr(
        "order_id AS session_id", "sku", "quantity"
    )
    items = with_sequential_id(
        items.join(orders.select("session_id", "order_id"), "session_id"),
        "order_item_id",
        "sku",
    )
    payment_id = col("order_id") - max_ids["order_id"] + max_ids["payment_txn_id"]
    return {
        CARTS: carts,
        ORDERS: orders,
        ORDER_ITEMS: items,
        PAYMENTS: orders.select(
            payment_id.alias("payment_txn_id"), "order_id", "payment.*"
        ),
    }
