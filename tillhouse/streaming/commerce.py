"""Streaming jobs for orders, payments and catalogue changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.utc import add_seconds
from tillhouse.operators import changes
from tillhouse.operators.relational import union_all
from tillhouse.sources.keyed import Layout
from tillhouse.sources.schema import INCOMING_ROWS, ORDER_ITEMS, ORDERS, PAYMENTS
from tillhouse.sources.shop import open_shop, stream_table
from tillhouse.sources.store import Commit, open_store
from tillhouse.streaming.runner import StreamJob, build_aggregate_job
from tillhouse.streaming.tables import Journal, MergedTable, UpsertTable

_PAYMENT_MATCHES_SCHEMA = """order_id bigint, order_date timestamp, total_amount decimal(10,2), n_payments bigint,
                      paid_amount decimal(20,2), first_paid_at timestamp, overdue boolean"""
_LIVE_VARIANTS_SCHEMA = """sku string, product_id bigint, price decimal(10,2), currency string, status string,
                    row_id bigint, sent_at timestamp"""


def stream_low_stock(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    threshold: int = 5,
) -> DataFrame:
    """Subtract incoming order lines from stock and return active variants with fewer than `threshold` units left.

    The stored table uses an `is_low` flag instead of holding only low-stock variants, because an
    order line with a negative quantity can move a variant out of low stock again.
    """
    stock_df = open_shop(spark, source).variants.where(
        "status = 'active' AND qty_available IS NOT NULL"
    )
    sales_df = (
        stream_table(spark, source, ORDER_ITEMS.name)
        .groupBy("sku")
        .agg(expr("sum(quantity) AS qty_sold"))
    )
    levels_df = (
        sales_df.join(stock_df, "sku")
        .selectExpr(
            "sku",
            "qty_sold",
            "greatest(qty_available - qty_sold, 0) AS qty_left",
            "greatest(qty_sold - qty_available, 0) AS shortfall",
        )
        .selectExpr("*", f"qty_left < {int(threshold)} AS is_low")
    )
    result_df = build_aggregate_job(
        "low_stock", levels_df, ["sku"], open_store(spark, target), checkpoint
    ).run(every)
    return result_df.where("is_low").drop("is_low")


def stream_order_payment_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    minutes: int = 15,
) -> DataFrame:
    """Match incoming payments to incoming orders and flag orders not paid in full within `minutes`.

    Either side may arrive first, with no limit on the delay. Both are appended to a table that is
    range-partitioned by order ID, and each order affected by a batch is rematched from its partition.
    """
    store = open_store(spark, target)
    layout = Layout.by_range("order_id")
    matches_table = UpsertTable(
        store, "payment_matches", _PAYMENT_MATCHES_SCHEMA, ["order_id"], layout
    )
    orders_df = stream_table(spark, source, ORDERS.name).where("order_date IS NOT NULL")
    payments_df = stream_table(spark, source, PAYMENTS.name).where(
        "status != 'declined' AND created_at IS NOT NULL"
    )
    combined_df = union_all(
        [
            orders_df.select("order_id", "order_date", "total_amount"),
            payments_df.selectExpr("order_id", "created_at AS paid_at", "amount"),
        ]
    )
    history_table = Journal(store, "orders_and_payments", combined_df.schema, layout)

    def match_batch(batch_df: DataFrame, commit: Commit) -> None:
        history_df = history_table.near(batch_df).join(
            batch_df.select("order_id").distinct(), "order_id", "semi"
        )
        matches_table.upsert(
            commit, match_payments(batch_df.unionByName(history_df), minutes)
        )
        history_table.add(commit, batch_df)

    return StreamJob(
        "payment_matches",
        combined_df,
        store,
        match_batch,
        matches_table.read,
        checkpoint,
    ).run(every)


def match_payments(history_df: DataFrame, minutes: int) -> DataFrame:
    """Return each order with the total paid within `minutes`, given a union of order and payment rows."""
    orders_df = history_df.where("order_date IS NOT NULL").select(
        "order_id", "order_date", "total_amount"
    )
    payments_df = history_df.where("paid_at IS NOT NULL").select(
        "order_id", "paid_at", "amount"
    )
    # AQE can split a skewed key (an order with very many payments) in an inner join, but not in a left join.
    payment_totals_df = (
        payments_df.join(orders_df, "order_id")
        .where(
            col("paid_at").between(
                col("order_date"), add_seconds("order_date", 60 * minutes)
            )
        )
        .groupBy("order_id")
        .agg(
            expr("count(*) AS n"),
            expr("sum(amount) AS amount"),
            expr("min(paid_at) AS first_paid_at"),
        )
    )
    return orders_df.join(payment_totals_df, "order_id", "left").selectExpr(
        *orders_df.columns,
        "coalesce(n, 0) AS n_payments",
        "coalesce(amount, 0) AS paid_amount",
        "first_paid_at",
        "coalesce(amount, 0) < total_amount AS overdue",
    )


def stream_variant_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming variant changes into a stored copy of the catalogue and quarantine rejected rows.

    Each stored row keeps the `sent_at` of its change, so a late-arriving change never overwrites a newer one.
    """
    store = open_store(spark, target)
    rejected_ddl = "row_id bigint, sent_at timestamp, row_json string, error string"
    quarantine = Journal(
        store, "quarantine/live_variants", rejected_ddl, Layout.by_range("row_id")
    )
    variants = MergedTable(
        store,
        "live_variants",
        _LIVE_VARIANTS_SCHEMA,
        lambda df: changes.latest_changes(df, "sku"),
    )
    if not store.has(variants.name):
        with store.commit("seed") as commit:
            seed_df = open_shop(spark, source).variants.select(
                "sku", *changes.VARIANT_VALUE_COLUMNS
            )
            variants.add(
                commit,
                seed_df.selectExpr(
                    "*", "bigint(NULL) AS row_id", "timestamp(NULL) AS sent_at"
                ),
            )

    def upsert_batch(batch_df: DataFrame, commit: Commit) -> None:
        validated_df = changes.variant_rows(batch_df)
        variants.add(
            commit, changes.latest_changes(changes.accepted_rows(validated_df), "sku")
        )
        rejected_df = changes.rejected_rows(validated_df)
        quarantine.add(
            commit, rejected_df.join(quarantine.near(batch_df), "row_id", "anti")
        )

    incoming_df = stream_table(spark, source, INCOMING_ROWS.name)
    result_df = StreamJob(
        variants.name, incoming_df, store, upsert_batch, variants.read, checkpoint
    ).run(every)
    return result_df.drop("sent_at").withColumnRenamed("row_id", "last_row_id")
