"""The order book: orders, order lines, payments and returns, co-bucketed by `order_id`.

Joins between these tables are the largest in the reports. Bucketing incurs that shuffle once, at load time.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.relational import filter_new_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.buckets import Buckets
from tillhouse.sources.schema import ORDER_ITEMS, ORDERS, PAYMENTS, RETURN_ITEMS, Table
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import Store, open_store

BOOK_TABLES = (ORDERS, ORDER_ITEMS, PAYMENTS, RETURN_ITEMS)
LINES_PER_BUCKET = 4_000_000
# Each load adds a file to every bucket, so after this many loads the next one compacts the files.
MAX_LOADS = 16


def order_book_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Append new orders, order lines, payments and returns to the bucketed tables, and return per-order totals.

    Rows whose id already exists are skipped, so batches can be replayed. The first load derives the bucket count
    from its number of order lines, and later loads reuse it. A different `buckets` value rebuckets the tables.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    load_paths = store.paths(ORDERS.name)
    existing_layout = Buckets.of_folder(load_paths[0]) if load_paths else None
    if not (buckets or existing_layout):
        buckets = max(
            ceil(shop.order_items.count() / LINES_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
    layout = Buckets("order_id", buckets) if buckets else existing_layout

    with store.commit("book") as commit:

        def load_table(table: Table) -> None:
            existing_df = store.read_or_empty(table.name, table.ddl)
            new_df = (
                filter_new_rows(shop.table(table.name), existing_df, table.key)
                if load_paths
                else shop.table(table.name)
            )
            if layout == existing_layout and len(load_paths) < MAX_LOADS:
                commit.append_in_buckets(table.name, new_df, layout)
            else:
                commit.replace_in_buckets(
                    table.name, existing_df.unionByName(new_df), layout
                )

        run_concurrently(spark, load_table, BOOK_TABLES)
    return order_totals(open_order_book(spark, store.folder.path, shop))


def open_order_book(spark: SparkSession, book_path: str, source: Source) -> Shop:
    """Open the shop in `source` with the four bucketed tables substituted in, so jobs join them without a shuffle."""
    store = Store(spark, book_path)
    return open_shop(spark, source).with_tables(
        **{table.name: store.read(table.name, table.ddl) for table in BOOK_TABLES}
    )


def order_totals(shop: Shop) -> DataFrame:
    """Return each order's total amount, line count, ordered and returned units, and captured payment amount."""
    line_totals = shop.order_items.groupBy("order_id").agg(
        expr("count(*) AS n_lines"), expr("sum(quantity) AS units")
    )
    captured_totals = (
        shop.payments.where("status = 'captured'")
        .groupBy("order_id")
        .agg(expr("sum(amount) AS amount"))
    )
    return_totals = shop.return_items.groupBy("order_id").agg(
        expr("sum(quantity) AS returned_units")
    )
    return (
        shop.orders.join(line_totals, "order_id", "left")
        .join(captured_totals, "order_id", "left")
        .join(return_totals, "order_id", "left")
        .selectExpr(
            "order_id",
            "total_amount",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("n_lines", "units", "returned_units")
            ),
            "coalesce(amount, 0) AS captured_amount",
        )
    )
