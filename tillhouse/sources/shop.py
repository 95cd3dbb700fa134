"""A catalog of the shop's tables, each loaded lazily with its declared schema."""

from collections.abc import Callable, Collection
from functools import cache, partial
from os import PathLike
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.utc import utc_day_start, utc_date
from tillhouse.session import apply_scale_settings
from tillhouse.sources import schema
from tillhouse.sources.documents import COLLECTION, read_as_specs
from tillhouse.sources.store import DAY_PARTITION_COLUMN, Store, create_empty_df

BATCH_BYTES_KEY = "spark.tillhouse.batchBytes"
DEFAULT_BATCH_BYTES = 8 * 2**30

# Maps each day-partitioned warehouse table to the timestamp column that determines its partition.
PARTITION_DATE_COLUMNS = {
    schema.EVENTS.name: "created_at",
    schema.ORDERS.name: "order_date",
}

# The columns that queries most often filter each table by.
FILE_SORT_COLUMNS = {
    schema.EVENTS.name: ("event_type", "user_id"),
    schema.ORDERS.name: ("user_id",),
    schema.CARTS.name: ("created_at",),
}

FILE_VERSIONS_SCHEMA = "path string, length bigint, modified_at timestamp"

_READABLE_TABLES = {
    **schema.TABLES,
    schema.POSTED_SESSIONS.name: schema.POSTED_SESSIONS,
}


def _table_property(table: schema.Table) -> property:
    return property(lambda shop: shop.table(table.name), doc=f"The {table.name} table.")


class Shop:
    """A table catalog backed by a reader function. Every batch job accepts a Shop as its source.

    `whole_files` names the tables that consist of exactly the rows in their Parquet files. For these,
    incremental jobs can skip files that they have already processed.
    """

    users = _table_property(schema.USERS)
    sessions = _table_property(schema.SESSIONS)
    products = _table_property(schema.PRODUCTS)
    variants = _table_property(schema.VARIANTS)
    specs = _table_property(schema.SPECS)
    carts = _table_property(schema.CARTS)
    orders = _table_property(schema.ORDERS)
    order_items = _table_property(schema.ORDER_ITEMS)
    payments = _table_property(schema.PAYMENTS)
    return_items = _table_property(schema.RETURN_ITEMS)
    events = _table_property(schema.EVENTS)
    incoming_rows = _table_property(schema.INCOMING_ROWS)
    deliveries = _table_property(schema.STOCK_DELIVERIES)
    order_exports = _table_property(schema.ORDER_EXPORTS)
    posted_sessions = _table_property(schema.POSTED_SESSIONS)

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        read_days: Callable[[str, Column], DataFrame] | None = None,
        whole_files: Collection[str] = (),
    ):
        apply_scale_settings(spark)
        self.spark = spark
        self.table = cache(read)
        self.whole_files = frozenset(whole_files)
        self._read_days = read_days or (lambda name, _: self.table(name))

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Shop":
        """Create a Shop from the given DataFrames. Omitted tables are empty."""
        return cls(
            spark,
            lambda name: (
                tables[name]
                if name in tables
                else create_empty_df(spark, _READABLE_TABLES[name].ddl)
            ),
        )

    def with_tables(self, **tables: DataFrame) -> "Shop":
        """Return a copy of this Shop with the given tables replaced."""
        return Shop(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
            lambda name, days: (
                tables[name] if name in tables else self._read_days(name, days)
            ),
            self.whole_files - tables.keys(),
        )

    def on_days(self, name: str, start_date: str, end_date: str) -> DataFrame:
        """Read events or orders in an inclusive UTC date range, given as SQL. Warehouse reads use partition pruning."""
        df = self._read_days(
            name, expr(f"{DAY_PARTITION_COLUMN} BETWEEN {start_date} AND {end_date}")
        )
        timestamp_col = col(PARTITION_DATE_COLUMNS[name])
        return df.where(
            (timestamp_col >= utc_day_start(start_date))
            & (timestamp_col < utc_day_start(f"date_add({end_date}, 1)"))
        )

    def unread(
        self, name: str, processed_files_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows from a table's new or modified files, and its current file listing (`FILE_VERSIONS_SCHEMA`).

        A table that is not in `whole_files` is returned in full, with `processed_files_df` unchanged.
        """
        df = self.table(name)
        if name not in self.whole_files or not (paths := df.inputFiles()):
            return df, processed_files_df
        listing_df = self.spark.read.load(list(map(unquote, paths)), "binaryFile")
        files_df = listing_df.selectExpr(
            "path", "length", "modificationTime AS modified_at"
        )
        # Collecting is safe: Spark already holds all of a scan's file paths on the driver.
        new_paths = [
            row.path
            for row in files_df.join(
                processed_files_df, files_df.columns, "anti"
            ).collect()
        ]
        return (
            self.spark.read.schema(df.schema).parquet(*new_paths)
            if new_paths
            else df.limit(0)
        ), files_df

    @property
    def sku_products(self) -> DataFrame:
        """The mapping from `sku` to `product_id`."""
        return self.variants.select("sku", "product_id")


Source = str | PathLike | Shop


def read_table(spark: SparkSession, folder: str | PathLike, name: str) -> DataFrame:
    """Read the export `folder/NAME.parquet`, a file or a folder of files, with its declared schema."""
    return spark.read.schema(schema.TABLES[name].ddl).parquet(
        f"{folder}/{name}.parquet"
    )


def stream_table(spark: SparkSession, folder: str | PathLike, name: str) -> DataFrame:
    """Read an export as a streaming file source. A backlog is processed in size-limited micro-batches."""
    apply_scale_settings(spark)
    batch_bytes = spark.conf.get(BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(schema.TABLES[name].ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def apply_warehouse_layout(df: DataFrame, name: str) -> DataFrame:
    """Apply a table's day partitioning and file sort order, so that data skipping replaces the database's indexes.

    Rebalancing keeps the file count per day low and splits skewed days across several tasks.
    """
    if name in PARTITION_DATE_COLUMNS:
        rebalanced_df = df.withColumn(
            DAY_PARTITION_COLUMN, utc_date(PARTITION_DATE_COLUMNS[name])
        ).hint("rebalance", DAY_PARTITION_COLUMN)
        return rebalanced_df.sortWithinPartitions(
            DAY_PARTITION_COLUMN, *FILE_SORT_COLUMNS[name]
        )
    return (
        df.sortWithinPartitions(*FILE_SORT_COLUMNS[name])
        if name in FILE_SORT_COLUMNS
        else df
    )


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Open a Shop from a folder of exports or from a warehouse written by one of the load jobs."""
    if isinstance(source, Shop):
        return source
    warehouse = Store(spark, source)
    if warehouse.exists():
        read = partial(_read_from_warehouse, warehouse)
        return Shop(
            spark, read, read, [table.name for table in schema.RELATIONAL_TABLES]
        )
    return Shop(
        spark, partial(_read_from_exports, spark, source), whole_files=schema.TABLES
    )


def _read_from_exports(
    spark: SparkSession, folder: str | PathLike, name: str
) -> DataFrame:
    return (
        read_table(spark, folder, name)
        if name in schema.TABLES
        else create_empty_df(spark, _READABLE_TABLES[name].ddl)
    )


def _read_from_warehouse(
    warehouse: Store, name: str, days: Column | None = None
) -> DataFrame:
    table = _READABLE_TABLES[name]
    if table is schema.SPECS and warehouse.has(COLLECTION):
        return read_as_specs(warehouse)
    read = (
        warehouse.read_or_empty
        if table in (*schema.FEED_TABLES, schema.POSTED_SESSIONS)
        else warehouse.read
    )
    return read(name, table.ddl, days=days)
