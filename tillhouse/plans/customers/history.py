"""Customer history tables, partitioned for single-user lookups without a full scan.

Order lines, payments and returns have no user column, so each is stored with its order's `owner_id`.
This puts a user's rows in a single partition of each table. Files within a partition are sorted by
owner, so Parquet statistics and Bloom filters can prune the other row groups.
"""

from collections import Counter
from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from tillhouse.operators.relational import (
    single_row_df,
    sum_by_part,
    union_all,
    filter_new_rows,
    filter_to_key_range,
)
from tillhouse.plans.customers.activity import last_viewed, search_terms_by_daypart
from tillhouse.plans.customers.purchases import (
    avg_days_between_orders,
    order_history,
    returned_items,
)
from tillhouse.plans.loading.order_sync import VERSIONS_TABLE
from tillhouse.session import run_concurrently
from tillhouse.sources.arrivals import Arrivals
from tillhouse.sources.keyed import Layout
from tillhouse.sources.schema import (
    EVENTS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURN_ITEMS,
    Table,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import Commit, Store, open_store

BUILD_LABEL = "customers"
APPEND_LABEL = "history_append"
OWNER_COLUMN = "owner_id"
# Copies of the few order lines referenced by another owner's return, stored under the return's owner.
CROSS_OWNER_LINES_TABLE = "borrowed_order_items"
ROWS_PER_PARTITION = 4_000_000
MAX_PARTITIONS = 16_384
MAX_FOLDERS = 16
ROW_GROUP_BYTES = 8 << 20

# Maps each history table to the expression summed for its control total.
CONTROL_TOTALS = {
    EVENTS: "int(event_type = 'view')",
    ORDERS: "total_amount",
    ORDER_ITEMS: "quantity",
    PAYMENTS: "amount",
    RETURN_ITEMS: "refund_amount",
}
REPORTS = (
    order_history,
    returned_items,
    avg_days_between_orders,
    last_viewed,
    search_terms_by_daypart,
)


def customer_history_store(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Rebuild the full customer history in one commit and return summary statistics per table and owner.

    No rows are rejected: rows with an unknown order and events without a user get a null owner. Each
    table gets one partition per `rows_per_partition` rows, regardless of the number of users.
    """
    shop = open_shop(spark, source)
    owners = shop.orders.selectExpr("order_id", f"user_id AS {OWNER_COLUMN}")
    with open_store(spark, target).commit(BUILD_LABEL) as commit:

        def write_partitioned(name: str, df: DataFrame, n_rows: int) -> DataFrame:
            layout = Layout(
                OWNER_COLUMN,
                min(max(ceil(n_rows / rows_per_partition), 1), MAX_PARTITIONS),
            )
            return commit.replace(
                name, layout.arrange(df), options=parquet_write_options(row_group_bytes)
            )

        def rebuild_table(table: Table) -> DataFrame:
            df = shop.table(table.name)
            return write_partitioned(
                table.name, _with_owner(table, df, owners), df.count()
            )

        stored = run_concurrently(spark, rebuild_table, CONTROL_TOTALS)
        write_partitioned(
            CROSS_OWNER_LINES_TABLE,
            _find_cross_owner_lines(stored[ORDER_ITEMS], stored[RETURN_ITEMS]),
            n_rows=1,
        )
        # Orders have been reset to the source's values, so clear the record of applied exports.
        commit.withdraw(VERSIONS_TABLE)
    return describe_history(spark, commit.store.folder.path)


def append_customer_history(
    spark: SparkSession,
    source: Source,
    target: str,
    max_folders: int = MAX_FOLDERS,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Append new source rows to an existing history in one commit and return the counts per table.

    The source may be a full snapshot or a daily increment. Previously ingested files are skipped, as
    are rows whose ID is already stored, even if they have changed. A line, payment or return that
    arrived before its order is reassigned to its owner once the order arrives. Each run adds a folder
    to a partition, which is compacted once it has `max_folders`; all other files are left untouched.
    The partition count is fixed by the last `customer_history_store` run.
    """
    shop = open_shop(spark, source)
    store = open_history(spark, target)
    stored = read_history_tables(store)
    options = parquet_write_options(row_group_bytes)
    with store.commit(APPEND_LABEL) as commit:
        ingestion = Arrivals(shop, commit, APPEND_LABEL, rebuild=BUILD_LABEL)

        def read_new_rows(table: Table) -> DataFrame:
            df = filter_new_rows(ingestion.take(table), stored[table], table.key)
            return materialize(df.select(*table.columns), "new-history")

        new_rows = run_concurrently(spark, read_new_rows, CONTROL_TOTALS)
        new_owners = new_rows[ORDERS].selectExpr(
            "order_id", f"user_id AS {OWNER_COLUMN}"
        )

        def write_increment(table: Table) -> DataFrame:
            """Write and return a table's new and reassigned rows."""
            layout = Layout.by_hash(OWNER_COLUMN, store, table.name)
            paths = store.paths(table.name)
            folder_counts = Counter(
                path.rpartition("=")[2] for path in paths if layout.divides(path)
            )
            partitions_to_rewrite = {
                partition
                for partition, count in folder_counts.items()
                if count >= max_folders
            }
            owners = new_owners
            reassigned = stored[table].limit(0)
            if "user_id" not in table.columns:
                owners = (
                    filter_to_key_range(stored[ORDERS], new_rows[table], "order_id")
                    .select(*owners.columns)
                    .union(owners)
                )
                null_owner_partitions = layout.partitions_of(
                    single_row_df(spark).selectExpr(f"bigint(NULL) AS {OWNER_COLUMN}")
                )
                orphans = store.read_some(
                    layout.folders(paths, null_owner_partitions), reassigned.schema
                ).where(isnull(OWNER_COLUMN))
                reassigned = (
                    orphans.drop(OWNER_COLUMN)
                    .join(new_owners, "order_id")
                    .select(*reassigned.columns)
                )
                partitions_to_rewrite |= (
                    set() if reassigned.isEmpty() else null_owner_partitions
                )
            folders = layout.folders(paths, partitions_to_rewrite)
            added = _with_owner(table, new_rows[table], owners)
            unchanged = store.read_some(folders, reassigned.schema).join(
                reassigned, table.key, "anti"
            )
            commit.exchange(
                table.name,
                folders,
                layout.arrange(union_all([added, reassigned, unchanged])),
                options,
            )
            return added.withColumn("is_new", lit(True)).union(
                reassigned.withColumn("is_new", lit(False))
            )

        changed_rows = run_concurrently(spark, write_increment, CONTROL_TOTALS)
        refresh_cross_owner_lines(
            commit,
            {table: df.drop("is_new") for table, df in changed_rows.items()},
            options,
        )

    count_exprs = "bigint(is_new) AS n_added", "bigint(NOT is_new) AS n_refiled"
    return sum_by_part(
        {table.name: df.selectExpr(*count_exprs) for table, df in changed_rows.items()},
        "table_name",
    )


def describe_history(spark: SparkSession, history: str) -> DataFrame:
    """Return the row count, ID range and control total for each table and owner in a stored history."""
    combined = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            OWNER_COLUMN,
            f"{table.key} AS id",
            f"{CONTROL_TOTALS[table]} AS n",
        )
        for table, df in read_history_tables(open_history(spark, history)).items()
    )
    return combined.groupBy("table_name", col(OWNER_COLUMN).alias("user_id")).agg(
        expr("count(*) AS n_rows"),
        expr("min(id) AS min_id"),
        expr("max(id) AS max_id"),
        expr("CAST(sum(n) AS decimal(24,2)) AS control_total"),
    )


def open_customer(
    spark: SparkSession, history: str, source: Source, user_id: int
) -> Shop:
    """Return a `Shop` with one user's rows from `history` and the accounts and catalog from `source`."""
    store = open_history(spark, history)
    tables = {table.name: table for table in CONTROL_TOTALS} | {
        CROSS_OWNER_LINES_TABLE: ORDER_ITEMS
    }
    with store.as_only_writer():
        layouts = {name: Layout.by_hash(OWNER_COLUMN, store, name) for name in tables}
        owner_df = single_row_df(spark).select(
            lit(user_id).cast("bigint").alias(OWNER_COLUMN)
        )
        partitions = owner_df.select(
            *(layout.partition.alias(name) for name, layout in layouts.items())
        ).first()
        folders = {
            name: layout.folders(store.paths(name), [partitions[name]])
            for name, layout in layouts.items()
        }
    user_tables = {
        name: store.read_some(folders[name], f"{table.ddl}, {OWNER_COLUMN} bigint")
        .where(col(OWNER_COLUMN) == user_id)
        .drop(OWNER_COLUMN)
        for name, table in tables.items()
    }
    user_tables[ORDER_ITEMS.name] = user_tables[ORDER_ITEMS.name].union(
        user_tables.pop(CROSS_OWNER_LINES_TABLE)
    )
    return open_shop(spark, source).with_tables(**user_tables)


def customer_reports(
    spark: SparkSession, history: str, source: Source, user_id: int
) -> dict[str, DataFrame]:
    """Return one user's five reports, keyed by name, using the data from `open_customer`."""
    shop = open_customer(spark, history, source, user_id)
    return {report.__name__: report(spark, shop, user_id) for report in REPORTS}


def customer_report(
    spark: SparkSession,
    source: Source,
    history: str,
    user_id: int,
    report: str = "order_history",
) -> DataFrame:
    """Return the named report for one user from the history written by `customer_history_store`."""
    reports = customer_reports(spark, history, source, user_id)
    if report not in reports:
        raise ValueError(f"{report} is none of the reports {', '.join(reports)}")
    return reports[report]


def refresh_cross_owner_lines(
    commit: Commit,
    changed_rows: Mapping[Table, DataFrame],
    options: Mapping[str, object],
) -> None:
    """Refresh the cross-owner lines table for the order lines and returns added or reassigned in this commit."""
    store = commit.store
    stored = read_history_tables(commit.store)
    affected_ids = union_all(
        changed_rows[table].select("order_item_id")
        for table in (ORDER_ITEMS, RETURN_ITEMS)
    )
    affected_ids = materialize(affected_ids.distinct(), "touched-lines")

    def get_affected_rows(table: Table) -> DataFrame:
        existing = filter_to_key_range(
            stored[table], affected_ids, "order_item_id"
        ).join(affected_ids, "order_item_id", "semi")
        return changed_rows[table].unionByName(
            existing.join(changed_rows[table], table.key, "anti")
        )

    cross_owner_lines = store.read(
        CROSS_OWNER_LINES_TABLE, stored[ORDER_ITEMS].schema
    ).join(affected_ids, "order_item_id", "anti")
    cross_owner_lines = cross_owner_lines.unionByName(
        _find_cross_owner_lines(
            get_affected_rows(ORDER_ITEMS), get_affected_rows(RETURN_ITEMS)
        )
    )
    commit.replace(
        CROSS_OWNER_LINES_TABLE,
        Layout(OWNER_COLUMN, 1).arrange(cross_owner_lines),
        options=options,
    )


def open_history(spark: SparkSession, history: str) -> Store:
    """Open the store written by `customer_history_store`."""
    store = Store(spark, history)
    if not store.has(CROSS_OWNER_LINES_TABLE):
        raise FileNotFoundError(f"No history of customers in {history}")
    return store


def read_history_tables(store: Store) -> dict[Table, DataFrame]:
    """Read the history tables, including the owner column."""
    with store.as_only_writer():
        return {
            table: store.read(table.name, f"{table.ddl}, {OWNER_COLUMN} bigint")
            for table in CONTROL_TOTALS
        }


def _with_owner(table: Table, df: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the owner column from `user_id` if the table has one, otherwise from the parent order."""
    if "user_id" in table.columns:
        enriched = (df.distinct() if table.redelivered else df).withColumn(
            OWNER_COLUMN, col("user_id")
        )
    else:
        enriched = df.join(owners, "order_id", "left")
    return enriched.select(*table.columns, OWNER_COLUMN)


def _find_cross_owner_lines(lines: DataFrame, returns: DataFrame) -> DataFrame:
    return_owners = returns.select("order_item_id", OWNER_COLUMN).distinct()
    joined = lines.withColumnRenamed(OWNER_COLUMN, "line_owner").join(
        return_owners, "order_item_id"
    )
    return joined.where(f"NOT line_owner <=> {OWNER_COLUMN}").drop("line_owner")


def parquet_write_options(row_group_bytes: int) -> dict[str, object]:
    """Return Parquet write options for small row groups, each with a Bloom filter on the owner column."""
    return {
        "parquet.block.size": row_group_bytes,
        f"parquet.bloom.filter.enabled#{OWNER_COLUMN}": True,
        # Rows take at least 32 bytes, which bounds the NDV. Dictionary-encoded columns get no Bloom filter.
        f"parquet.bloom.filter.expected.ndv#{OWNER_COLUMN}": row_group_bytes // 32,
        f"parquet.enable.dictionary#{OWNER_COLUMN}": False,
    }
