"""Incremental sync of order exports into the customer history. Cost scales with the affected owners."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from tillhouse.operators.relational import filter_to_key_range
from tillhouse.plans.customers.history import (
    CROSS_OWNER_LINES_TABLE,
    OWNER_COLUMN,
    ROW_GROUP_BYTES,
    customer_history_store,
    describe_history,
    parquet_write_options,
    refresh_cross_owner_lines,
)
from tillhouse.plans.loading.order_sync import (
    arrived_exports,
    latest_unapplied_exports,
    mark_exports_applied,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import Layout
from tillhouse.sources.schema import ORDER_ITEMS, ORDERS, PAYMENTS, RETURN_ITEMS, Table
from tillhouse.sources.scratch import materialize, materialize_with_aggregate
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import Commit, Store, open_store

# The owner a changed row is currently stored under. Null if the row's order was previously unknown.
_PREVIOUS_OWNER_COLUMN = "former_owner_id"


def customer_history_sync(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Upsert each order's latest export into the customer history and return the history's summary statistics.

    If the target has no history, it is first built from the source. Exports are selected as in
    `apply_order_exports`, so stale late-arriving exports and reruns are no-ops. When an order is new or
    changes user, its lines, payments and returns are reassigned to that user in the same commit.
    """
    shop = open_shop(spark, source)
    store = get_or_create_history(shop, target)
    if (
        latest_exports := latest_unapplied_exports(store, arrived_exports(shop, cutoff))
    ) is not None:
        with store.commit("history_sync") as commit:
            refile_orders(commit, mark_exports_applied(commit, latest_exports))
    return describe_history(spark, store.folder.path)


def get_or_create_history(shop: Shop, target: str | None) -> Store:
    """Open the history store at `target`, building it from `shop` if it does not exist."""
    store = open_store(shop.spark, target)
    if not store.has(CROSS_OWNER_LINES_TABLE):
        customer_history_store(shop.spark, shop, store.folder.path)
    return store


def refile_orders(
    commit: Commit, orders: DataFrame, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Upsert full order records, rewriting only the old and new partitions of the affected rows."""
    store = commit.store
    options = parquet_write_options(row_group_bytes)
    orders = orders.withColumn(OWNER_COLUMN, col("user_id"))
    orders = orders.join(_lookup_previous_owners(store, orders), "order_id", "left")
    owner_changed = f"NOT {OWNER_COLUMN} <=> {_PREVIOUS_OWNER_COLUMN}"
    orders, any_owner_changed = materialize_with_aggregate(
        orders, "changed-orders", f"bool_or({owner_changed})"
    )
    _upsert_rows(commit, ORDERS, orders, options)
    if not any_owner_changed:
        return

    owner_changes = orders.where(owner_changed).select(
        "order_id", OWNER_COLUMN, _PREVIOUS_OWNER_COLUMN
    )

    def reassign_child_rows(table: Table) -> DataFrame:
        folders = _find_owner_folders(
            store,
            table,
            owner_changes.select(col(_PREVIOUS_OWNER_COLUMN).alias(OWNER_COLUMN)),
        )
        reassigned = store.read_some(folders, table.ddl).join(owner_changes, "order_id")
        reassigned, n_rows = materialize_with_aggregate(
            reassigned, "moved-history", "count(*)"
        )
        if n_rows:
            _upsert_rows(commit, table, reassigned, options)
        return reassigned.select(*table.columns, OWNER_COLUMN)

    refresh_cross_owner_lines(
        commit,
        run_concurrently(
            store.spark, reassign_child_rows, (ORDER_ITEMS, PAYMENTS, RETURN_ITEMS)
        ),
        options,
    )


def _lookup_previous_owners(store: Store, orders: DataFrame) -> DataFrame:
    """Look up each order's stored owner. Owners rarely change, so other partitions are scanned only on a miss."""
    schema = f"order_id bigint, {OWNER_COLUMN} bigint"
    owner_folders = _find_owner_folders(store, ORDERS, orders)
    matched = materialize(
        store.read_some(owner_folders, schema).join(orders, "order_id", "semi"),
        "former-owners",
    )
    if not (unmatched := orders.join(matched, "order_id", "anti")).isEmpty():
        other_orders = store.read_some(
            sorted(set(store.paths(ORDERS.name)) - set(owner_folders)), schema
        )
        matched = matched.union(
            filter_to_key_range(other_orders, unmatched, "order_id").join(
                unmatched, "order_id", "semi"
            )
        )
    return matched.withColumnRenamed(OWNER_COLUMN, _PREVIOUS_OWNER_COLUMN)


def _upsert_rows(
    commit: Commit, table: Table, updates: DataFrame, options: Mapping[str, object]
) -> None:
    store = commit.store
    folders = _find_owner_folders(
        store,
        table,
        updates.select(
            explode(array(OWNER_COLUMN, _PREVIOUS_OWNER_COLUMN)).alias(OWNER_COLUMN)
        ),
    )
    unchanged = store.read_some(folders, f"{table.ddl}, {OWNER_COLUMN} bigint").join(
        updates, table.key, "anti"
    )
    merged = unchanged.unionByName(updates.drop(_PREVIOUS_OWNER_COLUMN)).select(
        *table.columns, OWNER_COLUMN
    )
    commit.exchange(
        table.name,
        folders,
        Layout.by_hash(OWNER_COLUMN, store, table.name).arrange(merged),
        options,
    )


def _find_owner_folders(store: Store, table: Table, owners: DataFrame) -> list[str]:
    """Return the folders that may contain rows for the given owners. Orders never have a null owner."""
    layout = Layout.by_hash(OWNER_COLUMN, store, table.name)
    partitions = layout.partitions_of(
        owners.dropna(subset=OWNER_COLUMN) if table is ORDERS else owners
    )
    return layout.folders(store.paths(table.name), partitions)
