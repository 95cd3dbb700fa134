"""Incremental upserts of order exports into the warehouse's date-partitioned history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, collect_set, expr, lit

from tillhouse.defaults import EXPORT_CUTOFF
from tillhouse.functions.utc import timestamp_literal, utc_date
from tillhouse.operators.ordered import first_per_group
from tillhouse.operators.relational import filter_to_key_range
from tillhouse.plans.loading.history import add_to_history
from tillhouse.sources.keyed import KeyedTable, Layout
from tillhouse.sources.schema import ORDERS
from tillhouse.sources.scratch import materialize_with_aggregate
from tillhouse.sources.shop import Shop, Source, apply_warehouse_layout, open_shop
from tillhouse.sources.store import DAY_PARTITION_COLUMN, Commit, Store, open_store

VERSIONS_TABLE = "order_versions"

_VERSIONS_SCHEMA = "order_id bigint, exported_at timestamp, export_id bigint"
# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def apply_order_exports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Upsert each order's latest export into the table written by `daily_history_load`, and return all orders.

    With `cutoff`, only exports that arrived before it are applied. The latest export is chosen by export
    time (nulls count as oldest), then by highest id. It replaces the whole order or inserts it.
    Applied versions are tracked in `order_versions`, so reruns and late-arriving older exports are no-ops.
    """
    warehouse = open_store(spark, target)
    if (
        pending_exports := latest_unapplied_exports(
            warehouse, arrived_exports(open_shop(spark, source), cutoff)
        )
    ) is not None:
        with warehouse.commit("order-sync") as commit:
            replace_orders(commit, mark_exports_applied(commit, pending_exports))
    return stored_orders(warehouse)


def order_status_sync(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = EXPORT_CUTOFF,
) -> DataFrame:
    """Load orders partitioned by date, then apply exports: first those that arrived before `cutoff`, then all."""
    shop = open_shop(spark, source)
    warehouse = open_store(spark, target)
    add_to_history(shop, warehouse, [ORDERS.name])
    apply_order_exports(spark, shop, warehouse.folder.path, cutoff)
    return apply_order_exports(spark, shop, warehouse.folder.path)


def arrived_exports(shop: Shop, cutoff: datetime | None) -> DataFrame:
    """Return the exports that arrived before `cutoff`, or all exports if it is None."""
    return (
        shop.order_exports.where(col("arrived_at") < timestamp_literal(cutoff))
        if cutoff
        else shop.order_exports
    )


def latest_unapplied_exports(store: Store, exports: DataFrame) -> DataFrame | None:
    """Return each order's latest export if it is newer than the applied version, or None if no export qualifies."""
    applied_versions = (
        _versions(store)
        .near(exports)
        .selectExpr("order_id", "struct(exported_at, export_id) AS applied")
    )
    pending_exports = (
        first_per_group(
            exports, ["order_id"], "exported_at DESC NULLS LAST, export_id DESC"
        )
        .join(applied_versions, "order_id", "left")
        .where("applied IS NULL OR struct(exported_at, export_id) > applied")
    )
    pending_exports, n_pending = materialize_with_aggregate(
        pending_exports, "winning-exports", "count(*)"
    )
    return pending_exports if n_pending else None


def mark_exports_applied(commit: Commit, exports: DataFrame) -> DataFrame:
    """Record exports from `latest_unapplied_exports` as applied in this commit, and return them as order rows."""
    _versions(commit.store).replace_keys(
        commit, exports, exports.select("order_id", "exported_at", "export_id")
    )
    return exports.select(*ORDERS.columns)


def replace_orders(commit: Commit, orders: DataFrame) -> None:
    """Upsert whole orders, rewriting only their previous and new date partitions."""
    warehouse = commit.store
    existing_df = filter_to_key_range(
        warehouse.read_or_empty(ORDERS.name, ORDERS.ddl), orders, "order_id"
    )
    order_dates = (
        existing_df.join(orders, "order_id", "semi")
        .select("order_date")
        .union(orders.select("order_date"))
    )
    affected_days = set(
        order_dates.agg(
            collect_set(
                coalesce(utc_date("order_date").cast("string"), lit(_NULL_PARTITION))
            )
        ).first()[0]
    )
    # Always include paths that are not partitioned by date, since they may hold orders from any day.
    affected_paths = [
        path
        for path in warehouse.partitions(ORDERS.name)
        if path.partition(f"/{DAY_PARTITION_COLUMN}=")[2] in affected_days | {""}
    ]
    unchanged_df = warehouse.read_some(affected_paths, ORDERS.ddl).join(
        orders, "order_id", "anti"
    )
    commit.exchange(
        ORDERS.name,
        affected_paths,
        apply_warehouse_layout(unchanged_df.unionByName(orders), ORDERS.name),
    )


def stored_orders(warehouse: Store) -> DataFrame:
    """Return all orders with their partition date, last applied export id and a shipment summary."""
    orders = warehouse.read_or_empty(ORDERS.name, ORDERS.ddl)
    return orders.join(
        warehouse.read_or_empty(VERSIONS_TABLE, _VERSIONS_SCHEMA), "order_id", "left"
    ).select(
        "order_id",
        utc_date("order_date").alias("stored_day"),
        col("export_id").alias("last_export_id"),
        *ORDERS.without("order_id", "shipments").columns,
        expr("coalesce(array_size(shipments), 0) AS n_shipments"),
        array_max("shipments.delivered_at").alias("last_delivered_at"),
    )


def _versions(store: Store) -> KeyedTable:
    return KeyedTable(
        store, VERSIONS_TABLE, _VERSIONS_SCHEMA, Layout.by_range("order_id")
    )
