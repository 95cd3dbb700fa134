"""Warehouse loads for date-partitioned history and referentially consistent snapshots."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tillhouse.functions.utc import utc_date
from tillhouse.operators.relational import union_all, filter_new_rows
from tillhouse.plans.quality.checks import check_orphans
from tillhouse.session import run_concurrently
from tillhouse.sources import schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import (
    PARTITION_DATE_COLUMNS,
    Shop,
    Source,
    apply_warehouse_layout,
    open_shop,
)
from tillhouse.sources.store import Store, open_store


def daily_history_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append a batch's new events and orders, partitioned by UTC date, and return statistics for every stored day.

    No rows are rejected, and undated rows go to the null partition. Rows whose id already exists are
    skipped and existing files are never modified, so batches can be replayed or arrive out of order.
    """
    warehouse = open_store(spark, target)
    add_to_history(open_shop(spark, source), warehouse, PARTITION_DATE_COLUMNS)
    history = union_all(
        warehouse.read(name, schema.TABLES[name].ddl).selectExpr(
            f"'{name}' AS table_name",
            f"{schema.TABLES[name].key} AS id",
            "user_id",
            f"{time_col} AS at",
        )
        for name, time_col in PARTITION_DATE_COLUMNS.items()
    )
    return history.groupBy("table_name", utc_date("at").alias("stored_day")).agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT user_id) AS n_users"),
        expr("min(id) AS min_id"),
        expr("max(id) AS max_id"),
        expr("min(at) AS first_at"),
        expr("max(at) AS last_at"),
    )


def add_to_history(shop: Shop, warehouse: Store, table_names: Iterable[str]) -> None:
    """Append rows with new ids to the given tables, partitioned by date, in a single commit."""
    with warehouse.commit("history") as commit:

        def append_new_rows(name: str) -> None:
            table, df = schema.TABLES[name], shop.table(name)
            new_df = (
                filter_new_rows(df, warehouse.read(name, table.ddl), table.key)
                if warehouse.has(name)
                else df
            )
            commit.append(name, apply_warehouse_layout(new_df.distinct(), name))

        run_concurrently(shop.spark, append_new_rows, table_names)


def consistent_snapshot_run(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a snapshot that satisfies every foreign key to `target`, and list the quarantined rows.

    A row is quarantined if it references a missing parent (`depth` 1) or a quarantined parent (the
    parent's depth plus one). `check_name` identifies the foreign key with the lowest depth. The snapshot
    is committed atomically, and only after the written rows pass the orphan check.
    """
    shop = open_shop(spark, source)
    valid_dfs = {}
    orphan_dfs = {}
    with open_store(spark, target).commit("snapshot") as commit:

        def snapshot_table(name: str) -> None:
            table = schema.TABLES[name]
            source_df = shop.table(name)
            df = source_df.distinct() if table.redelivered else source_df
            if table.parents:
                orphan_dfs[name] = materialize(
                    _find_orphans(source_df, table, valid_dfs, orphan_dfs), "orphans"
                )
                commit.replace(
                    f"quarantine/{name}", df.join(orphan_dfs[name], table.key)
                )
                df = df.join(orphan_dfs[name], table.key, "anti")
            valid_dfs[name] = commit.replace(name, apply_warehouse_layout(df, name))

        for generation in schema.iter_topological_generations():
            run_concurrently(spark, snapshot_table, generation)
        check_orphans(spark, Shop.of(spark, **valid_dfs), strict=True)

    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"string({df.columns[0]}) AS row_key",
            "depth",
            "check_name",
        )
        for name, df in orphan_dfs.items()
    )


def _find_orphans(
    df: DataFrame,
    table: schema.Table,
    valid_dfs: dict[str, DataFrame],
    orphan_dfs: dict[str, DataFrame],
) -> DataFrame:
    """Return the key, `depth` and `check_name` of each row that references a missing or quarantined parent."""
    violations = []
    for name, field, value_expr in table.all_fields():
        if field.parent:
            unmatched_df = (
                df.selectExpr(table.key, value_expr)
                .dropna()
                .join(valid_dfs[field.parent], field.name, "anti")
            )
            if field.parent in orphan_dfs:
                unmatched_df = unmatched_df.join(
                    orphan_dfs[field.parent], field.name, "left"
                )
            depth_expr = "coalesce(depth, 0) + 1" if field.parent in orphan_dfs else "1"
            violations.append(
                unmatched_df.selectExpr(
                    table.key, f"{depth_expr} AS depth", f"'{name}' AS check_name"
                )
            )
    cause = F.min(struct("depth", "check_name")).alias("cause")
    return (
        union_all(violations).groupBy(table.key).agg(cause).select(table.key, "cause.*")
    )
