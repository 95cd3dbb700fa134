"""Post-load validation report."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.relational import count_rows, union_all
from tillhouse.operators.rules import fail_on_rows
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import open_store

# Minimum row counts expected of a complete load.
MIN_ROW_COUNTS = MappingProxyType(
    {"users": 1_000, "products": 5_000, "orders": 100_000, "events": 500_000}
)


def check_volumes(
    spark: SparkSession, source: Source, minimums: Mapping[str, int] = MIN_ROW_COUNTS
) -> DataFrame:
    """Check the counts of users, products, orders and distinct events against their minimums."""
    shop = open_shop(spark, source)
    return _check_row_counts(
        shop, minimums, events=shop.events.select("event_id").distinct()
    )


def _check_row_counts(
    shop: Shop, minimums: Mapping[str, int], **extra_tables: DataFrame
) -> DataFrame:
    if unknown_tables := minimums.keys() - MIN_ROW_COUNTS.keys():
        raise ValueError(
            f"Minimums can be set for {', '.join(MIN_ROW_COUNTS)}, not for {', '.join(unknown_tables)}"
        )
    tables = {
        "users": shop.users,
        "products": shop.products,
        "orders": shop.orders,
        **extra_tables,
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {int(minimum)}L"
        for name, minimum in {**MIN_ROW_COUNTS, **minimums}.items()
    )
    row_counts = count_rows(tables, "table_name").selectExpr(
        "*", f"CASE table_name {when_clauses} END AS minimum"
    )
    return row_counts.selectExpr("*", "n_rows >= minimum AS ok")


def cart_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count stored carts by status."""
    return (
        open_shop(spark, source)
        .carts.groupBy("status")
        .agg(expr("count(*) AS n_carts"))
    )


def event_time_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest event timestamps."""
    return open_shop(spark, source).events.selectExpr(
        "min(created_at) AS min_ts", "max(created_at) AS max_ts"
    )


def shop_validation_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    minimums: Mapping[str, int] = MIN_ROW_COUNTS,
) -> DataFrame:
    """Write and return the full report of orphans, row counts, cart statuses and event times, even if checks fail.

    `minimums` overrides the minimum row counts for users, products, orders and events.
    Use `validate_load` to also raise on failed checks.
    """
    shop = open_shop(spark, source)
    orphans = {
        "orphan_order_items": shop.order_items.join(shop.orders, "order_id", "anti")
    }
    report = union_all(
        [
            count_rows(orphans, "check_name", "observed").selectExpr(
                "*", "observed = 0 AS ok"
            ),
            _check_row_counts(shop, minimums).selectExpr(
                "table_name AS check_name", "n_rows AS observed", "ok"
            ),
            cart_status_counts(spark, shop).selectExpr(
                "coalesce('carts:' || status, 'carts_without_status') AS check_name",
                "n_carts AS observed",
                "true AS ok",
            ),
            _event_checks(shop, minimums.get("events", MIN_ROW_COUNTS["events"])),
        ]
    )
    columns = "check_name", "observed", "observed_at", "ok"
    return open_store(spark, target).replace(
        "validation_report", report.select(*columns)
    )


def _event_checks(shop: Shop, min_events: int) -> DataFrame:
    """Compute the report's four event log rows in a single column-pruned scan."""
    return (
        shop.events.join(
            shop.sessions.selectExpr("session_id", "true AS is_known"),
            "session_id",
            "left",
        )
        .selectExpr(
            "event_id",
            "created_at",
            "session_id IS NOT NULL AND is_known IS NULL AS is_orphan",
        )
        .distinct()
        .selectExpr(
            "count(*) AS n",
            "count_if(is_orphan) AS n_orphans",
            "min(created_at) AS a",
            "max(created_at) AS z",
        )
        .selectExpr(
            f"""stack(4, 'orphan_event_sessions', n_orphans, NULL, n_orphans = 0,
                         'events', n, NULL, n >= {int(min_events)},
                         'first_event', NULL, a, true, 'last_event', NULL, z, true)
                AS (check_name, observed, observed_at, ok)"""
        )
    )


def validate_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    minimums: Mapping[str, int] = MIN_ROW_COUNTS,
) -> DataFrame:
    """Write the post-load validation report, then raise if any check failed."""
    report = shop_validation_run(spark, source, target, minimums)
    fail_on_rows(
        report.where("NOT ok").select("check_name", "observed"), "The load is not valid"
    )
    return report
