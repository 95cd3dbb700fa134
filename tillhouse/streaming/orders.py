"""Streaming jobs for order exports.

Each `build_*_job` function accepts any stream with the order export schema and returns an unstarted job.

The export applied to each order is recorded in the target, in the same commit as the order. These jobs
are therefore stateless, can alternate with the batch jobs, and can resume from a new checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.customers.history import describe_history, open_history
from tillhouse.plans.customers.history_sync import get_or_create_history, refile_orders
from tillhouse.plans.loading.history import add_to_history
from tillhouse.plans.loading.order_sync import (
    latest_unapplied_exports,
    mark_exports_applied,
    replace_orders,
    stored_orders,
)
from tillhouse.sources.schema import ORDER_EXPORTS, ORDERS
from tillhouse.sources.shop import open_shop, stream_table
from tillhouse.sources.store import Commit, open_store
from tillhouse.streaming.runner import StreamJob


def build_order_status_job(
    exports_df: DataFrame, target: str | None, checkpoint: str | None = None
) -> StreamJob:
    """Build the job for `stream_order_status`, which updates the orders stored in the target."""
    store = open_store(exports_df.sparkSession, target)
    handler = partial(_apply_newer_exports, replace_orders)
    return StreamJob(
        "order_status",
        exports_df,
        store,
        handler,
        partial(stored_orders, store),
        checkpoint,
        take_over=True,
    )


def stream_order_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply incoming exports to a warehouse's orders, using the same rules as `apply_order_exports`.

    A target without orders is first seeded from the source. Each batch rewrites only the affected date partitions.
    """
    warehouse = open_store(spark, target)
    if not warehouse.has(ORDERS.name):
        add_to_history(open_shop(spark, source), warehouse, [ORDERS.name])
    exports_df = stream_table(spark, source, ORDER_EXPORTS.name)
    return build_order_status_job(exports_df, warehouse.folder.path, checkpoint).run(
        every
    )


def build_customer_orders_job(
    exports_df: DataFrame, history_path: str, checkpoint: str | None = None
) -> StreamJob:
    """Build the job for `stream_customer_orders`, which updates an existing customer history."""
    store = open_history(exports_df.sparkSession, history_path)
    handler = partial(_apply_newer_exports, refile_orders)
    read_result = partial(describe_history, store.spark, history_path)
    return StreamJob(
        "customer_orders",
        exports_df,
        store,
        handler,
        read_result,
        checkpoint,
        take_over=True,
    )


def stream_customer_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply incoming order exports to the customer history and return a summary of the history.

    Uses the same rules as `customer_history_sync`, so per-user reports show a status change after the next batch.
    """
    history_path = get_or_create_history(open_shop(spark, source), target).folder.path
    return build_customer_orders_job(
        stream_table(spark, source, ORDER_EXPORTS.name), history_path, checkpoint
    ).run(every)


def _apply_newer_exports(
    store_orders: Callable[[Commit, DataFrame], None], batch: DataFrame, commit: Commit
) -> None:
    if (latest_exports_df := latest_unapplied_exports(commit.store, batch)) is not None:
        store_orders(commit, mark_exports_applied(commit, latest_exports_df))
