"""Replenish the stock used by `book_closed_sessions` from deliveries and restocked returns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.defaults import BOOKING_CUTOFF
from tillhouse.functions.utc import timestamp_literal
from tillhouse.operators import orders, stock
from tillhouse.operators.relational import union_all
from tillhouse.plans.back_office.increments import (
    LABEL,
    STOCK,
    book_closed_sessions,
    stock_levels,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import open_store

APPLIED = "receipts_applied"
QUARANTINE = "quarantine/receipts"

_RECEIPT_KEY = ["kind", "receipt_id"]
_RECEIPTS_SCHEMA = (
    "kind string, receipt_id bigint, sku string, quantity int, received_at timestamp"
)


def replenish_stock(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Add unapplied receipts dated before `cutoff` to the stored stock, and return the updated stock.

    Receipts are deliveries and restocked return lines. Without `cutoff`, all receipts are processed,
    including undated ones. Updated stock levels are floored at zero, and other SKUs are unchanged.
    The stock and the log of applied receipts are written in a single commit, so reruns and duplicate
    deliveries add nothing, and late-arriving receipts are applied by the next run. Receipts that lack
    a positive quantity or a known SKU stay quarantined until a run can apply them.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    due_receipts = _receipts(shop).where(
        col("received_at") < timestamp_literal(cutoff) if cutoff else "true"
    )
    rejection_reason = "CASE WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity' WHEN is_known IS NULL THEN 'unknown_sku' END"
    validated = (
        due_receipts.join(
            store.read_or_empty(APPLIED, _RECEIPTS_SCHEMA), _RECEIPT_KEY, "anti"
        )
        .join(shop.variants.selectExpr("sku", "true AS is_known"), "sku", "left")
        .selectExpr(*due_receipts.columns, f"{rejection_reason} AS refusal")
    )
    validated = materialize(validated, "receipts")
    previously_rejected = store.read_or_empty(QUARANTINE, validated.schema).join(
        validated, _RECEIPT_KEY, "anti"
    )
    with store.commit("replenishment") as commit:
        applied_receipts = commit.append(
            APPLIED, validated.where("refusal IS NULL").drop("refusal")
        )
        tables = {
            STOCK: stock.add_received_stock(
                stock_levels(shop, store), applied_receipts
            ),
            QUARANTINE: validated.where("refusal IS NOT NULL").unionByName(
                previously_rejected
            ),
        }
        return commit.replace_all(tables)[STOCK]


def stock_replenishment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = BOOKING_CUTOFF,
) -> DataFrame:
    """Run booking and replenishment up to `cutoff`, then on the remaining data; return stock movements per variant."""
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    first_run_number = store.labels().count(LABEL) + 1
    stock_snapshots = []
    for run_cutoff in (cutoff, None):
        book_closed_sessions(spark, shop, store.folder.path, run_cutoff)
        stock_snapshots.append(
            replenish_stock(spark, shop, store.folder.path, run_cutoff)
        )

    metric_filters = {
        "sold_run_1": f"run_number = {first_run_number}",
        "sold_run_2": f"run_number = {first_run_number + 1}",
        "qty_delivered": "kind = 'delivery'",
        "qty_restocked": "kind = 'return'",
    }
    agg_exprs = (
        expr(f"sum(quantity) FILTER (WHERE {predicate}) AS {name}")
        for name, predicate in metric_filters.items()
    )
    movements = (
        union_all([store.read("order_items"), store.read(APPLIED, _RECEIPTS_SCHEMA)])
        .groupBy("sku")
        .agg(*agg_exprs)
    )
    return (
        shop.variants.selectExpr("sku", "qty_available AS qty_opening")
        .join(
            stock_snapshots[0].withColumnRenamed("qty_available", "qty_before_run_2"),
            "sku",
        )
        .join(stock_snapshots[1], "sku")
        .join(movements, "sku", "left")
        .fillna(0, list(metric_filters))
        .select(
            *("sku", "qty_opening", "sold_run_1", "qty_before_run_2"),
            *("sold_run_2", "qty_delivered", "qty_restocked", "qty_available"),
        )
    )


def _receipts(shop: Shop) -> DataFrame:
    delivery_receipts = shop.deliveries.selectExpr(
        "'delivery'", "delivery_id", "sku", "quantity", "received_at"
    ).distinct()
    restocked = orders.with_returned_sku(
        shop.return_items.where("restocked"), shop.order_items, "left"
    )
    return_receipts = restocked.selectExpr(
        "'return'", "return_item_id", "sku", "quantity", "created_at"
    )
    return delivery_receipts.union(return_receipts).toDF(
        *_RECEIPT_KEY, "sku", "quantity", "received_at"
    )
