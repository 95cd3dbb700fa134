"""Incremental order booking: each run processes only the sessions that earlier runs have not booked."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tillhouse.functions.utc import timestamp_literal
from tillhouse.operators import carts, stock
from tillhouse.operators.relational import filter_new_rows
from tillhouse.plans.back_office.booking import BookingPipeline
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import KeyedTable, Layout
from tillhouse.sources.schema import EVENTS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import FILE_VERSIONS_SCHEMA, Shop, Source, open_shop
from tillhouse.sources.store import Store, open_store

LABEL = "increment"
TAKEN = "sessions_taken"
STOCK = "stock"
FILES_READ = "event_files_read"
UNTAKEN_EVENTS = "untaken_cart_events"
WAITING = "sessions_waiting"

_SESSION_IDS_SCHEMA = "session_id bigint"


def book_closed_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Book unprocessed sessions that checked out before `cutoff`, and return the orders from all runs.

    Each run allocates the stock remaining after the previous run, at the source's current prices. Carts,
    orders, lines, payments and shipments are appended with the `run_number`, in the same commit as the
    updated stock and the processed session IDs. Existing orders therefore never change, reruns are
    idempotent, and late-arriving checkouts or sessions are booked by the next run.

    Sessions that ended without a checkout are not marked as processed, because a checkout may still
    arrive. Their carts are kept up to date in `ended_cart` and `ended_cart_items`.

    Only new event files are read. Only the sessions affected by those files, and sessions that were
    previously not yet due or not yet exported, are replayed using their stored cart events.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    run_number = store.labels().count(LABEL) + 1
    unread_events, file_versions = shop.unread(
        EVENTS.name, store.read_or_empty(FILES_READ, FILE_VERSIONS_SCHEMA)
    )
    new_activity = materialize(carts.cart_activity(unread_events), "cart-activity")
    if store.has(TAKEN):
        new_activity = filter_new_rows(
            new_activity, store.read(TAKEN, _SESSION_IDS_SCHEMA), "session_id"
        )
    affected_ids = (
        new_activity.select("session_id")
        .union(store.read_or_empty(WAITING, _SESSION_IDS_SCHEMA))
        .distinct()
    )
    affected_ids = materialize(affected_ids, "touched-sessions")
    pending_events = KeyedTable(
        store, UNTAKEN_EVENTS, new_activity.schema, Layout.by_range("session_id")
    )
    activity = (
        pending_events.near(affected_ids)
        .join(affected_ids, "session_id", "semi")
        .unionByName(new_activity)
    )
    activity = (
        materialize(activity.distinct(), "cart-history")
        if store.has(UNTAKEN_EVENTS)
        else new_activity
    )

    current_stock = stock_levels(shop, store)
    is_due = (
        coalesce("checkout_ts", "expires_at") < timestamp_literal(cutoff)
        if cutoff
        else lit(True)
    )
    current_shop = shop.with_tables(
        product_variants=shop.variants.select("sku", "price").join(current_stock, "sku")
    )
    booking = BookingPipeline(current_shop, is_due, activity)
    booked_tables = booking.tables()
    checked_out_ids = (
        booking.cart_lines.where("checkout_ts IS NOT NULL").select("cart_id").distinct()
    )
    not_due_ids = booking.replay.lines.where(~is_due.eqNullSafe(True)).selectExpr(
        "cart_id AS session_id"
    )

    def append_with_run_number(name: str, df: DataFrame) -> None:
        commit.append(name, df.withColumn("run_number", lit(run_number)))

    def write_booked_table(name: str) -> None:
        df = booked_tables[name]
        if name in ("cart", "cart_items"):
            ended_table = KeyedTable(
                store, f"ended_{name}", df.schema, Layout.by_range("cart_id")
            )
            ended_table.replace_keys(
                commit,
                affected_ids.toDF("cart_id"),
                df.join(checked_out_ids, "cart_id", "anti"),
            )
            df = df.join(checked_out_ids, "cart_id", "semi")
        append_with_run_number(name, df)

    writers = {
        **{name: partial(write_booked_table, name) for name in booked_tables},
        TAKEN: lambda: append_with_run_number(
            TAKEN, checked_out_ids.toDF("session_id")
        ),
        STOCK: lambda: commit.replace(
            STOCK, stock.deduct_sold_stock(current_stock, booked_tables["order_items"])
        ),
        FILES_READ: lambda: commit.replace(FILES_READ, file_versions),
        WAITING: lambda: commit.replace(
            WAITING,
            affected_ids.join(shop.sessions, "session_id", "anti")
            .union(not_due_ids)
            .distinct(),
        ),
        UNTAKEN_EVENTS: lambda: pending_events.replace_keys(
            commit,
            affected_ids,
            activity.join(checked_out_ids.toDF("session_id"), "session_id", "anti"),
        ),
    }
    with store.commit(LABEL) as commit:
        run_concurrently(spark, lambda name: writers[name](), writers)

    items_by_order = store.read("order_items").groupBy("order_id")
    return (
        store.read("orders")
        .join(
            items_by_order.agg(
                expr("count(*) AS n_lines"), expr("sum(quantity) AS units")
            ),
            "order_id",
        )
        .select(
            *("order_id", "run_number", "user_id", "order_date", "n_lines", "units"),
            *("subtotal_amount", "tax_amount", "shipping_fee", "total_amount"),
        )
    )


def stock_levels(shop: Shop, store: Store) -> DataFrame:
    """Return each SKU's `qty_available` after the last run, falling back to its opening stock.

    Includes SKUs that are no longer in the catalogue.
    """
    stored_stock = store.read_or_empty(STOCK, "sku string, qty_available bigint").toDF(
        "sku", "qty_left"
    )
    levels = shop.variants.join(stored_stock, "sku", "full")
    return levels.selectExpr(
        "sku", "coalesce(qty_left, qty_available) AS qty_available"
    )
