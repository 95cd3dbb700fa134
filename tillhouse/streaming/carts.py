"""Streaming job that tracks carts while their session is open and finalizes them when it closes.

Spark's state store holds only a few integers and a timeout per open session, evicted on
finalization; see `cart_timers`. Removes don't commute with adds, so a late event can change any line
item of a cart. Sessions and cart events are therefore also appended to a journal, range-partitioned
by session id. Each micro-batch replays only the due carts from the journal using the batch operators,
and reads only their partitions. A cart is recomputed when an event arrives after finalization, no
matter how late, or when its session is exported after its events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators import carts
from tillhouse.operators.relational import union_all
from tillhouse.sources.keyed import Layout
from tillhouse.sources.schema import EVENTS, SESSIONS
from tillhouse.sources.scratch import materialize, materialize_with_aggregate
from tillhouse.sources.shop import stream_table
from tillhouse.sources.store import Commit, open_store
from tillhouse.streaming.cart_timers import due_sessions, read_session_state
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.tables import Journal, UpsertTable

JOURNAL = "cart_events"
CLOSED_CARTS = "closed_carts"

_CLOSED_CARTS_SCHEMA = """cart_id bigint, user_id bigint, status string, skus array<string>, quantities array<bigint>,
                   closed_at timestamp"""


class CartJob(StreamJob):
    """The job behind `stream_carts`, usable with any two streams that match the event log and session schemas."""

    def __init__(
        self,
        events: DataFrame,
        sessions: DataFrame,
        target: str | None,
        checkpoint: str | None = None,
        take_over: bool = False,
    ):
        store = open_store(events.sparkSession, target)
        exported_sessions_df = sessions.select(
            "session_id", "user_id", "created_at", "expires_at"
        )
        journal_input_df = union_all(
            [carts.cart_activity(events), exported_sessions_df]
        )
        self._journal = Journal(
            store, JOURNAL, journal_input_df.schema, Layout.by_range("session_id")
        )
        self._closed = UpsertTable(
            store,
            CLOSED_CARTS,
            _CLOSED_CARTS_SCHEMA,
            ["cart_id"],
            Layout.by_range("cart_id"),
        )
        timer_input_df = union_all(
            [
                carts.cart_events(events).select(
                    "session_id", "event_type", "created_at"
                ),
                exported_sessions_df,
            ]
        )
        stream_df = union_all(
            [
                journal_input_df,
                due_sessions(timer_input_df).selectExpr("session_id", "true AS is_due"),
            ]
        )
        super().__init__(
            CLOSED_CARTS,
            stream_df,
            store,
            self._take,
            self._closed.read,
            checkpoint,
            take_over,
        )

    def open_carts(self) -> DataFrame:
        """Return the `session_id` and `last_event_at` of carts that are in the state store but not yet finalized."""
        state_df = read_session_state(self.store.spark, self.checkpoint).where(
            "has_events = 1"
        )
        open_carts_df = state_df.join(
            self.result().selectExpr("cart_id AS session_id"), "session_id", "anti"
        )
        return open_carts_df.selectExpr(
            "session_id", "timestamp_millis(last_active_ms) AS last_event_at"
        )

    def close_all(self) -> None:
        """Finalize the carts of sessions that are still open. Call this after the stream has stopped."""
        open_sessions_df = (
            read_session_state(self.store.spark, self.checkpoint)
            .where("is_exported = 1")
            .select("session_id")
        )
        open_sessions_df, n_open = materialize_with_aggregate(
            open_sessions_df, "running-sessions", "count(*)"
        )
        if n_open:
            with self.store.commit("close") as commit:
                self._hand_over(commit, open_sessions_df)

    def _take(self, batch_df: DataFrame, commit: Commit) -> None:
        batch_df, any_due = materialize_with_aggregate(
            batch_df, "cart-batch", "bool_or(is_due)", self.store.spark
        )
        incoming_df = batch_df.where("is_due IS NULL").drop("is_due")
        self._journal.add(commit, incoming_df)
        if any_due:
            self._hand_over(
                commit, batch_df.where("is_due").select("session_id"), incoming_df
            )

    def _hand_over(
        self, commit: Commit, due_ids_df: DataFrame, *incoming_dfs: DataFrame
    ) -> None:
        history_df = union_all([self._journal.near(due_ids_df), *incoming_dfs]).join(
            due_ids_df, "session_id", "semi"
        )
        history_df = materialize(history_df, "due-carts")
        # Deduplicate sessions, which are journaled again after a `take_over`. Duplicate events can occur at any time.
        sessions_df = materialize(
            history_df.where("event_type IS NULL").distinct(), "due-sessions"
        )
        line_items_df = carts.replay(
            history_df.where("event_type IS NOT NULL"), sessions_df
        ).lines
        # A late checkout that predates a cart's first add invalidates the cart, even if it is already stored.
        affected_ids_df = (
            history_df.where("event_type = 'cart_add'")
            .selectExpr("session_id AS cart_id")
            .distinct()
        )
        self._closed.upsert(
            commit, _aggregate_closed_carts(line_items_df), covering=affected_ids_df
        )


def stream_carts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    close_all: bool = True,
    take_over: bool = False,
) -> DataFrame:
    """Upsert each session's cart at checkout, or once the watermark passes the session's expiry. Stock is not checked.

    With `close_all`, carts of sessions that are still open are also finalized when the stream stops.

    To recover from a lost checkpoint, pass a new one and set `take_over`. Stored carts are retained, and
    timeouts are rebuilt from the source, which must still contain the files of the sessions that were open.
    """
    streams = (stream_table(spark, source, table.name) for table in (EVENTS, SESSIONS))
    job = CartJob(*streams, target, checkpoint, take_over)
    job.run(every)
    if close_all:
        job.close_all()
    return job.result()


def _aggregate_closed_carts(line_items_df: DataFrame) -> DataFrame:
    """Aggregate the final line items into one row per cart. A non-empty cart with a checkout is marked converted."""
    remaining_items = expr(
        "sort_array(collect_list(struct(sku, quantity)) FILTER (WHERE quantity > 0)) AS kept"
    )
    return (
        line_items_df.groupBy("cart_id", "user_id", "checkout_ts", "expires_at")
        .agg(remaining_items)
        .select(
            "cart_id",
            "user_id",
            carts.status(
                "checkout_ts IS NOT NULL AND size(kept) > 0", "size(kept) > 0"
            ).alias("status"),
            expr("kept.sku AS skus"),
            expr("kept.quantity AS quantities"),
            expr("coalesce(checkout_ts, expires_at) AS closed_at"),
        )
    )
