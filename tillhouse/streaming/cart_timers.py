"""Keyed state that tracks when each session's cart is due to be finalized: at checkout or on session timeout.

A session's state is five integers, each a maximum over its rows. This allows map-side
pre-aggregation, so only a few rows of a high-volume session are shuffled to a single task.

One Python UDF call costs as much as processing thousands of sessions, so state is keyed by shard
rather than by session. Each shard stores its open sessions and one timeout, set for the earliest expiry.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillhouse.functions.utc import SECONDS_PER_DAY
from tillhouse.session import add_package_to_worker_path
from tillhouse.sources.folders import Folder
from tillhouse.sources.store import create_empty_df

# How long a cart stays in state after its last event if the session's expiry is unknown.
IDLE_TIMEOUT_MS = 2 * SECONDS_PER_DAY * 1000
# Prime, so that strided ids are distributed evenly. Changing the shard count requires a new checkpoint.
N_SHARDS = 4093

_UNKNOWN_SENTINEL = -(2**62)


class SessionState(NamedTuple):
    """The state of one open session, or of many as parallel arrays. The first three fields are 0/1 flags."""

    is_exported: int
    has_events: int
    has_checkout: int
    expires_ms: int
    last_active_ms: int


_STATE_FIELDS = ("session_id", *SessionState._fields)
_SHARD_STATE_SCHEMA = ", ".join(f"{name} array<bigint>" for name in _STATE_FIELDS)


def due_sessions(df: DataFrame) -> DataFrame:
    """Return the `session_id`s whose carts are due to be finalized, given a stream of sessions and cart events.

    Timeouts are driven by the latest event time. A session missing from the state was either already
    finalized or not yet exported. The two cases are indistinguishable, so each of its events marks it as due.
    """
    add_package_to_worker_path(df.sparkSession)
    state_exprs = SessionState(
        is_exported="event_type IS NULL",
        has_events="event_type IS NOT NULL",
        has_checkout="event_type <=> 'checkout'",
        expires_ms=f"coalesce(unix_millis(expires_at), {_UNKNOWN_SENTINEL})",
        last_active_ms=f"coalesce(unix_millis(created_at), {_UNKNOWN_SENTINEL})",
    )
    updates_df = df.selectExpr(
        "session_id",
        *(f"bigint({sql}) AS {name}" for name, sql in state_exprs._asdict().items()),
    )
    # Event-time timeouts need a watermark, but Spark drops rows behind it. Each row is therefore duplicated:
    # one copy advances the watermark and is filtered out, and the other has a null timestamp, so it is never late.
    event_time_expr = (
        "explode(array(timestamp_millis(has_events * last_active_ms), NULL)) AS clock"
    )
    return (
        updates_df.where("session_id IS NOT NULL")
        .mapInArrow(_preaggregate_sessions, updates_df.schema)
        .selectExpr(
            f"pmod(session_id, {N_SHARDS}) AS shard",
            f"array({', '.join(_STATE_FIELDS)}) AS watch",
            event_time_expr,
        )
        .withWatermark("clock", "0 seconds")
        .where("clock IS NULL")
        .groupBy("shard")
        .applyInPandasWithState(
            _update_shard_state,
            "due array<bigint>",
            _SHARD_STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr("explode(due) AS session_id")
    )


def read_session_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the state as of the last committed micro-batch: each `session_id` with its `SessionState` fields."""
    if not any(map(str.isdigit, Folder(spark, checkpoint).names_in("commits"))):
        return create_empty_df(
            spark, ", ".join(f"{name} bigint" for name in _STATE_FIELDS)
        )
    shards_df = spark.read.load(checkpoint, "statestore").select("value.groupState.*")
    return shards_df.select(inline(arrays_zip(*_STATE_FIELDS)))


def _preaggregate_sessions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by("session_id", use_threads=False)
        aggregated = grouped.aggregate([(name, "max") for name in SessionState._fields])
        yield from aggregated.rename_columns(batch.schema.names).to_batches()


def _update_shard_state(
    key: tuple[int], arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge any new rows into a shard's state, evict closed sessions and emit the ids of due sessions."""
    session_rows = (
        np.array(state.getOption or [], np.int64).reshape(len(_STATE_FIELDS), -1).T
    )
    has_updates = np.zeros(len(session_rows), bool)
    for pdf in () if state.hasTimedOut else arrived:
        merged = np.concatenate(
            [session_rows.ravel(), *pdf["watch"].to_numpy()]
        ).reshape(-1, len(_STATE_FIELDS))
        sort_indices = np.argsort(merged[:, 0])
        _, group_starts = np.unique(merged[sort_indices, 0], return_index=True)
        session_rows = np.maximum.reduceat(merged[sort_indices], group_starts)
        has_updates = np.logical_or.reduceat(
            np.append(has_updates, np.ones(len(pdf), bool))[sort_indices], group_starts
        )

    session_ids = session_rows[:, 0]
    sessions = SessionState(*session_rows.T[1:])
    end_ms = np.where(
        sessions.expires_ms == _UNKNOWN_SENTINEL,
        sessions.last_active_ms + IDLE_TIMEOUT_MS,
        sessions.expires_ms,
    )
    is_closed = (end_ms <= state.getCurrentWatermarkMs()) | (
        sessions.is_exported & sessions.has_checkout == 1
    )
    is_due = is_closed | has_updates & (sessions.is_exported == 0)
    if is_closed.all():
        state.remove()
    else:
        state.update(tuple(session_rows[~is_closed].T.tolist()))
        state.setTimeoutTimestamp(max(int(end_ms[~is_closed].min()) - 1, 1))
    if is_due.any():
        yield pd.DataFrame({"due": [session_ids[is_due]]})
