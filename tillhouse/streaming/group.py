"""Run multiple streaming jobs in one application. Each job stops, resumes and fails independently."""

import json
import logging
from collections.abc import Mapping
from contextlib import suppress
from threading import Event
from uuid import UUID

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tillhouse.operators.relational import sum_by_part
from tillhouse.sources.folders import Folder
from tillhouse.sources.schema import EVENTS, SESSIONS
from tillhouse.sources.shop import Source, stream_table
from tillhouse.sources.store import create_empty_df, open_store
from tillhouse.streaming.carts import CartJob
from tillhouse.streaming.events import (
    build_event_log_job,
    build_recent_views_job,
    build_user_presence_job,
    build_viewed_edges_job,
)
from tillhouse.streaming.runner import StreamJob

PROGRESS, FAILURES = "progress", "failures"

# Maps each event log job to the SQL expression that is summed to validate its output table.
CONTROL_TOTALS = {
    "event_log_stream_ingest": "created_at IS NOT NULL",
    "stream_recent_views": "size(skus)",
    "stream_carts": "if(status = 'converted', aggregate(quantities, 0L, (total, units) -> total + units), 0)",
    "stream_user_presence": "device_id IS NOT NULL",
    "stream_viewed_edges": "first_ts != last_ts",
}

_PROGRESS_SCHEMA = """job_name string, batch_id bigint, started_at timestamp, n_input_rows bigint, duration_ms bigint,
               n_state_rows bigint, n_state_updates bigint"""
_LISTENER_TIMEOUT_SECONDS = 60

logger = logging.getLogger(__name__)


class StreamGroup:
    """A group of named `jobs` that run concurrently. As a context manager, it stops all jobs on exit.

    Batch metrics are written to the `progress` subfolder of `target`. Failures are logged and written to `failures`.
    """

    def __init__(
        self,
        spark: SparkSession,
        jobs: Mapping[str, StreamJob],
        target: str,
        every: str | None = None,
    ):
        self.jobs = dict(jobs)
        self.queries = dict[str, StreamingQuery]()
        self._spark = spark
        self._every = every
        self._recorder = _ProgressListener(Folder(spark, target), jobs)
        spark.streams.addListener(self._recorder)

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()
        self._spark.streams.removeListener(self._recorder)

    def start(self, *names: str) -> "StreamGroup":
        """Start or resume the named jobs (all by default) without blocking. Active jobs are skipped."""
        for name in names or self.jobs:
            if name not in self.queries or not self.queries[name].isActive:
                self.queries[name] = self.jobs[name].start(self._every)
        return self

    def stop(self, *names: str) -> None:
        """Stop the named jobs (all by default). An in-flight batch is reprocessed when its job resumes."""
        for name in names or self.queries:
            self.queries[name].stop()
        self.wait(*names)

    def wait(self, *names: str) -> None:
        """Block until the named jobs (all by default) finish, stop or fail, and the listener's records are written."""
        for query in (self.queries[name] for name in names or list(self.queries)):
            with suppress(StreamingQueryException):
                query.awaitTermination()
            self._recorder.wait_for_end(query)

    def failures(self) -> dict[str, StreamingQueryException]:
        """Return the exception for each job that failed and has not been restarted."""
        return {
            name: error
            for name, query in self.queries.items()
            if (error := query.exception())
        }

    def progress(self) -> DataFrame:
        """Return input, timing and state metrics for each job's completed batches, including previous runs."""
        folder = self._recorder.folder
        if not folder.has(PROGRESS):
            return create_empty_df(self._spark, _PROGRESS_SCHEMA)
        return self._spark.read.json(
            f"{folder.path}/{PROGRESS}", _PROGRESS_SCHEMA, mode="DROPMALFORMED"
        )


class _ProgressListener(StreamingQueryListener):
    """Records progress and failures for a group's queries, ignoring other queries in the session."""

    def __init__(self, folder: Folder, jobs: Mapping[str, StreamJob]):
        self.folder, self._jobs = folder, dict(jobs)
        self._names = {job.query_name: name for name, job in jobs.items()}
        self._runs: dict[UUID, tuple[str, Event]] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name in self._names:
            self._runs[event.runId] = self._names[event.name], Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId in self._runs and "addBatch" in progress.durationMs:
            name, _ = self._runs[progress.runId]
            record = {
                "job_name": name,
                "batch_id": progress.batchId,
                "started_at": progress.timestamp,
                "n_input_rows": progress.numInputRows // self._jobs[name].n_scans,
                "duration_ms": progress.batchDuration,
                "n_state_rows": sum(
                    state.numRowsTotal for state in progress.stateOperators
                ),
                "n_state_updates": sum(
                    state.numRowsUpdated for state in progress.stateOperators
                ),
            }
            self.folder.write_text(
                f"{PROGRESS}/{name}-{progress.batchId}-{progress.runId}.json",
                json.dumps(record),
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self._runs:
            name, terminated = self._runs[event.runId]
            if event.exception:
                logger.error(
                    "The stream %s failed: %s", name, event.exception.partition("\n")[0]
                )
                self.folder.write_text(
                    f"{FAILURES}/{name}-{event.runId}.txt", event.exception
                )
            terminated.set()

    def wait_for_end(self, query: StreamingQuery) -> None:
        """Wait for the query's termination event, up to the listener timeout.

        Listener events arrive asynchronously but in order, so all earlier events are handled before this one.
        """
        if run := self._runs.get(UUID(query.runId)):
            run[1].wait(_LISTENER_TIMEOUT_SECONDS)


def start_event_streams(
    events_df: DataFrame,
    sessions_df: DataFrame,
    source: Source,
    target: str,
    every: str | None = None,
) -> StreamGroup:
    """Start the five jobs on the event and session streams without blocking.

    `source` provides the users and the catalogue. Each job has its own checkpoint and its own store,
    in a subfolder of `target` named after the job, so each consumes every event independently.
    """
    jobs = {
        "event_log_stream_ingest": build_event_log_job(
            events_df, f"{target}/event_log_stream_ingest"
        ),
        "stream_recent_views": build_recent_views_job(
            events_df, f"{target}/stream_recent_views"
        ),
        "stream_carts": CartJob(events_df, sessions_df, f"{target}/stream_carts"),
        "stream_user_presence": build_user_presence_job(
            events_df, f"{target}/stream_user_presence"
        ),
        "stream_viewed_edges": build_viewed_edges_job(
            events_df, source, f"{target}/stream_viewed_edges"
        ),
    }
    return StreamGroup(events_df.sparkSession, jobs, target, every).start()


def event_streams_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the event log, recent views, cart, presence and VIEWED edge jobs, returning row counts and control totals.

    A failed job does not stop the others; failures are raised together once all jobs have terminated.
    If none failed, any sessions that are still open are closed.
    """
    streams = (stream_table(spark, source, table.name) for table in (EVENTS, SESSIONS))
    with start_event_streams(
        *streams, source, open_store(spark, target).folder.path, every
    ) as group:
        group.wait()
    if failures := group.failures():
        raise ExceptionGroup(
            f"These streams failed: {', '.join(failures)}", list(failures.values())
        )
    group.jobs["stream_carts"].close_all()
    metrics_by_job = {
        name: group.jobs[name]
        .result()
        .selectExpr("1L AS n_rows", f"bigint({metric_sql}) AS control_total")
        for name, metric_sql in CONTROL_TOTALS.items()
    }
    return sum_by_part(metrics_by_job, "job_name")
