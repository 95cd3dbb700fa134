"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import apply_scale_settings
from tillhouse.sources.scratch import short_lived_scratch
from tillhouse.sources.store import Commit, Store
from tillhouse.streaming.tables import BATCH_SUFFIX, UpsertTable, get_writer_id

BatchHandler = Callable[[DataFrame, Commit], None]


class StreamJob:
    """A job that passes each micro-batch of new or updated rows to `handler`, with one commit for all its writes.

    `read_result` reads the job's table as of the last commit, even while the stream is running. The
    checkpoint tracks what the job has processed, so it is tied to the store: it is kept inside the
    store by default, and a store written with a different checkpoint is rejected. Set `take_over`
    to accept such a store, but only if `handler` is idempotent.

    If `stream_df` scans its source more than once, Spark counts each input row once per scan.
    `n_scans` is the number of scans.
    """

    def __init__(
        self,
        name: str,
        stream_df: DataFrame,
        store: Store,
        handler: BatchHandler,
        read_result: Callable[[], DataFrame],
        checkpoint: str | None = None,
        take_over: bool = False,
        n_scans: int = 1,
    ):
        self.name = name
        self.store = store
        self.result = read_result
        self.n_scans = n_scans
        self.query_name = f"{name} into {store.folder.path}"
        self.checkpoint = str(checkpoint or f"{store.folder.path}/_checkpoints/{name}")
        self._rows = stream_df
        self._handle = handler
        self._take_over = take_over
        # A batch can keep running briefly after its query is stopped.
        self._writing = Lock()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream without blocking. Without `every`, it processes the available data and stops.

        Spark replays the last batch after a failure. Commits are labelled with the batch ID, so an
        already committed batch is skipped, and an uncommitted one has left no visible output.
        Batches are only replayed on restart, so previous commits are listed just once, at startup.
        """
        apply_scale_settings(self.store.spark)
        with self._writing:
            self.store.become_only_writer()
            labels = [
                label
                for label in self.store.labels()
                if label.startswith(f"{self.name}.")
            ]
        last_writer_id = get_writer_id(labels[-1]) if labels else None
        last_label_by_writer = {get_writer_id(label): label for label in labels}

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            writer_id = f"{self.name}.{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
            if last_writer_id not in (None, writer_id) and not self._take_over:
                raise ValueError(
                    f"{self.store.folder.path} was written with another checkpoint than {self.checkpoint}"
                )
            if (
                label := f"{writer_id}{BATCH_SUFFIX}{batch_id}"
            ) == last_label_by_writer.get(writer_id):
                # Force evaluation: a stateful query saves its state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self._writing, short_lived_scratch(
                self.store.spark
            ), self.store.commit(label) as commit:
                self._handle(batch_df, commit)

        writer = (
            self._rows.writeStream.queryName(self.query_name)
            .outputMode("update")
            .foreachBatch(commit_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def run(self, every: str | None = None) -> DataFrame:
        """Start the stream, block until it finishes or is stopped, and return the result."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        with self._writing:
            return self.result()


def build_aggregate_job(
    name: str,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    store: Store,
    checkpoint: str | None = None,
) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregation into the table `name`."""
    table = UpsertTable(
        store, name, ", ".join(map(" ".join, aggregate_df.dtypes)), keys
    )
    return StreamJob(
        name,
        aggregate_df,
        store,
        lambda df, commit: table.upsert(commit, df),
        table.read,
        checkpoint,
    )
