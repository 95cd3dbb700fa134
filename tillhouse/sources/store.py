"""File-based table storage with atomic commits.

Parquet has no transactions, and `mode("overwrite")` deletes the old table before the new one
exists. Each write therefore goes to a new subfolder and becomes visible once its commit marker exists:

    target/orders/00000003-1f0c9a52-booking/part-*.parquet
    target/event_log/00000003-1f0c9a52-booking.by-day/stored_day=2025-03-01/part-*.parquet
    target/stock/00000003-1f0c9a52-booking/key_part=7of32/part-*.parquet
    target/_contents/00000003-1f0c9a52-booking.json    manifest of every table's subfolders as of this commit
    target/_commits/00000003-1f0c9a52-booking          one empty commit marker for all tables written

External tools can find the current files in the manifest named after the latest commit marker.
Nothing is renamed or deleted, which also suits object stores. Concurrent writers are not supported.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, regexp_extract
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently
from tillhouse.sources.buckets import Buckets
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import new_scratch_path

COMMITS, CONTENTS = "_commits", "_contents"
# DataFrames with this date column are partitioned by it on write. The column is dropped on read.
DAY_PARTITION_COLUMN = "stored_day"
DAY_PARTITIONED_SUFFIX = ".by-day"
# Likewise for this column, except that each partition gets its own manifest entry.
KEY_PARTITION_COLUMN = "key_part"
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


class Version(NamedTuple):
    """A snapshot of a store: its latest commit number and the manifest of each table's subfolders."""

    number: int
    contents: Mapping[str, list[str]]


class Store:
    """The committed tables under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._known: Version | None = None

    def exists(self) -> bool:
        return self.folder.has(COMMITS)

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [name.split("-", 2)[2] for name in self.folder.names_in(COMMITS)]

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with `label` exists, so that a restarted job can skip completed work."""
        return label in self.labels()

    def paths(self, table: str) -> list[str]:
        """Return a table's current subfolders, oldest first. External tools can read them directly."""
        return [
            f"{self.folder.path}/{entry}"
            for entry in self._version().contents.get(table, [])
        ]

    def partitions(self, table: str) -> list[str]:
        """Return the table's `paths`, expanding day-partitioned ones into their partitions."""
        entries = self._version().contents.get(table, [])
        return [
            f"{self.folder.path}/{partition}"
            for entry in entries
            for partition in _expand_day_partitions(self.folder, entry)
        ]

    def superseded(self, table: str) -> list[str]:
        """Return unreferenced subfolders from older versions and aborted runs. They are safe to expire between runs."""
        current_entries = set(self._version().contents.get(table, []))
        current_parents = {entry.rpartition("/")[0] for entry in current_entries}
        subfolders = (
            f"{table}/{name}"
            for name in self.folder.names_in(table)
            if name[:8].isdigit()
        )
        entry_groups = (
            (
                _list_partitions(self.folder, subfolder)
                if subfolder in current_parents
                else [subfolder]
            )
            for subfolder in subfolders
        )
        return sorted(
            f"{self.folder.path}/{entry}"
            for group in entry_groups
            for entry in group
            if entry not in current_entries
        )

    def has(self, table: str) -> bool:
        return bool(self.paths(table))

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        days: Column | None = None,
    ) -> DataFrame:
        """Read a table that was written with `replace` or `append`.

        `days` is a predicate on `DAY_PARTITION_COLUMN`, used for partition pruning where data is partitioned by day.
        """
        paths = self.paths(table)
        if not paths:
            raise FileNotFoundError(f"No table {table} in {self.folder.path}")
        return _load(self.spark, paths, schema, file_format, days)

    def read_or_empty(
        self, table: str, schema: StructType | str, days: Column | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        paths = self.paths(table)
        return (
            _load(self.spark, paths, schema, "parquet", days)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def read_some(self, paths: Collection[str], schema: StructType | str) -> DataFrame:
        """Read a subset of a table's `paths` or `partitions` without listing any other folder."""
        return (
            _load(self.spark, list(paths), schema, "parquet")
            if paths
            else create_empty_df(self.spark, schema)
        )

    def become_only_writer(self) -> None:
        """Reload and cache the latest version. Later commits are visible only if made through this instance."""
        self._known = None
        self._known = self._version()

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Cache the latest version for the `with` block instead of looking it up on every read and commit."""
        is_outermost, self._known = self._known is None, self._version()
        try:
            yield
        finally:
            if is_outermost:
                self._known = None

    @contextmanager
    def commit(self, label: str = "run") -> Iterator["Commit"]:
        """Stage writes and commit them atomically when the `with` block exits without an error."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A commit's label becomes part of a file name, which {label!r} cannot"
            )
        with self.as_only_writer():
            commit = Commit(self, self._known.number + 1, label, self._known.contents)
            yield commit
            self.folder.write_text(
                f"{CONTENTS}/{commit.name}.json", json.dumps(commit.contents, indent=1)
            )
            self.folder.touch(f"{COMMITS}/{commit.name}")
            self._known = Version(commit.number, commit.contents)

    def replace(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite one table in its own commit and return it, read back from storage."""
        with self.commit() as commit:
            return commit.replace(table, df, file_format)

    def _version(self) -> Version:
        if self._known is not None:
            return self._known
        if latest_commit := max(self.folder.names_in(COMMITS), default=None):
            return Version(
                int(latest_commit.partition("-")[0]),
                json.loads(self.folder.read_text(f"{CONTENTS}/{latest_commit}.json")),
            )
        return Version(0, {})


class Commit:
    """Staged writes that are not yet visible to readers. Returned DataFrames read from the newly written files."""

    def __init__(
        self, store: Store, number: int, label: str, contents: Mapping[str, list[str]]
    ):
        self.store = store
        self.number, self.label = number, label
        self.name = f"{number:08d}-{uuid4().hex[:8]}-{label}"
        self.contents = dict(contents)

    def replace(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Overwrite a table. `options` are passed to the DataFrameWriter."""
        return self._write(table, df, [], file_format, **options or {})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        return run_concurrently(
            self.store.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        return self._write(table, df, self.contents.get(table, []), "parquet")

    def append_in_buckets(self, table: str, df: DataFrame, buckets: Buckets) -> None:
        """Append `df` as bucketed files, so that it is read back partitioned by the bucket key."""
        buckets.write(
            df, self._add_part(table, self.contents.get(table, []), buckets.suffix)
        )

    def replace_in_buckets(self, table: str, df: DataFrame, buckets: Buckets) -> None:
        buckets.write(df, self._add_part(table, [], buckets.suffix))

    def exchange(
        self,
        table: str,
        paths: Collection[str],
        df: DataFrame,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Replace a subset of a table's `paths` or `partitions` with `df`, retaining all other files."""
        folder = self.store.folder
        replaced_entries = {path.removeprefix(f"{folder.path}/") for path in paths}
        replaced_parents = {entry.rpartition("/")[0] for entry in replaced_entries}
        entry_groups = (
            (
                _expand_day_partitions(folder, entry)
                if entry in replaced_parents
                else [entry]
            )
            for entry in self.contents.get(table, [])
        )
        retained_entries = [
            entry
            for group in entry_groups
            for entry in group
            if entry not in replaced_entries
        ]
        return self._write(table, df, retained_entries, "parquet", **options or {})

    def withdraw(self, table: str) -> None:
        """Drop a table from the manifest. Its files become superseded but are not deleted."""
        self.contents.pop(table, None)

    def new_path(self, table: str) -> str:
        """Register and return a path that replaces `table`, for objects with their own writer, such as ML models."""
        return self._add_part(table, [], "")

    def _add_part(self, table: str, kept: list[str], suffix: str) -> str:
        self.contents[table] = [*kept, f"{table}/{self.name}{suffix}"]
        return f"{self.store.folder.path}/{self.contents[table][-1]}"

    def _write(
        self,
        table: str,
        df: DataFrame,
        kept: list[str],
        file_format: str,
        **options: object,
    ) -> DataFrame:
        partition_col = next(
            (
                name
                for name in (DAY_PARTITION_COLUMN, KEY_PARTITION_COLUMN)
                if name in df.columns
            ),
            None,
        )
        path = self._add_part(
            table,
            kept,
            DAY_PARTITIONED_SUFFIX if partition_col == DAY_PARTITION_COLUMN else "",
        )
        data_df = df.drop(partition_col or DAY_PARTITION_COLUMN)
        df.write.save(
            path,
            file_format,
            partitionBy=partition_col,
            **FORMAT_OPTIONS[file_format],
            **options,
        )
        if partition_col == KEY_PARTITION_COLUMN:
            if entries := kept + _list_partitions(
                self.store.folder, self.contents[table][-1]
            ):
                self.contents[table] = entries
            else:
                create_empty_df(self.store.spark, data_df.schema).write.parquet(
                    path, "append"
                )
        return _load(self.store.spark, [path], data_df.schema, file_format).drop(
            KEY_PARTITION_COLUMN
        )


def _list_partitions(folder: Folder, subfolder: str) -> list[str]:
    return [f"{subfolder}/{name}" for name in folder.names_in(subfolder) if "=" in name]


def _expand_day_partitions(folder: Folder, subfolder: str) -> list[str]:
    return (
        _list_partitions(folder, subfolder)
        if subfolder.endswith(DAY_PARTITIONED_SUFFIX)
        else [subfolder]
    )


def _load(
    spark: SparkSession,
    paths: list[str],
    schema: StructType | str | None,
    file_format: str,
    days: Column | None = None,
) -> DataFrame:
    options = FORMAT_OPTIONS[file_format]
    paths_by_bucket_spec = defaultdict(list)
    for path in paths:
        paths_by_bucket_spec[Buckets.of_folder(path)].append(path)
    dfs = [
        buckets.read(spark, bucketed_paths, schema)
        for buckets, bucketed_paths in paths_by_bucket_spec.items()
        if buckets
    ]
    if plain_paths := [
        path
        for path in paths_by_bucket_spec[None]
        if not path.endswith(DAY_PARTITIONED_SUFFIX)
    ]:
        df = spark.read.load(plain_paths, file_format, schema, **options)
        if days is not None and any(
            f"/{DAY_PARTITION_COLUMN}=" in path for path in plain_paths
        ):
            # Loading a partition folder directly omits the partition column, but Spark can still prune by file path.
            day = regexp_extract(
                "_metadata.file_path", f"/{DAY_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
            )
            df = (
                df.withColumn(DAY_PARTITION_COLUMN, day.try_cast("date"))
                .where(days | isnull(DAY_PARTITION_COLUMN))
                .drop(DAY_PARTITION_COLUMN)
            )
        dfs.append(df)
    if day_partitioned_paths := [
        path for path in paths if path.endswith(DAY_PARTITIONED_SUFFIX)
    ]:
        # The option lets one scan read partitions from several subfolders. Empty data has no partition column.
        df = spark.read.load(
            day_partitioned_paths,
            file_format,
            schema,
            ignoreInvalidPartitionPaths=True,
            **options,
        )
        dfs.append(
            (
                df.where(days)
                if days is not None and DAY_PARTITION_COLUMN in df.columns
                else df
            ).drop(DAY_PARTITION_COLUMN)
        )
    return reduce(DataFrame.unionByName, dfs)


def open_store(spark: SparkSession, target: str | None) -> Store:
    """Open the store at `target`. Without a target, open a dry-run store that is deleted when the application exits."""
    return Store(spark, target or new_scratch_path(spark, "output"))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
