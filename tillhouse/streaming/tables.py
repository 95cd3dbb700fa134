"""Tables whose write cost depends on the micro-batch size, not on how long the stream has run.

Each batch appends its rows. Once a partition has `MAX_PARTS` parts, the next batch compacts them and its own
rows into a single part, so neither read overhead nor the part count grows with the number of batches.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache, lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from tillhouse.operators.relational import filter_new_rows
from tillhouse.sources.keyed import Layout
from tillhouse.sources.shop import apply_warehouse_layout
from tillhouse.sources.store import KEY_PARTITION_COLUMN, Commit, Store

MAX_PARTS = 32
SMALL_PART_BYTES = 256 << 20
# Separates the query ID from the batch ID in a streaming commit label.
BATCH_SUFFIX = "-batch"


def get_writer_id(label: str) -> str:
    """Return the query ID from a commit label. It is stable across restarts from the same checkpoint."""
    return label.rpartition(BATCH_SUFFIX)[0]


class Journal:
    """An append-only table. Only small parts are compacted, which bounds the cost of compaction.

    `layout` defaults to that of the warehouse table with the same name. Paths in `fixed` are never compacted.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        layout: Layout | None = None,
        fixed: Iterable[str] = (),
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.layout = layout
        self._fixed = set(fixed)
        self._size = cache(
            lambda path: store.folder.size(path.removeprefix(f"{store.folder.path}/"))
        )

    def add(self, commit: Commit, df: DataFrame) -> None:
        candidate_parts = _find_parts_to_compact(
            path for path in self.store.paths(self.name) if path not in self._fixed
        )
        parts_to_compact = _find_parts_to_compact(
            path for path in candidate_parts if self._size(path) < SMALL_PART_BYTES
        )
        if parts_to_compact:
            df = df.unionByName(self.store.read_some(parts_to_compact, self.schema))
        commit.exchange(
            self.name,
            parts_to_compact,
            (
                self.layout.arrange(df)
                if self.layout
                else apply_warehouse_layout(df, self.name)
            ),
        )

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys`, using partition pruning and a range filter on the layout key."""
        key_column = self.layout.key
        paths = self.store.paths(self.name)
        if not paths:
            return self.store.read_some([], self.schema)
        partitions, min_key, max_key = keys.agg(
            collect_set(self.layout.partition), F.min(key_column), F.max(key_column)
        ).first()
        df = self.store.read_some(
            self.layout.folders(paths, set(partitions)), self.schema
        )
        return df.where(col(key_column).between(lit(min_key), lit(max_key)))


class DeduplicatedAppendOnlyTable:
    """An `Journal` with one row per `key`, for a stream that already deduplicates its own rows.

    Streaming state does not cover rows written by a batch job or under another checkpoint. Those parts are excluded
    from compaction and checked for duplicates, but only when a batch's minimum key is at or below their maximum key.
    """

    def __init__(self, store: Store, name: str, schema: str, key: str):
        self.store = store
        self.name = name
        self.schema = schema
        self.key = key
        self._beside = lru_cache(maxsize=1)(self._open_beside)

    def add(self, commit: Commit, df: DataFrame, min_key: int | None) -> None:
        """Append rows whose keys no other writer has stored. `min_key` must be a lower bound on the keys in `df`."""
        writer_marker = f"-{get_writer_id(commit.label)}{BATCH_SUFFIX}"
        root = self.store.folder.path
        other_writer_paths = tuple(
            path
            for path in self.store.paths(self.name)
            if writer_marker not in path.removeprefix(root)
        )
        table, existing_keys_df, max_existing_key = self._beside(other_writer_paths)
        if None not in (min_key, max_existing_key) and min_key <= max_existing_key:
            df = filter_new_rows(df, existing_keys_df, self.key)
        table.add(commit, df)

    def _open_beside(
        self, other_writer_paths: tuple[str, ...]
    ) -> tuple[Journal, DataFrame, int | None]:
        existing_keys_df = self.store.read_some(other_writer_paths, self.schema).select(
            self.key
        )
        max_existing_key = (
            existing_keys_df.agg(F.max(self.key)).first()[0]
            if other_writer_paths
            else None
        )
        return (
            Journal(self.store, self.name, self.schema, fixed=other_writer_paths),
            existing_keys_df,
            max_existing_key,
        )


class MergedTable:
    """A table reduced to one row per key by an order-independent `merge` function.

    With a `layout`, each partition is compacted independently, and partitions no batch touches are never rewritten.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        ddl: str,
        merge: Callable[[DataFrame], DataFrame],
        layout: Layout | None = None,
    ):
        self.store = store
        self.name = name
        self.ddl = ddl
        self.merge = merge
        self.layout = layout

    def add(self, commit: Commit, df: DataFrame) -> None:
        """Merge `df` into the table. Its keys must be unique."""
        if parts_to_compact := _find_parts_to_compact(self.store.paths(self.name)):
            df = self.merge(
                df.unionByName(self.store.read_some(parts_to_compact, self.ddl))
            )
        commit.exchange(
            self.name, parts_to_compact, self.layout.arrange(df) if self.layout else df
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the whole table or, if `among` is given, only the matching rows, using partition pruning."""
        paths = self.store.paths(self.name)
        if among is not None and self.layout and paths:
            paths = self.layout.folders(paths, self.layout.partitions_of(among))
        df = self.store.read_some(paths, self.ddl)
        if among is not None:
            df = df.join(among, among.columns, "semi").select(*df.columns)
        return self.merge(df) if len(paths) > 1 else df


class UpsertTable:
    """A keyed table with last-write-wins semantics."""

    def __init__(
        self,
        store: Store,
        name: str,
        ddl: str,
        keys: Sequence[str],
        layout: Layout | None = None,
    ):
        self.keys = list(keys)
        versioned_ddl = f"{ddl}, is_deleted boolean, commit_number bigint"
        self._versions = MergedTable(store, name, versioned_ddl, self._newest, layout)

    def upsert(
        self, commit: Commit, df: DataFrame, covering: DataFrame | None = None
    ) -> None:
        """Upsert one row per key, and delete any keys in `covering` that are missing from `df`."""
        df = df.selectExpr("*", "false AS is_deleted")
        if covering is not None:
            df = df.join(covering, self.keys, "full").fillna(True, "is_deleted")
        self._versions.add(
            commit, df.selectExpr("*", f"{commit.number}L AS commit_number")
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by `among` as in `MergedTable.read`."""
        return (
            self._versions.read(among)
            .where("NOT is_deleted")
            .drop("is_deleted", "commit_number")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.keys)
            .agg(expr("max_by(struct(*), commit_number) AS newest"))
            .select("newest.*")
        )


def _find_parts_to_compact(paths: Iterable[str]) -> list[str]:
    """Return the paths in partitions with at least `MAX_PARTS` parts. A table not partitioned by key is one partition."""
    parts_by_partition = defaultdict(list)
    for path in paths:
        parts_by_partition[path.partition(f"/{KEY_PARTITION_COLUMN}=")[2]].append(path)
    return [
        path
        for parts in parts_by_partition.values()
        if len(parts) >= MAX_PARTS
        for path in parts
    ]
