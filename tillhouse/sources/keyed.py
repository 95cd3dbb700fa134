"""Stored tables partitioned by key, so that updates read and rewrite only the affected partitions."""

import re
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from tillhouse.operators.merge import upsert
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import KEY_PARTITION_COLUMN, Commit, Store

DEFAULT_PARTITIONS = 32
IDS_PER_RANGE_PARTITION = 1 << 20
MAX_RANGE_PARTITIONS = 1024


class Layout(NamedTuple):
    """Partition spec with `count` partitions, by hash of `key` or by ranges of `width` IDs assigned round-robin.

    Range partitioning suits sequential IDs, since recent ones share a partition. Partition directory
    names encode the layout, as in key_part=7of32, so that layouts can be distinguished.
    """

    key: str
    count: int
    width: int | None = None

    @classmethod
    def by_range(cls, key: str) -> "Layout":
        return cls(key, MAX_RANGE_PARTITIONS, IDS_PER_RANGE_PARTITION)

    @classmethod
    def by_hash(
        cls, key: str, store: Store, table_name: str, n_partitions: int | None = None
    ) -> "Layout":
        """Create a hash layout. `n_partitions` defaults to the stored table's count, then to `DEFAULT_PARTITIONS`."""
        stored_counts = (
            int(match[1])
            for path in store.paths(table_name)
            if (match := re.search(rf"/{KEY_PARTITION_COLUMN}=\d+of(\d+)$", path))
        )
        return cls(key, n_partitions or next(stored_counts, DEFAULT_PARTITIONS))

    @property
    def partition(self) -> Column:
        key_expr = (
            f"{self.key} div {self.width}" if self.width else f"xxhash64({self.key})"
        )
        return expr(f"concat(pmod({key_expr}, {self.count}), '{self._suffix}')")

    def divides(self, path: str) -> bool:
        """Return whether `path` is a partition directory of this layout."""
        return (
            re.search(rf"/{KEY_PARTITION_COLUMN}=\d+{self._suffix}$", path) is not None
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`: at most `count`, regardless of the number of rows."""
        return set(df.agg(collect_set(self.partition)).first()[0])

    def folders(self, paths: Collection[str], partitions: Collection[str]) -> list[str]:
        """Prune `paths` to the given partitions. Paths outside this layout are kept, since they may contain any key."""
        return [
            path
            for path in paths
            if not self.divides(path) or path.rpartition("=")[2] in partitions
        ]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Partition and sort `df` for writing. Rebalancing avoids small files and splits large partitions across tasks."""
        partitioned_df = df.withColumn(KEY_PARTITION_COLUMN, self.partition).hint(
            "rebalance", KEY_PARTITION_COLUMN
        )
        return partitioned_df.sortWithinPartitions(KEY_PARTITION_COLUMN, expr(self.key))

    @property
    def _suffix(self) -> str:
        return f"of{self.count}by{self.width}" if self.width else f"of{self.count}"


class KeyedTable:
    """A current-state table partitioned by a `Layout`. Data in another layout is repartitioned on the first change."""

    def __init__(
        self, store: Store, name: str, schema: StructType | str, layout: Layout
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.layout = layout

    def near(self, keys: DataFrame) -> DataFrame:
        """Read all rows from the partitions that `keys` map to."""
        paths = self.store.paths(self.name)
        return self._read(
            paths and self.layout.folders(paths, self.layout.partitions_of(keys))
        )

    def upsert(
        self,
        commit: Commit,
        changes: DataFrame,
        now: datetime | None = None,
        seed: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `changes` (one row per key) with `merge.upsert` and return the full table with each row's `action`.

        Only partitions with incoming changes are joined, and only those with modified rows are rewritten.
        If the table does not exist yet, it is initialized from `seed`.
        """
        key = self.layout.key
        paths = self.store.paths(self.name)
        changes = changes.withColumn(
            key, col(key).cast(self._read([]).schema[key].dataType)
        )
        if is_partitioned := self._is_divided():
            changes = materialize(changes, "changes")
        affected_paths = (
            self.layout.folders(paths, self.layout.partitions_of(changes))
            if is_partitioned
            else paths
        )
        current_df = (
            seed if seed is not None and not paths else self._read(affected_paths)
        )
        merged_df = materialize(upsert(current_df, changes, [key], now), "merged")

        changed_partitions = self.layout.partitions_of(
            merged_df.where("action != 'unchanged'")
        )
        output_df = merged_df.drop("action")
        if changed_partitions and is_partitioned:
            output_df = output_df.where(self.layout.partition.isin(changed_partitions))
            commit.exchange(
                self.name,
                self.layout.folders(paths, changed_partitions),
                self.layout.arrange(output_df),
            )
        elif changed_partitions or not paths:
            commit.replace(self.name, self.layout.arrange(output_df))
        unaffected_df = self._read(sorted(set(paths) - set(affected_paths)))
        return merged_df.unionByName(
            unaffected_df.withColumn("action", lit("unchanged"))
        )

    def replace_keys(
        self, commit: Commit, keys: DataFrame, replacement_df: DataFrame
    ) -> None:
        """Delete all rows matching `keys` and insert `replacement_df`, which may have any number of rows for each of them.

        Unpartitioned appends are also compacted into their partitions. No other partitions are rewritten.
        """
        paths = self.store.paths(self.name)
        key = self.layout.key
        affected_paths = [path for path in paths if not self.layout.divides(path)]
        if affected_paths != paths:
            partitions = self.layout.partitions_of(
                keys.select(key).union(self._read(affected_paths).select(key))
            )
            affected_paths = self.layout.folders(paths, partitions)
        current_df = self._read(affected_paths)
        retained_df = current_df.join(keys, key, "anti").select(*current_df.columns)
        commit.exchange(
            self.name,
            affected_paths,
            self.layout.arrange(retained_df.unionByName(replacement_df)),
        )

    def _is_divided(self) -> bool:
        return self.store.has(self.name) and all(
            map(self.layout.divides, self.store.paths(self.name))
        )

    def _read(self, paths: Collection[str]) -> DataFrame:
        return self.store.read_some(paths, self.schema)
