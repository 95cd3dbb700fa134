"""Incremental ingestion of shop files that are new or modified since a job's last commit."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.sources.schema import Table
from tillhouse.sources.shop import FILE_VERSIONS_SCHEMA, Shop
from tillhouse.sources.store import Commit, create_empty_df


class Arrivals:
    """Checkpoint state for the job whose commits are tagged `label`. A later `rebuild` commit invalidates it.

    State updates become visible only when the job commits, so a failed run marks no files as processed.
    """

    def __init__(self, shop: Shop, commit: Commit, label: str, rebuild: str):
        self._shop = shop
        self._commit = commit
        self._label = label
        self.is_resumed = [
            name for name in commit.store.labels() if name in (label, rebuild)
        ][-1:] == [label]

    def take(self, table: Table) -> DataFrame:
        """Read a table's new or modified files and record their versions. Some rows may already have been ingested."""
        state_table = f"{self._label}_files_of_{table.name}"
        df, file_versions = self._shop.unread(
            table.name, self.kept(state_table, FILE_VERSIONS_SCHEMA)
        )
        self._commit.replace(state_table, file_versions)
        return df.select(*table.columns)

    def kept(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table saved by the job's previous run, or return an empty DataFrame if not resuming."""
        return (
            self._commit.store.read_or_empty(name, schema)
            if self.is_resumed
            else create_empty_df(self._shop.spark, schema)
        )
