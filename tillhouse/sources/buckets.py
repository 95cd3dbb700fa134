"""Directories of bucketed files, which Spark can join and group on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is temporarily registered as
an external table for a read or write. The bucket spec is encoded in the directory name.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Buckets(NamedTuple):
    """Bucket spec that hashes rows into `count` buckets on the `key` column."""

    key: str
    count: int

    @classmethod
    def of_folder(cls, path: str) -> "Buckets | None":
        match = re.search(r"\.in-(\d+)-buckets-of-(\w+)$", path)
        return match and cls(match[2], int(match[1]))

    @property
    def suffix(self) -> str:
        """The directory name suffix that encodes this bucket spec."""
        return f".in-{self.count}-buckets-of-{self.key}"

    def write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket to a new directory."""
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temp_catalog_entry(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        """Read sibling directories in a single scan, since a union would lose the bucketing."""
        schema = schema or spark.read.parquet(*paths).schema
        parents, _, dir_names = zip(*(path.rpartition("/") for path in paths))
        location = f"{parents[0]}/{{{','.join(dir_names)}}}".replace(
            "\\", "\\\\"
        ).replace("'", "\\'")
        with _temp_catalog_entry(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema if isinstance(schema, str) else schema.toDDL()}) USING parquet
                    CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'"""
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing query plans stay valid."""
    table_name = f"tillhouse_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
