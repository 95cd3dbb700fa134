"""Helpers for building small shop datasets and comparing results against SQL queries."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schema import MONEY, TABLES

_DEFAULTS_BY_TYPE = {"bigint": 1, "int": 1, "string": "x", MONEY: Decimal("1.00")}


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


@cache
def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_df(rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    schema = _ddl_to_arrow_schema(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return SparkSession.active().createDataFrame(table)


def add_export_file(folder: Path, table_name: str, rows: list[dict] | pa.Table) -> None:
    """Add a Parquet file to a table's export. Dict rows get a sequential key and required-column defaults if missing."""
    table = TABLES[table_name]
    if not isinstance(rows, pa.Table):
        defaults = {
            f.name: f.allowed[0] if f.allowed else _DEFAULTS_BY_TYPE[f.type]
            for f in table.fields
            if f.required
        }
        rows_with_defaults = [
            defaults | {table.key: row_id} | row for row_id, row in enumerate(rows, 1)
        ]
        rows = pa.Table.from_pylist(rows_with_defaults, _ddl_to_arrow_schema(table.ddl))
    export_path = folder / f"{table_name}.parquet"
    export_path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    pq.write_table(rows, export_path / ".writing")
    (export_path / ".writing").rename(
        export_path / f"part-{len(list(export_path.iterdir())):03d}.parquet"
    )


def write_shop_exports(folder: Path, **tables: list[dict]) -> str:
    """Write an export for every table, leaving unspecified tables empty."""
    for name in TABLES:
        add_export_file(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run DuckDB SQL over a folder of exports."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            export_path = Path(folder) / f"{name}.parquet"
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{export_path / '*.parquet' if export_path.is_dir() else export_path}'"
            )
        return conn.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""

    def sort_key(value):
        if isinstance(value, list | dict):
            return True, repr(value)
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(
        collect_rows(result, *columns), key=lambda row: tuple(map(sort_key, row))
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(left, right) -> bool:
    return (
        math.isclose(left, right)
        if isinstance(left, float) and isinstance(right, float)
        else left == right
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(*folders: str | Path) -> Iterator[None]:
    """Temporarily corrupt the data files in `folders`, so that any scan of them fails."""
    originals = {
        file: (file.read_bytes(), file.stat())
        for folder in folders
        for file in Path(folder).rglob("part-*")
    }
    assert originals

    def overwrite_preserving_timestamps(file: Path, content: bytes) -> None:
        file.write_bytes(content)
        os.utime(
            file, ns=(originals[file][1].st_atime_ns, originals[file][1].st_mtime_ns)
        )

    for file, (content, _) in originals.items():
        overwrite_preserving_timestamps(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, (content, _) in originals.items():
            overwrite_preserving_timestamps(file, content)
