"""Conform incoming rows to a table's schema and apply them as updates or upserts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tillhouse.functions.utc import timestamp_literal
from tillhouse.sources.schema import NOW, Field, Table


def conform(
    df: DataFrame, table: Table, now: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast `df` to the table's schema. Missing columns take their default; explicit nulls are preserved.

    Extra columns are dropped unless listed in `keep`.
    """
    input_columns = set(df.columns)

    def build_column(field: Field) -> Column:
        if field.name not in input_columns and field.default == NOW:
            return timestamp_literal(now).alias(field.name)
        source_expr = (
            field.name if field.name in input_columns else field.default or "NULL"
        )
        return expr(f"CAST({source_expr} AS {field.type}) AS {field.name}")

    return df.select(*map(build_column, table.fields), *keep)


def update(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update matching rows from `changes` (one row per key), preserving column types. No rows are inserted.

    Unlike the full join in `upsert`, the left join lets Spark broadcast `changes` when it is small.
    """
    update_columns = [column for column in changes.columns if column != key]
    joined = current.join(
        changes.select(key, struct(*update_columns).alias("_change")), key, "left"
    )
    update_exprs = {
        column: expr(f"if(_change IS NULL, {column}, _change.{column})").cast(
            current.schema[column].dataType
        )
        for column in update_columns
    }
    return joined.withColumns(update_exprs).select(*current.columns)


def upsert(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    now: datetime | None = None,
) -> DataFrame:
    """Upsert `changes` (one row per key) into `current` and add an `action` column.

    Only the columns in `changes` are overwritten, including with nulls. Column types are preserved, so the
    changes must be castable to them. The action is inserted, updated or unchanged. If `now` is provided,
    it sets `created_at` on inserted rows and `updated_at` on inserted and updated rows.
    """
    changes = changes.select(
        *(
            col(name).cast(current.schema[name].dataType).alias(name)
            for name in changes.columns
        )
    )
    update_columns = [column for column in changes.columns if column not in keys]
    is_unchanged = " AND ".join(
        f"_change.{column} <=> {column}" for column in update_columns
    )
    joined = current.selectExpr("*", "true AS _stored").join(
        changes.selectExpr(*keys, f"struct({', '.join(update_columns)}) AS _change"),
        list(keys),
        "full",
    )
    merged = joined.selectExpr(
        *(
            (
                f"if(_change IS NULL, {column}, _change.{column}) AS {column}"
                if column in update_columns
                else column
            )
            for column in current.columns
        ),
        f"""CASE WHEN _stored IS NULL THEN 'inserted'
                 WHEN _change IS NULL OR {is_unchanged} THEN 'unchanged'
                 ELSE 'updated' END AS action""",
    )
    if now is None:
        return merged
    return merged.withColumns(
        {
            "created_at": when(
                expr("action = 'inserted'"), timestamp_literal(now)
            ).otherwise(col("created_at")),
            "updated_at": when(
                expr("action != 'unchanged'"), timestamp_literal(now)
            ).otherwise(col("updated_at")),
        }
    )
