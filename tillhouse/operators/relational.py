"""Join, union and aggregation helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate over the same keys, allowing skewed keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    but an aggregate is already partitioned by its keys. Hiding that partitioning from the optimizer
    costs one extra shuffle of the small side and enables the skew join optimization.
    """
    rekeyed = summary.withColumn(keys[0], expr(f"greatest({keys[0]}, {keys[0]})"))
    return df.join(rekeyed, list(keys), how)


def filter_to_key_range(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the `existing` rows whose `key` is between the minimum and maximum in `incoming`.

    Ids are assigned sequentially, so a batch spans a narrow range and Parquet statistics let
    the scan skip the rest of the history. A late-arriving row only widens the range.
    """
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    return existing.where(col(key).between(lit(min_key), lit(max_key)))


def filter_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the `incoming` rows whose `key` is not in `existing`."""
    return incoming.join(
        filter_to_key_range(existing.select(key), incoming, key), key, "anti"
    )


def filter_by_user(df: DataFrame, user_id: int | None) -> DataFrame:
    """Return the given user's rows, or all rows if `user_id` is None."""
    return df if user_id is None else df.where(col("user_id") == user_id)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns."""
    return spark.range(0, 1, 1, 1).select()


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, since Spark's `rollup` produces no grand total for an empty input."""
    return union_all([df, single_row_df(df.sparkSession)])


def sum_by_label(df: DataFrame, label_col: str, labels: Iterable[str]) -> DataFrame:
    """Sum all other columns by `label_col`. Any of the `labels` missing from the input gets a row of zeros."""
    expected_labels = single_row_df(df.sparkSession).select(
        explode(lit(list(labels))).alias(label_col)
    )
    sum_exprs = [
        expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in df.columns
        if column != label_col
    ]
    return union_all([df, expected_labels]).groupBy(label_col).agg(*sum_exprs)


def sum_by_part(parts: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Sum each part's columns in a single shuffle, returning one row per part with its name in `label_col`."""
    return sum_by_label(
        union_all(df.withColumn(label_col, lit(name)) for name, df in parts.items()),
        label_col,
        parts,
    )


def count_rows(
    tables: Mapping[str, DataFrame], label_col: str, count_col: str = "n_rows"
) -> DataFrame:
    """Return one row per table with its row count."""
    return sum_by_part(
        {name: df.selectExpr(f"1L AS {count_col}") for name, df in tables.items()},
        label_col,
    )
