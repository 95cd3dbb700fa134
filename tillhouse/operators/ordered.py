"""Skew-tolerant ordered operations within groups.

A window function processes each group in a single task. The prefix scans here first sample the
input to detect skewed groups, and split those into slices of consecutive rows. Each slice is a
separate window partition, and one summary row per slice carries the result across boundaries.

`keys` are the grouping columns and may be empty. `order` lists the sort columns (ascending, nulls
first), which must uniquely identify rows within a group. The input is read more than once, so
materialize it if it is expensive. `slice_rows` overrides the session's minimum average slice size.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, lit, sort_array
from pyspark.sql.types import ArrayType

from tillhouse.operators.relational import join_summary, union_all
from tillhouse.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.tillhouse.sliceRows"
DEFAULT_SLICE_ROWS = 1000
BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 16_000
MIN_BOUNDARIES_PER_GROUP = 3

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: str, k: int, output_col: str = "position"
) -> DataFrame:
    """Return the first `k` rows of each group by the SQL sort expression `order`, numbered from 1.

    Spark also applies the limit on the map side, so a skewed group shuffles only `k` rows per task.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return df.withColumn(output_col, row_number).where(f"{output_col} <= {int(k)}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group by the SQL sort expression `order`."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    output_col: str,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add the sum of the expression `value` over the group's preceding rows, or 0 for its first row."""
    scanned = _prefix_scan(
        df,
        keys,
        order,
        value,
        running="sum({})",
        per_slice=f"sum({value})",
        slice_rows=slice_rows,
    )
    return scanned.withColumn(
        output_col, expr("coalesce(_within, 0) + coalesce(_carried, 0)")
    ).drop("_within", "_carried")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group. With no keys, this generates ids for the whole table."""
    return with_exclusive_prefix_sum(df, keys, order, "1L", output_col).withColumn(
        output_col, expr(f"{output_col} + {int(start)}")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    output_col: str,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add the last non-null result of the expression `value` among the group's preceding rows."""
    last_value = f"max_by({value}, struct({', '.join(order)})) FILTER (WHERE {value} IS NOT NULL)"
    scanned = _prefix_scan(
        df,
        keys,
        order,
        value,
        running="last({}, true)",
        per_slice=last_value,
        slice_rows=slice_rows,
    )
    return scanned.withColumn(output_col, expr("coalesce(_within, _carried)")).drop(
        "_within", "_carried"
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker: str,
    output_col: str,
) -> DataFrame:
    """Add, as a struct, the latest `history` row with the same keys and a `time_col` at or before the row's.

    Both sides need the `keys` and `time_col` columns, and a `tiebreaker` column that is unique within
    them; ties in the history resolve to the greatest `tiebreaker`. The two sides are unioned and scanned
    in time order rather than joined, so the cost stays linear however long a key's history is.
    """
    payload_cols = [column for column in history.columns if column not in keys]
    history_records = history.dropna(subset=[*keys, time_col]).selectExpr(
        *keys,
        time_col,
        tiebreaker,
        "false AS _asks",
        f"struct({', '.join(payload_cols)}) AS _known",
    )
    merged = materialize(
        union_all([df.selectExpr("*", "true AS _asks"), history_records]), "as-of"
    )
    return (
        with_previous(
            merged, keys, [time_col, "_asks", tiebreaker], "_known", output_col
        )
        .where("_asks")
        .drop("_asks", "_known")
    )


def exact_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Compute each group's median from one row per distinct `value_col`, with its frequency in `count_col`.

    Avoids Spark's built-in `median`, which collects all values of a group in a single task.
    """
    group_sizes = histogram.groupBy(*keys).agg(expr(f"sum({count_col}) AS _size"))
    cumulative = join_summary(
        with_exclusive_prefix_sum(histogram, keys, [value_col], count_col, "_before"),
        group_sizes,
        keys,
    )
    median_bins = cumulative.where(
        f"2 * _before <= _size AND 2 * (_before + {count_col}) >= _size"
    )
    return median_bins.groupBy(*keys).agg(expr(f"avg({value_col}) AS {output_col}"))


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    running: str,
    per_slice: str,
    slice_rows: int | None,
) -> DataFrame:
    """Add the `running` aggregate over the slice's preceding rows as `_within` and preceding slices as `_carried`."""

    def build_window_sql(
        column: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> str:
        partition_by = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        return f"{running.format(column)} OVER ({partition_by} ORDER BY {', '.join(sort_cols)} {_PRECEDING_ROWS_FRAME})"

    boundaries = _sample_slice_boundaries(df, keys, order, slice_rows)
    if keys and not boundaries:
        return df.selectExpr(
            "*",
            f"{build_window_sql(value, keys, order)} AS _within",
            "NULL AS _carried",
        )

    is_skewed = (
        f"{_group_hash(keys)} IN ({', '.join(map(str, boundaries))})"
        if keys
        else "true"
    )
    sliced = _with_slice(
        df, [*keys, *order], list(chain(*boundaries.values())), is_skewed
    )
    slice_keys = [*keys, "_slice"]
    scanned = sliced.selectExpr(
        "*", f"{build_window_sql(value, slice_keys, order)} AS _within"
    )
    if not boundaries:
        return scanned.selectExpr("*", "NULL AS _carried").drop("_slice")

    # Safe to broadcast: at most two rows per boundary, regardless of input size.
    slice_id = f"struct({', '.join(slice_keys)})"
    slice_prefixes = (
        sliced.where(is_skewed)
        .groupBy(*slice_keys)
        .agg(expr(f"{per_slice} AS _summary"))
        .selectExpr(
            f"{slice_id} AS _into",
            f"{build_window_sql('_summary', keys, ['_slice'])} AS _carried",
        )
    )
    return scanned.join(
        broadcast(slice_prefixes), expr(f"{slice_id} = _into"), "left"
    ).drop("_slice", "_into")


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0"


def _sample_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: int | None = None,
) -> dict[int, list[str]]:
    """Return uniformly sampled JSON boundaries by group hash, for groups larger than half a shuffle partition.

    Rows are hashed into at most `MAX_BOUNDARIES` buckets and each bucket contributes the row with
    the lowest hash, so the sample size is bounded without counting the rows first.
    """
    conf = df.sparkSession.conf
    slice_rows = slice_rows or int(
        conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    sort_key = ", ".join([*keys, *order])
    samples = (
        df.withColumn("_draw", expr(f"xxhash64({sort_key})"))
        .where(f"_draw % {slice_rows} = 0")
        .groupBy(
            expr(
                f"pmod(_draw div {slice_rows}, {min(BOUNDARIES_PER_PARTITION * n_partitions, MAX_BOUNDARIES)})"
            )
        )
        .agg(
            expr(
                f"min_by(struct({_group_hash(keys)}, to_json(struct({sort_key}))), _draw)"
            )
        )
        .collect()
    )
    boundaries_by_group = defaultdict(list)
    for _, (group_hash, boundary) in samples:
        boundaries_by_group[group_hash].append(boundary)
    min_boundaries = max(MIN_BOUNDARIES_PER_GROUP, len(samples) / (2 * n_partitions))
    return {
        group_hash: boundaries
        for group_hash, boundaries in boundaries_by_group.items()
        if len(boundaries) >= min_boundaries
    }


def _with_slice(
    df: DataFrame, sort_cols: Sequence[str], boundaries: list[str], is_skewed: str
) -> DataFrame:
    """Add `_slice`: the number of boundaries at or before the row if `is_skewed` is true, otherwise 0.

    The boundaries are embedded as a literal, so slice assignment is deterministic across task retries.
    """
    boundary_array = sort_array(
        from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(df.select(*sort_cols).schema)
        )
    )
    steps = ", ".join(
        str(2**power) for power in reversed(range(max(len(boundaries), 1).bit_length()))
    )
    binary_search = f"""
        transform(array(struct({", ".join(sort_cols)})), _row ->
            aggregate(array({steps}), 0, (_low, _step) -> if(get(_cuts, _low + _step - 1) <= _row, _low + _step, _low))
        )[0]
    """
    slice_expr = f"if({is_skewed}, {binary_search}, 0) AS _slice"
    return df.withColumn("_cuts", boundary_array).selectExpr(
        "* EXCEPT (_cuts)", slice_expr
    )
