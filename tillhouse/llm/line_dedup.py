"""Removal of later copies of repeated runs of lines, through a suffix array over line ids. SQL only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    expr,
    flatten,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import (
    join_spans,
    map_span_gaps,
    digest,
    compute_and_checkpoint,
    document_key,
    elements,
    non_blank_lines,
    is_filled,
    let,
    merged_spans,
    unpack_row,
)
from tillhouse.llm.suffix_array import SLICE_ROWS, compute_lcp_array, rank_suffixes
from tillhouse.operators.ordered import with_previous
from tillhouse.operators.relational import join_summary
from tillhouse.sources.scratch import materialize


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Delete every line that lies in a run of `min_lines` or more which also starts at an earlier place.

    Places are ordered by `doc_id` and line, so the first copy of each run stays. Runs may overlap
    and repeat within a document, but never cross documents. Lines end at "\\n" and are compared
    exactly. Blank lines neither count nor interrupt a run, and go only from within a deleted one.
    Each row stays, with its new `text` and `n_removed_lines`.

    A null or empty text is unchanged, and an empty table gives an empty table. Repeated rows are one
    document and all get its result. Different texts under one id, or without one, are ordered by a
    hash of the text. A longer repeated run costs one more round per doubling of its length. Other
    columns stay, but a caller's `n_removed_lines` is overwritten.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    spans = compute_and_checkpoint(
        docs.sparkSession,
        "line-runs",
        lambda: merged_spans(_find_duplicate_runs(docs, min_lines)),
    )
    text = col("row.text")
    return unpack_row(
        join_spans(docs, spans),
        text=when(
            size("spans") > 0, let(split(text, "\n"), _remove_line_spans)
        ).otherwise(text),
        n_removed_lines=expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
    )


def _find_duplicate_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    """The later copies of maximal repeated runs: a document's `key`, and `start` and `end` among its filled lines."""
    stretches = materialize(_find_candidate_segments(docs, min_lines), "line-stretches")
    # Equal stretches have equal suffixes, so the earliest is sorted for all of them.
    earliest = stretches.groupBy("symbols").agg(
        F.min(struct("key", "first_line")).alias("origin")
    )
    earliest = earliest.select(
        "symbols", "origin.*", monotonically_increasing_id().alias("sequence")
    )
    earliest = materialize(earliest, "line-sequences")
    copies = stretches.join(earliest, ["key", "first_line"], "anti")

    suffixes = rank_suffixes(earliest)
    # An interval is a longest range of the suffix array whose neighbours all share `min_lines`.
    prefixes = compute_lcp_array(suffixes).where(f"length >= {min_lines}")
    opening = f"if(lcp < {min_lines}, rank, NULL)"
    intervals = with_previous(
        prefixes, [], ["rank"], opening, "opened", SLICE_ROWS
    ).selectExpr(
        "rank",
        f"coalesce({opening}, opened) AS opened",
        f"if(lcp < {min_lines}, length, lcp) AS depth",
    )
    members = suffixes.join(earliest, "sequence").join(intervals, "rank")
    members = members.selectExpr(
        "opened", "depth", "struct(key, first_line + start AS start) AS place"
    )
    members = materialize(members, "line-intervals")
    runs = members.groupBy("opened").agg(
        F.min("depth").alias("n_lines"), F.min("place").alias("first_place")
    )
    return (
        join_summary(members, runs, ["opened"])
        .where("place != first_place")
        .selectExpr("place.*", "place.start + n_lines AS end")
        .unionByName(
            copies.selectExpr(
                "key", "first_line AS start", "first_line + size(symbols) AS end"
            )
        )
    )


def _find_candidate_segments(docs: DataFrame, min_lines: int) -> DataFrame:
    """The longest stretches of lines that each occur twice, as line ids. No repeated run can reach beyond one."""
    lines = docs.select(
        document_key().alias("key"),
        transform(non_blank_lines(col("text")), digest).alias("lines"),
    )
    lines = materialize(
        lines.select("key", posexplode_outer("lines").alias("number", "line")), "lines"
    )
    repeated = lines.dropna().groupBy("line").count().where("count > 1")
    ids = materialize(
        repeated.select("line", monotonically_increasing_id().alias("id")), "line-ids"
    )
    return (
        lines.join(ids, "line")
        .distinct()
        .withColumn(
            "n_skipped",
            col("number")
            - row_number().over(Window.partitionBy("key").orderBy("number")),
        )
        .groupBy("key", "n_skipped")
        .agg(sort_array(collect_list(struct("number", "id"))).alias("lines"))
        .where(size("lines") >= min_lines)
        .selectExpr("key", "lines[0].number AS first_line", "lines.id AS symbols")
    )


def _remove_line_spans(lines: Column) -> Column:
    def cut(numbers: Column) -> Column:
        spans = transform(
            "spans",
            lambda span: struct(
                numbers[span["start"]].alias("start"),
                (numbers[span["end"] - 1] + 1).alias("end"),
            ),
        )
        kept = map_span_gaps(
            spans, size(lines), lambda start, end: elements(lines, start, end)
        )
        return array_join(flatten(kept), "\n")

    return let(
        array_compact(
            transform(lines, lambda line, number: when(is_filled(line), number))
        ),
        cut,
    )
