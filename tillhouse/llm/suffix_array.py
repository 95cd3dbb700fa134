"""The suffix array of a table of sequences, by prefix doubling, with its longest common prefixes. SQL only."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr, lead, rank, struct

from tillhouse.operators.ordered import with_exclusive_prefix_sum
from tillhouse.operators.relational import union_all
from tillhouse.sources.scratch import materialize, materialize_with_aggregate

# Sorts before every symbol and rank, so that a suffix comes before those that it is a prefix of.
_END = -1
# Scans over large classes and the whole array are sliced finely, so that they use all tasks at any size.
SLICE_ROWS = 8
# The most suffixes of one rank that meet in a task. It changes no result.
SMALL_CLASS = 512


def rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the lists of non-negative `symbols`, each of which has a unique `sequence` number.

    One row per suffix: `sequence`, `start`, `length`, its `rank` (the number of smaller suffixes, so
    equal ones tie), and the `ranks` that it had by its first 1, 2, 4, ... symbols.

    A round orders each class of equal rank by the rank of the suffix as far ahead as ranks then
    reach. Ranks only move within their class, so a suffix that is told apart is not sorted again, and
    a sequence leaves the loop with its last such suffix. Each round also learns the sizes of the next
    one's classes. Only those of up to `SMALL_CLASS` members are gathered; the others are counted.
    """
    suffixes = sequences.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols) AS (start, ahead)"
    )
    suffixes = suffixes.selectExpr(
        "sequence",
        "start",
        "size - start AS length",
        "0L AS rank",
        "cast(array() AS array<long>) AS ranks",
        "ahead",
    )
    own = Window.partitionBy("sequence").orderBy("start")
    parts = [_refine_ranks_by_counting(suffixes)]
    finished = []
    whole = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for reach in (2**level for level in count()):
        n_tied = expr(f"if(length >= {reach}, n_tied, 1)")
        refined = union_all(parts).select(
            "sequence",
            "start",
            "length",
            "rank",
            array_append("ranks", col("rank")).alias("ranks"),
            lead("rank", reach, _END).over(own).alias("ahead"),
            n_tied.alias("n_tied"),
            (F.max(n_tied).over(whole) > 1).alias("is_open"),
        )
        refined, largest = materialize_with_aggregate(
            refined, "suffix-ranks", "coalesce(max(n_tied), 1)"
        )
        finished.append(refined.where("NOT is_open"))
        if largest == 1:
            # Every later step would otherwise scan the tables of all rounds.
            return materialize(
                union_all(finished).drop("ahead", "n_tied", "is_open"), "suffix-array"
            )
        small = refined.where(f"n_tied BETWEEN 2 AND {SMALL_CLASS}")
        parts = [
            refined.where("is_open AND n_tied = 1"),
            _refine_ranks_by_sorting(small),
        ]
        if largest > SMALL_CLASS:
            parts.append(
                _refine_ranks_by_counting(refined.where(f"n_tied > {SMALL_CLASS}"))
            )


def _refine_ranks_by_sorting(tied: DataFrame) -> DataFrame:
    """Each suffix's new `rank` by what lies `ahead`, and the `n_tied` that share it. One shuffle, for small classes."""
    in_class = Window.partitionBy("rank").orderBy("ahead")
    n_tied = F.count("*").over(
        in_class.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return tied.withColumns(
        {"rank": col("rank") + rank().over(in_class) - 1, "n_tied": n_tied}
    )


def _refine_ranks_by_counting(tied: DataFrame) -> DataFrame:
    """The same for classes of any size: equal members are counted where they lie, and the counts summed in slices."""
    classes = materialize(
        tied.groupBy("rank", "ahead").agg(F.count("*").alias("n_tied")), "suffix-counts"
    )
    classes = with_exclusive_prefix_sum(
        classes, ["rank"], ["ahead"], "n_tied", "n_smaller", SLICE_ROWS
    )
    refined = tied.drop("n_tied").join(classes, ["rank", "ahead"])
    return refined.withColumn("rank", expr("rank + n_smaller")).drop("n_smaller")


def compute_lcp_array(suffixes: DataFrame) -> DataFrame:
    """For each `rank` of `ranked_suffixes`: the suffix's `length`, and the `lcp` that it shares with the rank before.

    Two suffixes that had the same rank for 2^k symbols and no more both jump that far, and are
    compared again. So a prefix of any length takes at most one round per bit, and no symbol is read.
    """
    classes = suffixes.groupBy("rank").agg(
        F.count("*").alias("n_equal"),
        F.min(struct("sequence", "start", "length", "ranks")).alias("upper"),
    )
    classes = materialize(classes, "suffix-classes")
    pairs = classes.join(
        classes.selectExpr("rank + n_equal AS rank", "upper AS lower"), "rank", "left"
    )
    pairs = pairs.selectExpr("rank", "upper.length", "0 AS lcp", "lower", "upper")
    places = suffixes.selectExpr(
        "struct(sequence, start) AS place",
        "struct(sequence, start, length, ranks) AS suffix",
    )

    finished = []
    while True:
        n_levels = "size(filter(zip_with(lower.ranks, upper.ranks, (a, b) -> a = b), same -> same))"
        jumped = pairs.selectExpr(
            "*", f"coalesce(shiftright(shiftleft(1, {n_levels}), 1), 0) AS jump"
        ).selectExpr(
            "rank",
            "length",
            "lcp + if(lower IS NULL, 0, jump) AS lcp",
            *(
                f"struct({side}.sequence, {side}.start + jump AS start) AS {side}_place"
                for side in ("lower", "upper")
            ),
            "jump > 1 AND jump < lower.length AS is_open",
        )
        jumped, any_open = materialize_with_aggregate(
            jumped, "suffix-prefixes", "bool_or(is_open)"
        )
        finished.append(jumped.where("NOT is_open").select("rank", "length", "lcp"))
        if not any_open:
            return union_all(finished)
        pairs = jumped.where("is_open")
        for side in ("lower", "upper"):
            pairs = pairs.join(places.toDF(f"{side}_place", side), f"{side}_place")
