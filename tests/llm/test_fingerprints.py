from itertools import product

import xxhash
from pyspark.sql.functions import col, expr

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_rows
from tillhouse.llm.fingerprints import diff_fingerprints, with_changes, with_fingerprint


def lines(*numbers: int) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def hash_lines(text: str | None) -> set[int]:
    non_blank_lines = (
        line for line in (text or "").encode().split(b"\n") if line.strip()
    )
    return {
        int.from_bytes(xxhash.xxh64_digest(line, seed=42), signed=True)
        for line in non_blank_lines
    }


def make_versions_df(pairs):
    return make_df(pairs, "old string, new string")


def test_peeling_recovers_all_added_and_removed_lines(spark):
    pairs = [
        *product(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[:7]),
        *[(lines(1, 1, 2), lines(2, 1))] * 2,
    ]
    pairs += [(lines(*range(n)), lines(*range(n // 3, n + n % 7))) for n in range(200)]
    pairs += [(lines(*range(20_000)), lines(*range(10_000, 30_000)))]
    diff_df = with_changes(
        with_conflicting_columns(make_versions_df(pairs), "changes"),
        "old",
        "new",
        "changes",
    )
    rows = collect_rows(diff_df, "old", "new", "changes")
    assert len(rows) == len(pairs) and preserves_conflicting_columns(diff_df)
    for old, new, changes in rows:
        old, new = hash_lines(old), hash_lines(new)
        assert changes["is_complete"]
        assert (changes["removed"], changes["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1.0
        )
    assert "Exchange" not in get_physical_plan(
        diff_df
    ) and "Python" not in get_physical_plan(diff_df)


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    pairs = [
        (lines(*range(5000)), lines(*range(shift, 5000 + shift))) for shift in (3, 40)
    ]
    assert collect_rows(
        with_changes(make_versions_df(pairs), "old", "new", "changes").select(
            "changes.n_cells"
        )
    ) == [(36,), (144,)]


def test_compares_stored_fingerprints_without_source_text(spark):
    pairs = [
        (None, ""),
        (lines(*range(900)), lines(*range(1, 901))),
        (lines(*range(900)), lines(0)),
    ]
    fingerprints_df = with_fingerprint(
        with_fingerprint(make_versions_df(pairs), "old", "old"), "new", "new"
    )
    changes_df = fingerprints_df.select(
        expr("old = new AS same"), diff_fingerprints(col("old"), col("new")).alias("of")
    )
    assert collect_rows(changes_df.select("same", "of.is_complete", "of.likeness")) == [
        (True, True, 1.0),
        (False, True, 899 / 901),
        (False, False, None),
    ]


def test_revised_paragraph_counts_once_and_adds_no_similarity(spark):
    first, second, other = (generate_text(seed, 30) for seed in range(3))
    expected = {
        (first, f"{first} é"): (1, 0.0),
        (first, f"漢 {first}"): (1, 0.0),
        (first, f"{first[:90]}!{first[90:]}"): (1, 0.0),
        (first, f"({first})"): (0, 0.0),
        (first, other): (0, 0.0),
        (first, f"{first} a\n{first} b"): (1, 0.0),
        (f"{first}\n{second}", f"{first}\n{second} more"): (1, 1 / 3),
        (f"{first}\n{second}", f"{first}.\n{second}.\n{other}"): (2, 0.0),
    }
    diff_df = with_changes(make_versions_df(expected), "old", "new", "changes")
    fingerprints_df = with_fingerprint(
        with_fingerprint(make_versions_df(expected), "old", "old"), "new", "new"
    )
    for changes_df in (
        diff_df,
        fingerprints_df.withColumn(
            "changes", diff_fingerprints(col("old"), col("new"))
        ),
    ):
        assert collect_rows(
            changes_df.select("changes.n_revised", "changes.likeness")
        ) == list(expected.values())


def test_handles_empty_input(spark):
    assert (
        with_changes(
            with_fingerprint(make_versions_df([]), "old"), "old", "new", "changes"
        ).collect()
        == []
    )
