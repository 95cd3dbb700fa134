import os
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, settings
from tillhouse.llm import suffix_array
from tillhouse.llm.corpus import document_key
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.queries import documents_without_repeated_lines
from tillhouse.llm.suffix_array import compute_lcp_array, rank_suffixes
from tillhouse.operators.ordered import SLICE_ROWS_SETTING


def assert_matches_brute_force(docs, min_lines):
    seen, expected = set(), {}
    rows = collect_rows(docs.orderBy(document_key()), "doc_id", "text")
    for doc_id, text in dict.fromkeys(rows):
        lines = (text or "").split("\n")
        non_blank = [
            number for number, line in enumerate(lines) if line.strip(" \t\r\v\f")
        ]
        duplicates = set()
        for i in range(len(non_blank) - min_lines + 1):
            window = tuple(lines[number] for number in non_blank[i : i + min_lines])
            duplicates.update(range(i, i + min_lines) if window in seen else ())
            seen.add(window)
        removed_indices = {
            n
            for i in duplicates
            for n in range(
                non_blank[i],
                non_blank[i + 1] if i + 1 in duplicates else non_blank[i] + 1,
            )
        }
        deduplicated_text = "\n".join(
            line for number, line in enumerate(lines) if number not in removed_indices
        )
        expected[doc_id, text] = (doc_id, text and deduplicated_text, len(duplicates))
    result_df = remove_repeated_lines(docs, min_lines)
    assert Counter(
        collect_rows(result_df, "doc_id", "text", "n_removed_lines")
    ) == Counter(expected[row] for row in rows)
    return result_df


@pytest.mark.parametrize("small_class", [4, suffix_array.SMALL_CLASS])
def test_suffix_ranks_and_lcp_array_match_naive_sort(spark, monkeypatch, small_class):
    monkeypatch.setattr(suffix_array, "SMALL_CLASS", small_class)
    rng = Random(1)
    sequences = [
        [rng.randrange(3) for _ in range(rng.randint(1, 12))] for _ in range(40)
    ]
    sequences += [[0] * 23 + [1], [0] * 23 + [2], [0] * 16, [0] * 16]
    suffixes = sorted(
        (symbols[start:], seq_id, start)
        for seq_id, symbols in enumerate(sequences)
        for start in range(len(symbols))
    )
    sorted_suffixes = [suffix for suffix, _, _ in suffixes]
    with settings(spark, {SLICE_ROWS_SETTING: 1}):
        ranked_df = rank_suffixes(
            make_df(enumerate(sequences), "sequence long, symbols array<long>")
        )
    expected = {
        (seq_id, start, sorted_suffixes.index(suffix))
        for suffix, seq_id, start in suffixes
    }
    assert set(collect_rows(ranked_df, "sequence", "start", "rank")) == expected
    assert sorted(
        collect_rows(compute_lcp_array(ranked_df), "rank", "length", "lcp")
    ) == [
        (rank, len(pair[1]), len(os.path.commonprefix(pair)))
        for rank, pair in enumerate(pairwise([[], *sorted_suffixes]))
        if pair[0] != pair[1]
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_random_lines_match_brute_force(spark, min_lines):
    rng = Random(min_lines)
    choices = ["a", "b", "c", "d", "", " ", None]
    texts = [
        "\n".join(rng.choice(choices[:-1] + [str(rng.random())]) for _ in range(n % 25))
        for n in range(80)
    ]
    assert_matches_brute_force(documents(spark, texts), min_lines)


def test_report_removes_single_duplicate_line(spark, tmp_path):
    texts = ["a\nfooter\nb", "c\nfooter\nd", "footer", "e\nf\ne"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = documents_without_repeated_lines(spark, str(tmp_path))
    assert sorted(
        collect_rows(result_df, "doc_id", "text", "n_chars", "n_removed_lines")
    ) == [
        (0, "a\nfooter\nb", 10, 0),
        (1, "c\nd", 3, 1),
        (2, "", 0, 1),
        (3, "e\nf", 3, 1),
    ]


@pytest.mark.parametrize("min_lines", [1, 2])
def test_handles_edge_case_rows_and_conflicting_columns(spark, min_lines):
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    rows = [
        *EDGE_CASE_TEXTS,
        (50, "x\ny\nz"),
        (50, "x\ny\nz"),
        (50, "q\nx\ny"),
        (None, "y\n\nz\nr"),
        (None, None),
    ]
    rows += [
        (51, long_text),
        (52, f"new\n{long_text}\n"),
        (53, "same\n" * 9),
        (54, "only\nx\nshared"),
    ]
    rows += [(55, "\n".join(f"{number}\ntop\nmenu" for number in range(10_000)))]
    result_df = assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows), "n_removed_lines"), min_lines
    )
    assert preserves_conflicting_columns(result_df)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
