import os
from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import suffix_runs
from tillhouse.llm.anchors import Ranges, find_anchors, find_repeated_spans
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.suffix_runs import front_code, merge_runs, read_run


def find_removed_spans(texts: list[bytes], width: int) -> list[list[tuple[int, int]]]:
    window_counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    spans_by_doc = []
    for text in texts:
        spans = []
        for pos in range(len(text) - width + 1):
            if window_counts[text[pos : pos + width]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + width,
                    )
                )
        spans_by_doc.append(spans)
    return spans_by_doc


def assert_matches_brute_force(docs, width, **options):
    rows = docs.select("doc_id", "text").collect()
    texts = [(text or "").encode() for _, text in rows]
    expected = Counter()
    for (doc_id, text), data, spans in zip(
        rows, texts, find_removed_spans(texts, width)
    ):
        retained_segments = [
            data[start:end]
            for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(data), 0)])
        ]
        expected_text = text and "".join(
            segment.decode(errors="ignore") for segment in retained_segments
        )
        expected[
            doc_id, expected_text, len(data), tuple(spans), b"".join(retained_segments)
        ] += 1
    result_df = remove_repeated_substrings(docs, width, **options)
    actual = result_df.select("doc_id", "text", "n_bytes", "spans", "kept").collect()
    assert (
        Counter(
            (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
        )
        == expected
    )
    return result_df


def make_sorted_run(strings):
    return read_run(
        front_code([(string, b"", 0, -1, -2, 3) for string in sorted(strings)])
    )


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1), max_size=9
    )
)
@settings(deadline=None)
def test_merge_runs_yields_sorted_suffixes_with_common_prefix_lengths(runs):
    merged = [
        (prefix_length, suffix[0])
        for prefix_length, suffix in merge_runs([make_sorted_run(run) for run in runs])
    ]
    strings = sorted(string for run in runs for string in run)
    assert merged == [
        (len(os.path.commonprefix(pair)), pair[1]) for pair in pairwise([b"", *strings])
    ]


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    strings = [b"x" * 500 + b"%04d" % i for i in range(800)]
    runs = [make_sorted_run(strings[start::8]) for start in range(8)]
    original_common_prefix = suffix_runs.common_prefix
    bytes_compared = []

    def common_prefix_spy(a, b, known_length):
        bytes_compared.append(original_common_prefix(a, b, known_length) - known_length)
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(runs))) == 800
    assert sum(bytes_compared) <= 7 * 500 + 4 * 800


@given(
    st.lists(st.text("ab", max_size=120).map(str.encode), max_size=8),
    st.integers(1, 20),
    st.integers(1, 3),
)
@settings(deadline=None, max_examples=300)
def test_range_partitioned_anchor_suffixes_find_all_repeated_windows(
    texts, width, spread
):
    ranges = Ranges.from_sample(
        (context for text in texts for _, context in find_anchors(text, width)),
        width,
        5,
        spread,
    )
    suffixes = [
        suffix
        for doc_id, text in enumerate(texts)
        for suffix in ranges.suffixes(text, doc_id, 0)
    ]
    covered = set()
    for _, partition in groupby(
        sorted(suffixes, key=lambda suffix: (suffix[2], suffix[0])),
        lambda suffix: suffix[2],
    ):
        for doc_id, _, start, end in find_repeated_spans(
            read_run(front_code(list(partition))), width
        ):
            covered.update((doc_id, pos) for pos in range(start, end))
    expected = find_removed_spans(texts, width)
    assert covered == {
        (doc_id, pos)
        for doc_id, spans in enumerate(expected)
        for span in spans
        for pos in range(*span)
    }


def test_passage_shared_by_all_documents_does_not_skew_partitions():
    texts = [
        f"{generate_text(seed, 30)} {generate_text(-1, 28)} {generate_text(seed + 9000, 30)}".encode()
        for seed in range(2, 2000)
    ]
    ranges = Ranges.from_sample(
        (context for text in texts[::2] for _, context in find_anchors(text, 200)),
        200,
        40,
        1,
    )
    partition_sizes = Counter(
        suffix[2] for text in texts for suffix in ranges.suffixes(text, 0, 0)
    )
    assert (
        ranges.hot_cores
        and max(partition_sizes.values()) < 2.5 * partition_sizes.total() / 40
    )


@pytest.mark.parametrize("fan_out", [1024, 2])
def test_repeated_passages_with_lengths_around_window_width(spark, fan_out):
    rng = Random(1)
    passages = [
        generate_text(length, 200)[:length]
        for length in (150, 198, 199, 200, 201, 260, 700)
    ]
    texts = [
        f"{generate_text(seed, seed % 70)}{rng.choice(passages)}{generate_text(seed + 500, seed % 9)}"
        for seed in range(120)
    ]
    assert_matches_brute_force(
        documents(spark, [*texts, *[generate_text(1000, 90)] * 60]),
        200,
        fan_out=fan_out,
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    duplicate_text = generate_text(1, 40)
    long_text = generate_text(2, 60_000)
    rows = [
        *EDGE_CASE_TEXTS,
        (50, duplicate_text),
        (50, duplicate_text),
        (50, generate_text(3, 40)),
        (None, generate_text(4, 9)),
        (None, generate_text(5, 9) * 2),
    ]
    rows += [
        (51, "a" * 200_000),
        (52, "xyz" * 40),
        (53, long_text),
        (54, long_text[300_000:300_100]),
        (None, None),
    ]
    rows += [
        (55, "é" + "shared middle part" * 2 + "ü"),
        (56, "©" + "shared middle part" * 2 + "ö"),
    ]
    result_df = assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows), "kept"), 24
    )
    assert preserves_conflicting_columns(result_df, "spans")


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
