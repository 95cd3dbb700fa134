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
from tillhouse.llm.license_rules import RULES
from tillhouse.llm.licenses import Match, Scanner, resolve_overlaps, scan_licenses

SCANNER = Scanner(RULES)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("Released under the MIT\n * License.", {"mit"}),
        ("SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2.0-or-later"}),
        ("the GNU Lesser General Public License, version 2.1", {"lgpl-2.1"}),
        ("GNU Affero General Public License v3", {"agpl-3.0"}),
        (
            "Licensed under CC BY-NC-SA 4.0. All rights reserved.",
            {"cc-by-nc-sa", "all-rights-reserved"},
        ),
        ("https://creativecommons.org/licenses/by-nd/4.0/", {"cc-by-nd"}),
        ("Creative Commons Attribution - Pas d’Utilisation Commerciale", {"cc-by-nc"}),
        (
            "Copyright (c) 2020, under the 3-clause BSD license",
            {"copyright", "bsd-3-clause"},
        ),
        ("This is not licensed under the MIT License.", {None}),
        ("Ein Haus mit Garten; submit license; émit license; Apache 2.4 server", set()),
    ],
)
def test_selects_most_specific_license_match(text, labels):
    assert {
        match.label for match in SCANNER.scan(text.encode())[1] if match.stands
    } == labels


def test_resolves_overlaps_by_containment_and_priority():
    spans = {
        "outer": (0, 6, 50),
        "inner": (1, 3, 50),
        "same": (0, 6, 50),
        "crossing": (5, 9, 50),
        "weak": (8, 12, 9),
    }
    spans |= {"freed": (10, 11, 1)}
    resolved = resolve_overlaps(
        [
            Match(start, end, label, priority, False)
            for label, (start, end, priority) in spans.items()
        ]
    )
    assert [match.label for match in resolved if match.stands] == [
        "outer",
        "crossing",
        "freed",
    ]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) >= 250
    for rule in RULES:

        @given(st.from_regex(rule.pattern, fullmatch=True))
        @settings(max_examples=8, deadline=None, database=None)
        def assert_contains_keyword(text):
            assert set(text.split(" ")) & set(rule.keywords.split())

        assert_contains_keyword()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = f"{generate_text(1, 200_000)} {'cc by ' * 20_000}NC"
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "MIT license"),
        (50, "apache-license"),
        (50, "apache-license"),
        (51, long_text),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "labels", "matches")
    )
    result = scanned_df.collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(scanned_df)
    assert [
        (row.doc_id, row.n_words, row.labels, row.score)
        for row in result
        if row.matches
    ] == [
        (None, 2, ["mit"], 0.75),
        (50, 2, ["apache"], 0.75),
        (50, 2, ["apache"], 0.75),
        (51, 240_001, ["cc-by", "cc-by-nc"], 0.9),
    ]
    assert [match.start for match in result[-1].matches if match.is_base] == list(
        range(200_000, 240_000, 2)
    )
    assert (result[0].n_words, result[0].labels, result[0].score) == (0, [], 0.0)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
