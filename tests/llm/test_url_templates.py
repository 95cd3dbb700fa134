from collections import Counter
from random import Random
from string import ascii_lowercase

import pytest

from tests.llm.plain_templates import build_templates
from tests.llm.samples import preserves_conflicting_columns, with_conflicting_columns
from tests.support import make_df, collect_rows
from tillhouse.llm.url_templates import classify_urls

# All URLs in this module are synthetic test data.
RULES = {
    "test/": "allow",
    "shop.test/en/": "block",
    "www.shop.test/en/": "allow",
    "invalid/es/": "block",
}
WORDS = [first + second for first in "xyz" for second in ascii_lowercase]


def make_pages_df(rows):
    return make_df(rows, "url string, is_bad boolean")


def test_unlabelled_urls_inherit_template_verdict(spark):
    rows = [
        (f"http://a.test/{section}/{n}.html", n == 0)
        for section in ("news", "sport")
        for n in range(30)
    ]
    rows += [
        (f"http://a.test/{section}/{n}", True)
        for section in ("tag", "search")
        for n in range(6)
    ]
    rows += [
        (f"http://a.test/user/{word}/{page}", page == "ads")
        for word in WORDS
        for page in ("ads", "cv", "home")
    ]
    rows += [(f"http://b.test/tag/{n}", False) for n in range(30)] + [
        ("http://b.test/once/1", True)
    ]
    expected = {
        "http://a.test/news/777.html": ("/{good}/{n}.html", "allow"),
        # Neither /tag nor /search has enough labels on its own.
        "http://a.test/tag/777": ("/{bad}/{n}", "block"),
        "http://a.test/user/new/ads": ("/user/*/ads", "block"),
        "http://a.test/user/new/cv": ("/user/*/{good}", "allow"),
        "http://b.test/tag/777": ("/tag/{n}", "allow"),
        # A single bad page is not enough to block a template.
        "http://b.test/once/2": ("/once/{n}", "allow"),
        "http://b.test/f/123e4567-e89b-12d3-a456-426614174000": ("/f/{id}", "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(rows + [(url, None) for url in expected])
    ).where("is_bad IS NULL")
    assert {
        url: tuple(rest)
        for url, *rest in collect_rows(classified_df, "url", "template", "verdict")
    } == expected


def test_rule_matching_and_edge_case_urls(spark):
    deep_path = "/d" * 3000
    expected = [
        (
            "https://WWW.Shop.TEST/en/A?x=/1#y",
            "www.shop.test",
            "/en/A",
            "www.shop.test/en/",
            "allow",
        ),
        ("https://m.shop.test/en/", "m.shop.test", "/en/", "shop.test/en/", "block"),
        ("https://shop.test/en", "shop.test", "/en", "test/", "allow"),
        ("https://myshop.test/en/", "myshop.test", "/en/", "test/", "allow"),
        ("https://shop.test?/en/", "shop.test", "", None, "allow"),
        ("https://u@É.invalid:80/es/", "u@É.invalid:80", "/es/", None, "allow"),
        *[("x\n://invalid/es/\n://b", "invalid", "/es/\n://b", "invalid/es/", "block")]
        * 2,
        (f"://{deep_path}", "", deep_path, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "shop.test/en/")),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            make_pages_df((row[0], None) for row in expected), "host", "shape"
        ),
        RULES,
    )
    assert Counter(
        collect_rows(classified_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(expected)
    assert preserves_conflicting_columns(classified_df)


def test_empty_input(spark):
    assert classify_urls(make_pages_df([]), RULES).collect() == []


def test_templates_and_purities_match_reference_tree(spark):
    rng = Random(0)

    def generate_page():
        section = rng.choice([*"abcdef"] * 8 + WORDS[:20])
        segments = [
            rng.choice(["p", "q", str(rng.randrange(99)), rng.choice(WORDS)])
            for _ in range(rng.randrange(3))
        ]
        is_bad = rng.random() < (
            0.9 if section in "ab" else 0.4 if "p" in segments else 0.05
        )
        return (
            rng.choice(["a.test", "b.test"]),
            "/".join(["", section, *segments]),
            rng.choice([is_bad] * 3 + [None]),
        )

    rows = [generate_page() for _ in range(1500)]
    expected = build_templates(rows)
    classified_df = classify_urls(
        make_pages_df([(f"http://{host}{path}", is_bad) for host, path, is_bad in rows])
    )
    actual = collect_rows(
        classified_df, "host", "path", "template", "purity", "verdict"
    )
    for host, path, template, purity, verdict in actual:
        assert (template, pytest.approx(purity)) == expected[host, path]
        assert verdict == ("block" if purity >= 0.7 else "allow")
    assert len(actual) == len(rows) and {row[-1] for row in actual} == {
        "allow",
        "block",
    }
