from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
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
from tests.support import make_df, collect_rows
from tillhouse.llm import jaccard_join, metric_join
from tillhouse.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tillhouse.llm.metric_join import join_sets
from tillhouse.llm.voronoi import join_region, label_components, partition_into_regions


def brute_force_clusters(rows):
    """Return (doc_id, n_shingles, component_id, n_links) for each row by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if shingle_sets[a] and 100 * n_common >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            n_links.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    doc_ids = [
        [rows[member][0] for member in cluster if rows[member][0] is not None]
        for cluster in clusters
    ]
    return [
        (row[0], len(shingle_sets[i]), min(doc_ids[i], default=None), n_links[i])
        for i, row in enumerate(rows)
    ]


def edited(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 30)), min_size=1, max_size=60
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
@settings(deadline=None)
def test_join_region_returns_each_similar_pair_once(spans, threshold):
    sets = [set(range(start, start + length)) for start, length in spans]
    link_batches = join_region(
        [np.array(sorted(shingles)) for shingles in sets],
        np.zeros(len(sets), np.int64),
        threshold,
    )
    assert sorted(
        tuple(pair) for links in link_batches for pair in links.T.tolist()
    ) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def test_only_boundary_sets_are_replicated():
    sets = [np.arange(start, start + 100) for start in (0, 30, 60, 1000)]
    regions = partition_into_regions(
        sets, [np.arange(100), np.arange(50, 150)], Fraction(4, 5)
    )
    assert [list(zip(region.members, region.is_guest)) for region in regions] == [
        [(0, False), (1, True)],
        [(1, False), (2, False)],
        [(3, False)],
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_chains_dense_groups_and_boilerplate_across_tasks(spark, count_links):
    rng = Random(1)
    words = generate_text(1, 400).split()
    texts = [
        " ".join(words[start : start + 60]) for start in rng.sample(range(340), 110)
    ]
    texts += [edited(generate_text(2, 120), rng.randrange(4), rng) for _ in range(120)]
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, seed % 30)}"
        for seed in range(10, 70)
    ]
    rng.shuffle(texts)
    result_df = cluster_near_duplicates(
        documents(spark, texts), count_links=count_links, task_load=24
    ).drop("text")
    assert sorted(collect_rows(result_df)) == [
        row[: 3 + count_links] for row in brute_force_clusters(list(enumerate(texts)))
    ]


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    rows = [(node, 0, 1, [*range(100), 1000 + node]) for node in range(600)]
    sets_df = make_df(rows, "node long, region long, copies long, shingles array<long>")
    links_df = join_sets(sets_df, Fraction(4, 5), task_load=16, count_links=False)
    assert links_df.count() == 600 and links_df.select("dst").distinct().count() == 1


@pytest.mark.parametrize("n_texts", [2000, 8000])
def test_shuffle_rows_scale_linearly_for_templated_texts(spark, monkeypatch, n_texts):
    """Each text has 296 shingles, including ten five-shingle slots with eight possible values each.

    Two texts are linked if at least four slots match.
    """
    slots = np.random.default_rng(0).integers(8, size=(n_texts, 10))
    # Give ten pairs slot values that no other text shares.
    slots[:20, :7] = 8 + np.arange(20)[:, None] // 2
    slot_shingles = (
        1000 + (100 * slots + np.arange(10)).repeat(5, axis=1) * 5 + np.arange(50) % 5
    )
    rows = [
        (node, 0, 1, [*range(246), *sorted(shingles)])
        for node, shingles in enumerate(slot_shingles.tolist())
    ]
    sets_df = make_df(rows, "node long, region long, copies long, shingles array<long>")
    row_counts = []
    original_join = metric_join._joined
    monkeypatch.setattr(
        metric_join,
        "_joined",
        lambda tiles, limit: row_counts.append(tiles.count())
        or original_join(tiles, limit),
    )
    links = np.array(
        collect_rows(
            join_sets(sets_df, Fraction(4, 5), task_load=512, count_links=False),
            "src",
            "dst",
        )
    ).T

    one_hot = np.eye(18, dtype=np.float32)[slots].reshape(n_texts, -1)
    expected = label_components(n_texts, np.argwhere(one_hot @ one_hot.T >= 4).T)
    assert len(set(expected)) == 11 and np.array_equal(
        label_components(n_texts, links), expected
    )
    assert sum(row_counts) < 3.5 * n_texts


def test_oversized_region_tiles_are_shuffled_in_batches(spark, monkeypatch):
    rows = [
        (node, 0, 1, [*range(node // 2 * 10, node // 2 * 10 + 10)])
        for node in range(200)
    ]
    sets_df = make_df(rows, "node long, region long, copies long, shingles array<long>")
    row_counts = []
    original_join = metric_join._joined
    monkeypatch.setattr(metric_join, "MIN_WAVE_SHINGLES", 10_000, raising=False)
    monkeypatch.setattr(
        metric_join,
        "_joined",
        lambda tiles, limit: row_counts.append(tiles.count())
        or original_join(tiles, limit),
    )
    links_df = join_sets(sets_df, Fraction(4, 5), task_load=16, count_links=True)
    assert sorted(collect_rows(links_df)) == [
        (node, node // 2 * 2, 1) for node in range(200)
    ]
    assert max(row_counts) < 1500 < sum(row_counts)


def test_low_overlap_texts_do_not_share_a_region(spark, monkeypatch):
    texts = [
        f"{generate_text(seed, 40)} {generate_text(seed + 1, 40)}"
        for seed in range(100)
    ]
    # These two near duplicates have different sketch widths.
    texts += [generate_text(200, 66), generate_text(200, 70)]
    joined_regions = []
    monkeypatch.setattr(jaccard_join, "MIN_PASS_SHINGLES", 3000, raising=False)
    monkeypatch.setattr(
        jaccard_join,
        "join_sets",
        lambda sets_df, *args: joined_regions.extend(collect_rows(sets_df, "region"))
        or join_sets(sets_df, *args),
    )
    result_df = cluster_near_duplicates(documents(spark, texts), count_links=True).drop(
        "text"
    )
    assert sorted(collect_rows(result_df)) == brute_force_clusters(
        list(enumerate(texts))
    )
    assert list(Counter(joined_regions).values()) == [2]


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (30, "A"),
    (31, "ÉTÉ one two"),
    (32, "été one two"),
    # A Jaccard similarity of 8/10 just meets the threshold; 7/9 does not.
    (33, generate_text(1, 12)),
    (34, generate_text(1, 14).upper().replace(" ", "\t\n")),
    (35, generate_text(2, 11)),
    (36, generate_text(2, 13)),
    *[(40, generate_text(3, 30))] * 2,
    (40, generate_text(4, 30)),
    (None, generate_text(4, 31)),
    (None, generate_text(5, 30)),
    (41, generate_text(6, 50_000)),
    (42, generate_text(6, 41_000)),
    (43, "x" * 100_000 + "a"),
    (44, "x" * 100_000 + "b"),
]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "component_id")
    result_df = cluster_near_duplicates(docs, count_links=True)
    assert Counter(
        collect_rows(result_df, "doc_id", "n_shingles", "component_id", "n_links")
    ) == Counter(brute_force_clusters(EDGE_CASE_ROWS))
    assert preserves_conflicting_columns(result_df)


def test_keeps_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    dropped = Counter(EDGE_CASE_ROWS) - Counter(collect_rows(deduplicated_df))
    assert Counter(doc_id for doc_id, _ in dropped.elements()) == Counter(
        [30, 34, 40, None, 42]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
