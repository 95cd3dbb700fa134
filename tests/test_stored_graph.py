"""Tests for path pattern matching and integrity audits on stored graphs."""

from collections import Counter
from itertools import product
from pathlib import Path as Folder
from random import Random

import pytest

from tests.support import (
    assert_results_equal,
    make_df,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)
from tillhouse import Shop, Store
from tillhouse.operators.paths import Path, count_paths
from tillhouse.operators.rules import CheckFailed
from tillhouse.plans.graph.projection import graph_build
from tillhouse.plans.graph.stored import (
    VIOLATIONS_TABLE,
    audit_stored_graph,
    graph_bought_together,
    match_stored_paths,
)
from tillhouse.statements import load_statement


@pytest.fixture(scope="module")
def graph(spark, messy_shop, tmp_path_factory):
    graph_dir = str(tmp_path_factory.mktemp("graph"))
    graph_build(spark, messy_shop, graph_dir)
    return graph_dir


def test_bought_together_reads_only_graph_tables(spark, messy_shop, graph):
    result_df = graph_bought_together(spark, graph)
    assert_results_equal(
        result_df, run_sql(messy_shop, load_statement("bought_together"))
    )
    assert all(graph in file for file in result_df.inputFiles())


def test_matches_custom_pattern_on_stored_graph(spark, messy_shop, graph):
    path = (
        Path.at("term", "SearchTerm")
        .against("SEARCHED", "customer")
        .along("RETURNED", "variant", "qty > 0")
    )
    expected_sql = f"""SELECT term, count(*) AS n_paths
                   FROM ({load_statement("graph_searched_edges")}) JOIN ({load_statement("graph_returned_edges")}) USING (user_id)
                   WHERE qty > 0 GROUP BY term"""
    assert_results_equal(
        match_stored_paths(spark, graph, path, ["term"]),
        run_sql(messy_shop, expected_sql),
    )


def test_count_paths_matches_brute_force_enumeration(spark):
    rng = Random(0)
    purchases = [
        (rng.randrange(5), rng.choice("ABCD"), rng.choice([1, 2, None]))
        for _ in range(30)
    ]
    returns = [(rng.randrange(5), rng.choice("ABCD")) for _ in range(6)]
    tables = {
        "PURCHASED": make_df(purchases, "user_id long, sku string, qty int"),
        "RETURNED": make_df(returns, "user_id long, sku string"),
        "Customer": make_df(
            [(user_id, "xy"[user_id % 2]) for user_id in [*range(5)] * 2],
            "user_id long, city string",
        ),
    }
    path = (
        Path.at("me", "Customer")
        .along("PURCHASED", "shared", qty="units")
        .against("PURCHASED", "peer", qty="units")
        .where("city = 'x'")
        .along("PURCHASED", "tip", "qty = 2")
        .unless(Path.at("tip", "Variant").against("RETURNED", "me"))
    )
    expected = Counter(
        (hop1[0], hop3[1])
        for hop1, hop2, hop3 in product(purchases, repeat=3)
        if hop1[2]
        and hop1[1:] == hop2[1:]
        and hop2[0] == hop3[0]
        and hop3[0] % 2 == 0
        and hop3[2] == 2
        if (hop1[0], hop3[1]) not in returns
    )
    assert collect_sorted_rows(count_paths(tables.get, path, ["me", "tip"])) == sorted(
        (*key, n) for key, n in expected.items()
    )
    assert collect_rows(count_paths(tables.get, path, [])) == [(expected.total(),)]


def test_count_paths_avoids_join_explosion_on_high_degree_vertex(spark):
    purchases_df = spark.range(300_000).selectExpr("id AS user_id", "'A' AS sku")
    path = (
        Path.at("me", "Customer")
        .along("PURCHASED", "variant")
        .against("PURCHASED", "peer")
    )
    assert collect_rows(count_paths(lambda _: purchases_df, path, ["variant"])) == [
        ("A", 300_000**2)
    ]


def test_invalid_patterns_are_rejected():
    customer_path = Path.at("customer", "Customer")
    for invalid_call in (
        lambda: Path.at("order", "Order"),
        lambda: customer_path.along("LIKED", "product"),
        lambda: customer_path.against("VIEWED", "product"),
        lambda: customer_path.along("VIEWED", "customer"),
        lambda: customer_path.unless(Path.at("other", "Customer")),
        lambda: count_paths({}.get, customer_path, ["product"]),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_audit_of_valid_graph_reports_no_violations_and_is_read_only(
    spark, graph, target
):
    files_before = sorted(Folder(graph).rglob("*"))
    assert audit_stored_graph(spark, graph, target, strict=True).isEmpty()
    assert (
        Store(spark, target).read(VIOLATIONS_TABLE).isEmpty()
        and sorted(Folder(graph).rglob("*")) == files_before
    )
    with pytest.raises(ValueError):
        audit_stored_graph(spark, graph, graph)


def test_audit_detects_duplicate_keys_and_dangling_edges(spark, tmp_path, target):
    store = Store(spark, str(tmp_path / "graph"))
    graph_build(spark, Shop.of(spark), store.folder.path)
    with store.commit() as commit:
        commit.replace("Customer", make_df([(1,), (1,), (2,)], "user_id long"))
        commit.replace(
            "SearchTerm", make_df([("hat",), ("Hat",), ("3",)], "term string")
        )
        searches = [(1, "hat"), (1, "hat "), (3, "hat "), (3, "Hat"), (2, None)]
        commit.replace("SEARCHED", make_df(searches, "user_id long, term string"))
    with pytest.raises(CheckFailed):
        audit_stored_graph(spark, store.folder.path, target, strict=True)
    assert collect_sorted_rows(Store(spark, target).read(VIOLATIONS_TABLE)) == [
        ("Customer", "repeated_key", "1", 2),
        ("SEARCHED", "missing_source", "3", 2),
        ("SEARCHED", "missing_target", None, 1),
        ("SEARCHED", "missing_target", "hat ", 2),
    ]
