"""Tests for single-user reports built from the customer history store."""

import duckdb
import pytest

from tests.support import assert_results_equal, run_sql
from tillhouse import Shop, Store, open_shop
from tillhouse.cli import main
from tillhouse.plans.customers.history import (
    CONTROL_TOTALS,
    customer_history_store,
    customer_reports,
    open_customer,
)
from tillhouse.session import run_concurrently
from tillhouse.statements import load_statement


@pytest.fixture(scope="module")
def history(spark, messy_shop, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history"))
    customer_history_store(spark, messy_shop, folder, rows_per_partition=200)
    return folder


@pytest.mark.parametrize("user_id", [1, 7, 999])
def test_single_user_reports_match_filtered_full_reports(
    spark, messy_shop, history, user_id
):
    shop = open_shop(spark, messy_shop)
    dimension_tables = Shop.of(
        spark,
        shop_users=shop.users,
        products=shop.products,
        product_variants=shop.variants,
    )
    reports = customer_reports(spark, history, dimension_tables, user_id)
    for name, report in run_concurrently(
        spark, lambda name: reports[name].toArrow(), reports
    ).items():
        assert_results_equal(
            report,
            run_sql(
                messy_shop, f"FROM ({load_statement(name)}) WHERE user_id = {user_id}"
            ),
        )
        assert report.num_rows or user_id != 1


def test_cli_prints_customer_report(messy_shop, history, capsys):
    assert (
        main(
            [
                "customer_report",
                messy_shop,
                "--history",
                history,
                "--user-id",
                "1",
                "--report",
                "last_viewed",
            ]
        )
        == 0
    )
    assert "position" in capsys.readouterr().out


def count_scanned_rows(df):
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_single_user_lookup_scans_small_fraction_of_each_table(
    spark, large_shop, target
):
    shop = open_shop(spark, large_shop)
    store = Store(spark, target)
    customer_history_store(
        spark, shop, target, rows_per_partition=20_000, row_group_bytes=16 << 10
    )
    user_id = store.read("return_items").selectExpr("max(owner_id)").first()[0]
    customer_tables = open_customer(spark, target, shop, user_id)
    for table in CONTROL_TOTALS:
        assert (
            count_scanned_rows(customer_tables.table(table.name))
            < shop.table(table.name).count() / 5
        )

    files = [
        file.removeprefix("file://") for file in store.read("order_items").inputFiles()
    ]
    bloom_probe_query = f"SELECT avg(bloom_filter_excludes::INT) FROM parquet_bloom_probe({files}, 'owner_id', {user_id})"
    ((excluded_fraction,),) = duckdb.sql(bloom_probe_query).fetchall()
    assert 0.8 < excluded_fraction < 1
