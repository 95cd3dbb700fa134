"""Tests for the command-line interface."""

from datetime import date

from tests.support import collect_rows
from tillhouse import Store
from tillhouse.cli import build_parser, main


def test_parameters_become_typed_options():
    def parse(command_line):
        return build_parser().parse_args(command_line.split())

    assert parse(
        "business_report_run shop --report-date 2025-01-31 --user-id 7"
    ).report_date == date(2025, 1, 31)
    assert parse("graph_build shop --no-enrich").enrich is False
    assert parse("bought_together shop --keywords vase lamp").keywords == [
        "vase",
        "lamp",
    ]
    assert parse("validate_load shop --minimums users=1,events=0").minimums == {
        "users": 1,
        "events": 0,
    }
    assert parse("low_stock shop").threshold == 5


def test_result_is_printed_or_written_to_parquet(spark, shop_of, target, capsys):
    shop = shop_of(
        products=[{"name": "Vase"}],
        product_variants=[{"sku": "A", "status": "active", "qty_available": 7}],
    )
    assert main(["low_stock", shop, "--threshold", "8"]) == 0
    assert "Vase" in capsys.readouterr().out
    assert main(["low_stock", shop, "--threshold", "8", "--output", target]) == 0
    assert collect_rows(spark.read.parquet(target), "sku") == [("A",)]


def test_failed_check_returns_exit_code_one(spark, empty_shop, target, capsys):
    assert main(["validate_load", empty_shop, "--target", target]) == 1
    assert "not valid" in capsys.readouterr().err
    assert Store(spark, target).has("validation_report")
