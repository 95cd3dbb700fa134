"""Loads, dumps and incoming rows. All emails, password hashes and broken records are made up for the tests."""

import json
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from tests.support import (
    add_export_file,
    assert_results_equal,
    at,
    collect_rows,
    settings,
    collect_sorted_rows,
)
from tillhouse import Store, open_shop
from tillhouse.plans.graph.projection import graph_customer_merge
from tillhouse.plans.loading import jobs
from tillhouse.sources.dumps import write_dump


def make_incoming_row(table, **row):
    return {"target_table": table, "row_json": json.dumps(row)}


def make_signup_row(row_id, email, **extra_fields):
    return {"row_id": row_id} | make_incoming_row(
        "shop_users", email=email, password_hash="made-up", **extra_fields
    )


def test_initial_load_quarantines_invalid_rows_and_requires_reset_to_overwrite(
    spark, shop_of, target
):
    shop = shop_of(
        shop_users=[{"first_name": " Zoë ", "address": {"zip": "007"}}],
        product_variants=[
            {"sku": "A"},
            {"sku": "B", "status": "Active", "qty_reserved": -1},
        ],
        carts=[
            {"cart_id": 1, "status": "lost"},
            {"cart_id": 1, "status": "active", "cart_items": [{"sku": "A"}]},
        ],
        event_log=[
            {"event_id": 1},
            {"event_id": 1},
            {"event_id": 2, "event_type": "wish"},
        ],
    )
    report = collect_sorted_rows(jobs.shop_initial_load(spark, shop, target))
    assert ("event_log", 3, 1, 1, 1) in report
    assert ("carts", 2, 1, 0, 1) in report
    quarantine_df = Store(spark, target).read("quarantine/product_variants")
    assert collect_rows(quarantine_df, "sku", "refusal") == [
        ("B", "status:allowed_values,qty_reserved:quantity")
    ]

    with pytest.raises(jobs.TargetNotEmpty, match="shop_users"):
        jobs.shop_initial_load(spark, shop, target)
    assert (
        collect_sorted_rows(jobs.shop_initial_load(spark, shop, target, reset=True))
        == report
    )
    assert_results_equal(open_shop(spark, target).users, open_shop(spark, shop).users)


def test_dump_round_trip_preserves_values(spark, shop_of, tmp_path):
    fragments = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é名", "\0"]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [
        "007",
        "null",
        "\\N",
        "\ufeff",
        "x" * 50_000,
    ]
    rows = [
        {"ship_street": text, "shipping_option": text, "ship_zip": text}
        for text in texts
    ]
    rows += [
        {"order_date": at("2025-11-02T05:30:00.000123"), "paid_at": at("1969-12-31")}
    ]
    rows += [{"tax_amount": Decimal("-0.10")}]
    orders_df = open_shop(spark, shop_of(shop_orders=rows)).orders.drop("shipments")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_dump(orders_df, tmp_path / "dump")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert_results_equal(
            jobs.import_order_dump(spark, tmp_path / "dump"), orders_df
        )


def test_invalid_dump_records_are_quarantined(spark, shop_of, tmp_path, target):
    header = ",".join(open_shop(spark, shop_of()).orders.drop("shipments").columns)
    valid_line = (
        "1,2,,paid,2025-03-01 08:00:00,,,1.00,0,0,1.00,street,city,state,country,007"
    )
    invalid_lines = [
        valid_line.replace("1,2,", "two,2,"),
        "3,2,short",
        f"{valid_line},extra",
        valid_line.replace("1,2,", "4,,"),
    ]
    (tmp_path / "orders.csv").write_text(
        "\n".join([header, valid_line, *invalid_lines])
    )

    jobs.import_order_dump(spark, tmp_path / "orders.csv", target)
    jobs.import_order_dump(spark, tmp_path / "orders.csv", target)
    store = Store(spark, target)
    assert collect_rows(store.read("shop_orders"), "order_id", "order_date") == [
        (1, at("2025-03-01T08:00"))
    ]
    quarantined_rows = collect_sorted_rows(
        store.read("quarantine/shop_orders"), "refusal", "record"
    )
    assert quarantined_rows[:3] == [
        ("malformed", record) for record in sorted(invalid_lines[:3])
    ]
    assert [reason for reason, _ in quarantined_rows[3:]] == ["missing_value"]


def test_spec_refresh_overwrites_collection_with_nested_documents(
    spark, shop_of, target
):
    jobs.spec_collection_refresh(
        spark, shop_of(product_specs=[{"sku": "gone"}]), target
    )
    specs = [
        {
            "sku": "A",
            "attributes_json": '{"color":"Red"}',
            "updated_at": at("2025-01-01"),
        },
        {
            "sku": "A",
            "attributes_json": '{"size": 42,\n"soft": true}',
            "updated_at": at("2025-01-01"),
        },
    ]
    jobs.spec_collection_refresh(spark, shop_of(product_specs=specs), target)
    (folder,) = Store(spark, target).paths("spec_documents")
    documents = [
        json.loads(line)
        for file in Path(folder).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert documents == [
        {
            "sku": "A",
            "doc_id": 2,
            "updated_at": "2025-01-01T00:00:00.000000Z",
            "attributes": {"size": 42, "soft": True},
        }
    ]
    assert collect_rows(open_shop(spark, target).specs) == [
        (2, "A", None, '{"size":42,"soft":true}', at("2025-01-01"))
    ]


def test_imports_external_spec_export_for_graph_build(spark, tmp_path, target):
    invalid_lines = [
        '{"_id": 1, "sku": "A", "attributes": {"size"',
        '{"_id": 2, "sku": ""}',
    ]
    valid_lines = [
        '{"sku": "A", "_id": 9, "updated_at": {"$date": "2025-03-01T00:00:00Z"}, "attributes": {"old": true}}',
        '{"_id": {"$numberLong": "3"}, "sku": "A", "updated_at": {"$date": {"$numberLong": "1740787200500"}},'
        ' "attributes": {"size": 1, "tags": [0.10], "size": "L"}}',
        '{"_id": {"$oid": "00000000000002a123456789"}, "sku": "B", "attributes": "{\\"a\\": 1}"}',
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "specs.json").write_text(
        "\n".join(invalid_lines + valid_lines)
    )
    updated_at = at("2025-03-01T00:00:00.5")
    assert collect_sorted_rows(
        jobs.import_spec_export(spark, tmp_path / "export", target).drop("category")
    ) == [
        ("A", "size", "L", "string", 3, updated_at),
        ("A", "tags", "[0.10]", "array", 3, updated_at),
        ("B", None, None, None, 42, None),
    ]
    stored_rows = collect_sorted_rows(
        open_shop(spark, target).specs, "sku", "attributes_json"
    )
    assert stored_rows == [("A", '{"tags":[0.10],"size":"L"}'), ("B", "{}")]
    quarantine_df = Store(spark, target).read("quarantine/spec_documents")
    assert collect_sorted_rows(quarantine_df) == list(
        zip(invalid_lines, ["bad_json", "no_sku"])
    )


def test_signup_ids_are_stable_across_incremental_loads(spark, shop_of, target):
    first_batch = [
        make_signup_row(5, "b@x"),
        make_signup_row(6, "old@x"),
        make_signup_row(7, "B@x", address={"zip": "007"}),
        make_signup_row(8, "b@x"),
    ]
    shop = shop_of(
        shop_users=[{"user_id": 40, "email": "old@x"}],
        incoming_rows=first_batch + first_batch,
    )

    def load_signups():
        return collect_sorted_rows(
            jobs.signup_load(spark, shop, target),
            "user_id",
            "row_id",
            "address_id",
            "zip",
        )

    assert load_signups() == load_signups() == [(41, 5, None, None), (42, 7, 1, "007")]
    add_export_file(
        Path(shop),
        "incoming_rows",
        [make_signup_row(1, "b@x"), make_signup_row(2, "c@x", address={})],
    )
    assert load_signups() == [(41, 5, None, None), (42, 7, 1, "007"), (43, 2, 2, None)]
    assert collect_sorted_rows(
        Store(spark, target).read("quarantine/users"), "row_id"
    ) == [(1,), (6,), (8,)]


def test_stores_conformed_rows_and_quarantines_invalid_rows_with_raw_json(
    spark, shop_of, target
):
    rows = [
        make_incoming_row("product_variants", sku="A", product_id="3", price=1.005),
        make_incoming_row("product_variants", sku="B"),
    ]
    jobs.variant_rows_conform(spark, shop_of(incoming_rows=rows), target)
    store = Store(spark, target)
    assert collect_rows(
        store.read("variant_rows"), "product_id", "price", "currency"
    ) == [(3, Decimal("1.01"), "USD")]
    assert collect_rows(store.read("quarantine/variant_rows"), "row_json", "error") == [
        ('{"sku": "B"}', "bad_product_id")
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.variant_upsert, "product_variants"), (graph_customer_merge, "Customer")],
)
def test_upsert_jobs_are_idempotent(spark, messy_shop, target, job, table):
    first_run_df = job(spark, messy_shop, target)
    assert collect_sorted_rows(first_run_df.select("action").distinct()) == [
        ("inserted",),
        ("unchanged",),
        ("updated",),
    ]
    initial_paths = Store(spark, target).paths(table)

    second_run_df = job(spark, messy_shop, target)
    assert Store(spark, target).paths(table) == initial_paths
    assert collect_rows(second_run_df.select("action").distinct()) == [("unchanged",)]
    assert_results_equal(second_run_df.drop("action"), first_run_df.drop("action"))
