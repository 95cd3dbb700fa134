"""Tests for streaming event log deduplication, state size and files written per micro-batch."""

import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support import add_export_file, at, run_sql, settings, collect_sorted_rows
from tillhouse.sources.shop import read_table, stream_table
from tillhouse.streaming.carts import JOURNAL, stream_carts
from tillhouse.streaming.events import build_event_log_job, event_log_stream_ingest


@pytest.mark.parametrize(("first", "stride"), [(1, 1), (2**60, 2**30)])
def test_deduplication_state_has_far_fewer_rows_than_events(
    spark, shop_of, target, first, stride
):
    ids = range(first, first + 20_000 * stride, stride)
    shop = shop_of(event_log=[{"event_id": event_id} for event_id in ids])
    job = build_event_log_job(stream_table(spark, shop, "event_log"), target)
    query = job.start()
    query.awaitTermination()
    assert collect_sorted_rows(job.result(), "event_id") == [
        (event_id,) for event_id in ids
    ]
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        < len(ids) / 100
    )


def test_deduplicates_event_ids_across_batches(spark, shop_of, target):
    rng = random.Random(1)
    shop = shop_of()
    expected_ids = set()
    boundary_ids = [
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in (20, 26, 53, 62)
        for offset in (-61, -1, 0, 1, 61)
    ]
    ids = [*range(-300, 1000), *boundary_ids, *(rng.getrandbits(63) for _ in range(30))]
    for arrow_batch_size in (10_000, 1, 10_000):
        batch_ids = [*rng.choices(ids, k=len(ids)), None, 0, -(2**63), 2**63 - 1]
        for ids_in_file in (batch_ids, batch_ids[::2]):
            add_export_file(
                Path(shop),
                "event_log",
                [{"event_id": event_id} for event_id in ids_in_file],
            )
        expected_ids.update(batch_ids)
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_batch_size}
        ):
            event_log_df = event_log_stream_ingest(spark, shop, target)
        stored_ids = [
            event_id for (event_id,) in collect_sorted_rows(event_log_df, "event_id")
        ]
        assert len(stored_ids) == len(expected_ids) and set(stored_ids) == expected_ids


def test_extreme_values_are_stored_unchanged(spark, shop_of, target):
    rows = [
        {"user_id": user_id, "metadata_json": "{}"}
        for user_id in (2**63 - 1, None, 2**53 + 1, 0)
    ] * 100
    events = run_sql(shop_of(event_log=rows), "FROM event_log")
    shop = shop_of()
    # The first SKU is deliberately invalid UTF-8.
    skus = pa.array([b"\xff\xfe", None, b"", "é\0".encode()] * 100).view(pa.string())
    timestamps = pa.array([2**58, None, 1, -1] * 100, pa.timestamp("us", "UTC"))
    events = (
        events.drop_columns(["sku", "created_at"])
        .append_column("sku", skus)
        .append_column("created_at", timestamps)
    )
    add_export_file(Path(shop), "event_log", events)
    stored_df = event_log_stream_ingest(spark, shop, target)
    assert (
        stored_df.count() == len(rows)
        and read_table(spark, shop, "event_log").exceptAll(stored_df).isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "table"), [(event_log_stream_ingest, "event_log"), (stream_carts, JOURNAL)]
)
def test_small_batch_writes_one_file_per_partition(spark, shop_of, target, job, table):
    cart_add_event = {
        "session_id": 1,
        "event_type": "cart_add",
        "sku": "A",
        "created_at": at("2025-03-01"),
    }
    job(spark, shop_of(event_log=[cart_add_event] * 200, shop_sessions=[{}]), target)
    assert len(list(Path(target, table).glob("*/*=*/part-*"))) == 1
