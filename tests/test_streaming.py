"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    add_export_file,
    assert_results_equal,
    at,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    collect_sorted_rows,
    unreadable,
)
from tillhouse import Store
from tillhouse.cli import find_jobs
from tillhouse.plans.loading.history import daily_history_load
from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed import IDS_PER_RANGE_PARTITION
from tillhouse.sources.schema import TABLES
from tillhouse.sources.shop import BATCH_BYTES_KEY, stream_table
from tillhouse.sources.store import COMMITS
from tillhouse.statements import load_statement
from tillhouse.streaming.carts import CartJob, stream_carts
from tillhouse.streaming.commerce import match_payments

JOBS = find_jobs()
SOURCE_TABLES = {
    "event_log_stream_ingest": ["event_log"],
    "stream_carts": ["event_log"],
    "stream_customer_orders": ["order_exports"],
    "stream_low_stock": ["order_items"],
    "stream_order_payment_match": ["shop_orders", "payment_transactions"],
    "stream_order_status": ["order_exports"],
    "stream_recent_views": ["event_log"],
    "stream_trending_products": ["event_log"],
    "stream_user_presence": ["event_log"],
    "stream_variant_upsert": ["incoming_rows"],
    "stream_viewed_edges": ["event_log"],
}
QUARANTINE_CASES = {
    "event_log_stream_ingest": (
        "quarantine/event_log",
        f"SELECT event_id FROM event_log EXCEPT SELECT event_id FROM ({load_statement('event_log_stream_ingest')})",
    ),
    "stream_variant_upsert": (
        "quarantine/live_variants",
        f"SELECT row_id, error FROM ({load_statement('checked_variant_rows')}) WHERE error IS NOT NULL",
    ),
}


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_stream_matches_sql_despite_late_data_batching_and_crashes(
    spark, messy_shop, tmp_path, target, monkeypatch, name
):
    monkeypatch.setattr("tillhouse.streaming.tables.MAX_PARTS", 2)
    source = tmp_path / "source"
    tables = {table: run_sql(messy_shop, f"FROM {table}") for table in TABLES}
    for table in tables.keys() - SOURCE_TABLES[name]:
        add_export_file(source, table, tables[table])

    def export_parts(*parts):
        for table in SOURCE_TABLES[name]:
            for part in parts:
                add_export_file(
                    source,
                    table,
                    tables[table].take(list(range(part, tables[table].num_rows, 4))),
                )

    def run_job():
        return JOBS[name](spark, str(source), target, str(tmp_path / "checkpoint"))

    def simulate_crash(after_commit):
        original_touch = Folder.touch

        def failing_touch(folder, marker):
            if after_commit or "batch" not in marker:
                original_touch(folder, marker)
            if "batch" in marker:
                raise OSError("crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "touch", failing_touch)
            run_job()

    with settings(spark, {BATCH_BYTES_KEY: 1}):
        export_parts(0)
        run_job()
        export_parts(1, 2, 3)
        simulate_crash(after_commit=True)
        simulate_crash(after_commit=False)
        assert_results_equal(run_job(), run_sql(messy_shop, load_statement(name)))

    # The cart stream runs extra no-data micro-batches to fire its timers.
    n_batches = len(list(Path(tmp_path, "checkpoint", "commits").glob("[0-9]*")))
    assert len(list(Path(target, "_commits").glob("[0-9]*batch*"))) == n_batches
    assert n_batches in ((5, 6) if name == "stream_carts" else (4,))
    if name in QUARANTINE_CASES:
        table, query = QUARANTINE_CASES[name]
        expected = run_sql(messy_shop, query)
        assert_results_equal(
            Store(spark, target).read(table).select(*expected.column_names), expected
        )


def open_carts(spark, shop, target):
    job = CartJob(
        stream_table(spark, shop, "event_log"),
        stream_table(spark, shop, "shop_sessions"),
        target,
    )
    return collect_sorted_rows(job.open_carts(), "session_id")


def test_cart_is_emitted_on_close_and_updated_by_late_event(spark, shop_of, target):
    shop = shop_of(
        shop_sessions=[
            {"expires_at": at(f"2025-03-01T{hour}:00")} for hour in (11, 11, 23)
        ]
    )

    def process_events(*events):
        rows = [
            {
                "event_id": event_id,
                "session_id": session_id,
                "event_type": event_type,
                "sku": "A",
                "metadata_json": json.dumps({"qty": 1}),
                "created_at": at(f"2025-03-01T{event_time}"),
            }
            for event_id, session_id, event_type, event_time in events
        ]
        add_export_file(Path(shop), "event_log", rows)
        closed_carts = collect_sorted_rows(
            stream_carts(spark, shop, target, close_all=False),
            "cart_id",
            "status",
            "skus",
        )
        return closed_carts, open_carts(spark, shop, target)

    first_cart = (1, "converted", ["A"])
    second_cart = (2, "abandoned", ["A"])
    initial_events = (
        (1, 1, "cart_add", "10:00"),
        (2, 1, "checkout", "10:10"),
        (3, 2, "cart_add", "10:20"),
    )
    assert process_events(*initial_events) == ([first_cart], [(2,)])
    assert process_events((4, 3, "cart_add", "22:00")) == (
        [first_cart, second_cart],
        [(3,)],
    )
    assert process_events((5, 1, "cart_remove", "10:05")) == (
        [(1, "abandoned", []), second_cart],
        [(3,)],
    )

    assert process_events((6, 4, "cart_add", "22:01"), (7, 4, "checkout", "22:02"))[
        1
    ] == [(3,), (4,)]
    add_export_file(Path(shop), "shop_sessions", [{"session_id": 4}])
    assert process_events((8, 3, "cart_add", "22:03"))[0][-1] == (4, "converted", ["A"])

    assert stream_carts(spark, shop, target).count() == 4
    assert open_carts(spark, shop, target) == []


@pytest.mark.parametrize("close_all", [False, True])
def test_cart_waits_for_late_arriving_session(spark, shop_of, target, close_all):
    events = [
        (2, "cart_add", "2025-03-01"),
        (2, "checkout", "2025-03-01"),
        (1, "checkout", "2025-03-20"),
    ]
    shop = shop_of(
        shop_sessions=[{}],
        event_log=[
            {
                "session_id": session_id,
                "event_type": event_type,
                "sku": "A",
                "metadata_json": '{"qty":1}',
                "created_at": at(day),
            }
            for session_id, event_type, day in events
        ],
    )
    assert collect_rows(stream_carts(spark, shop, target, close_all=close_all)) == []
    add_export_file(Path(shop), "shop_sessions", [{"session_id": 2}])
    assert collect_rows(
        stream_carts(spark, shop, target, close_all=close_all), "cart_id", "status"
    ) == [(2, "converted")]
    assert open_carts(spark, shop, target) == []


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_recent_views", "latest_views"),
        ("stream_trending_products", "daily_views"),
    ],
)
def test_batch_does_not_read_unaffected_users_or_days(
    spark, shop_of, target, name, table
):
    def make_view_rows(i):
        return [
            {"event_id": i, "user_id": i, "sku": "A", "created_at": at(f"2025-03-0{i}")}
        ]

    shop = shop_of(product_variants=[{"sku": "A"}], event_log=make_view_rows(1))
    JOBS[name](spark, shop, target)
    add_export_file(Path(shop), "event_log", make_view_rows(2))
    with unreadable(Path(target, table)):
        JOBS[name](spark, shop, target)
    assert JOBS[name](spark, shop, target).count() == 2


def test_event_log_drops_late_duplicate_without_reading_existing_files(
    spark, shop_of, target
):
    ingest = JOBS["event_log_stream_ingest"]
    event_dates = {1: "2025-03-01", 2: "2035-03-01", 3: "2025-03-01"}
    first, second, third = (
        {"event_id": event_id, "created_at": at(day)}
        for event_id, day in event_dates.items()
    )
    shop = shop_of(event_log=[first, second])
    ingest(spark, shop, target)
    add_export_file(Path(shop), "event_log", [first, third, {"event_id": 4}])
    with unreadable(Path(target, "event_log")):
        stored_df = ingest(spark, shop, target)
    assert collect_sorted_rows(stored_df, "event_id") == [(1,), (2,), (3,), (4,)]
    partition_counts = Counter(
        path.rpartition("=")[2] for path in Store(spark, target).partitions("event_log")
    )
    assert partition_counts == Counter(
        [*event_dates.values(), "__HIVE_DEFAULT_PARTITION__"]
    )


def test_event_log_resumes_from_batch_load_but_rejects_another_checkpoint(
    spark, shop_of, tmp_path, target
):
    shop = shop_of(event_log=[{}, {}])
    daily_history_load(spark, shop, target)
    add_export_file(Path(shop), "event_log", [{"event_id": 3}])
    assert collect_sorted_rows(
        JOBS["event_log_stream_ingest"](spark, shop, target), "event_id"
    ) == [(1,), (2,), (3,)]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        JOBS["event_log_stream_ingest"](spark, shop, target, str(tmp_path / "other"))


def test_batch_processes_only_changed_or_expired_carts(spark, shop_of, target):
    def make_cart_add(event_id, session_id, event_time):
        event = {
            "event_id": event_id,
            "session_id": session_id,
            "created_at": at(f"2025-03-01T{event_time}"),
        }
        return event | {
            "event_type": "cart_add",
            "sku": "A",
            "metadata_json": '{"qty":1}',
        }

    open_ids = range(1, 41)
    expiring_id = 5 * IDS_PER_RANGE_PARTITION
    sessions = [
        {"session_id": session_id, "expires_at": at("2025-03-02")}
        for session_id in open_ids
    ]
    shop = shop_of(
        shop_sessions=[
            *sessions,
            {"session_id": expiring_id, "expires_at": at("2025-03-01T11:00")},
        ],
        event_log=[
            make_cart_add(session_id, session_id, "10:00")
            for session_id in (*open_ids, expiring_id)
        ],
    )
    job = CartJob(
        stream_table(spark, shop, "event_log"),
        stream_table(spark, shop, "shop_sessions"),
        target,
    )
    assert job.run().isEmpty()

    add_export_file(
        Path(shop),
        "event_log",
        [make_cart_add(100 + i, 1, "11:00") for i in range(3000)],
    )
    with unreadable(*Path(target, "cart_events").glob("*/key_part=0of*")):
        query = job.start()
        query.awaitTermination()
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [
        (metrics.numRowsUpdated, metrics.numRowsTotal) for metrics in state_metrics
    ] == [(1, 41), (0, 40)]
    assert collect_rows(job.result(), "cart_id", "status") == [
        (expiring_id, "abandoned")
    ]


def test_sessions_share_state_rows_but_close_independently(spark, shop_of, target):
    def make_cart_add(session_id, event_time):
        event = {
            "event_id": session_id,
            "session_id": session_id,
            "created_at": at(f"2025-03-01T{event_time}"),
        }
        return event | {
            "event_type": "cart_add",
            "sku": "A",
            "metadata_json": '{"qty":1}',
        }

    session_ids = range(1, 9001)
    shop = shop_of(
        shop_sessions=[
            {"expires_at": at(f"2025-03-01T{11 if session_id % 2 else 23}:00")}
            for session_id in session_ids
        ],
        event_log=[
            make_cart_add(session_id, "12:00" if session_id == 2 else "10:00")
            for session_id in session_ids
        ],
    )
    job = CartJob(
        stream_table(spark, shop, "event_log"),
        stream_table(spark, shop, "shop_sessions"),
        target,
    )
    query = job.start()
    query.awaitTermination()
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        < len(session_ids) / 2
    )
    assert collect_sorted_rows(job.result(), "cart_id") == [
        (session_id,) for session_id in session_ids[::2]
    ]
    assert collect_sorted_rows(job.open_carts(), "session_id") == [
        (session_id,) for session_id in session_ids[1::2]
    ]


def test_match_payments_uses_skew_join_for_hot_key(spark):
    history_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id < 1000, id, 7) AS order_id",
        "if(id < 1000, timestamp_seconds(0), NULL) AS order_date",
        "if(id < 1000, NULL, timestamp_micros(id)) AS paid_at",
        "1 AS total_amount",
        "id AS amount",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        matched_df = match_payments(history_df, 15)
        assert max(row.n_payments for row in matched_df.collect()) == 199_000
        assert "skew=true" in get_physical_plan(matched_df)


def test_running_stream_ingests_new_files_until_stopped(spark, shop_of, target):
    shop, store = shop_of(), Store(spark, target)

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(store.paths("user_presence")) < count:
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            JOBS["stream_user_presence"], spark, shop, target, every="200 milliseconds"
        )
        try:
            wait_for_batches(1)
            add_export_file(
                Path(shop),
                "event_log",
                [{"user_id": 7, "created_at": at("2025-03-01")}],
            )
            wait_for_batches(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(job_future.result(), "user_id", "last_active_at") == [
        (7, at("2025-03-01"))
    ]


def test_commit_listings_do_not_grow_with_batch_count(
    spark, messy_shop, tmp_path, monkeypatch
):
    events = run_sql(messy_shop, "FROM event_log")
    original_names_in = Folder.names_in
    listing_counts = Counter()

    def counting_names_in(folder, name):
        listing_counts[Path(folder.path).name] += name == COMMITS
        return original_names_in(folder, name)

    for name, n_batches in {"short": 1, "long": 3}.items():
        source = tmp_path / f"{name}-source"
        for part in range(n_batches):
            add_export_file(
                source,
                "event_log",
                events.take(list(range(part, events.num_rows, n_batches))),
            )
        with monkeypatch.context() as patch, settings(spark, {BATCH_BYTES_KEY: 1}):
            patch.setattr(Folder, "names_in", counting_names_in)
            JOBS["event_log_stream_ingest"](spark, str(source), str(tmp_path / name))
        assert len(Store(spark, str(tmp_path / name)).labels()) == n_batches
    assert listing_counts["long"] == listing_counts["short"]
