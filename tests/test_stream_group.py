"""Tests for running multiple streaming queries in one Spark session."""

from pathlib import Path

from tests.support import add_export_file, at, collect_sorted_rows
from tillhouse import Store
from tillhouse.sources.folders import Folder
from tillhouse.sources.shop import stream_table
from tillhouse.streaming.cart_timers import read_session_state
from tillhouse.streaming.group import FAILURES, start_event_streams

LOG = "event_log_stream_ingest"
VIEWS = "stream_recent_views"
PRESENCE = "stream_user_presence"


def test_jobs_stop_fail_and_resume_independently(spark, shop_of, target, monkeypatch):
    def make_view_events(id_):
        return [
            {
                "event_id": id_,
                "user_id": id_,
                "sku": "A",
                "created_at": at("2025-03-01"),
            }
        ]

    def drain_and_count_rows():
        for query in group.queries.values():
            if query.isActive:
                query.processAllAvailable()
        return [group.jobs[name].result().count() for name in (LOG, VIEWS, PRESENCE)]

    def failing_touch(folder, marker):
        if folder.path.endswith(PRESENCE):
            raise OSError("crash made up for the test")
        original_touch(folder, marker)

    shop = shop_of(event_log=make_view_events(1))
    original_touch = Folder.touch
    streams = stream_table(spark, shop, "event_log"), stream_table(
        spark, shop, "shop_sessions"
    )
    with start_event_streams(*streams, shop, target, every="500 milliseconds") as group:
        assert len(spark.streams.active) == 5 and drain_and_count_rows() == [1, 1, 1]

        group.stop(VIEWS)
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "touch", failing_touch)
            add_export_file(
                Path(shop), "event_log", make_view_events(1) + make_view_events(2)
            )
            group.wait(PRESENCE)
        assert len(spark.streams.active) == 3 and drain_and_count_rows() == [2, 1, 1]
        assert Store(spark, f"{target}/{LOG}").read("event_log").count() == 2
        (failure_report,) = Path(target, FAILURES).glob("stream*")
        assert (
            list(group.failures()) == [PRESENCE]
            and "made up for the test" in failure_report.read_text()
        )

        group.start()
        assert drain_and_count_rows() == [2, 2, 2] and not group.failures()

    assert not spark.streams.active
    batches = collect_sorted_rows(
        group.progress(), "job_name", "batch_id", "n_input_rows", "n_state_rows"
    )
    assert [batch[:2] for batch in batches] == [
        (name, batch_id) for name in sorted(group.jobs) for batch_id in (0, 1)
    ]
    assert batches[:2] == [(LOG, 0, 1, 1), (LOG, 1, 2, 2)]


def test_cart_state_uses_fewer_rows_than_sessions(spark, shop_of, target):
    shop = shop_of(shop_sessions=[{"expires_at": at("2025-03-01")}] * 9000)
    streams = stream_table(spark, shop, "event_log"), stream_table(
        spark, shop, "shop_sessions"
    )
    with start_event_streams(*streams, shop, target) as group:
        group.wait()
    assert not group.failures()
    assert (
        read_session_state(spark, group.jobs["stream_carts"].checkpoint).count() == 9000
    )
    assert max(collect_sorted_rows(group.progress(), "n_state_updates")) < (4500,)
