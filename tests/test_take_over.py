"""Tests for streams that take over an already populated target using a new checkpoint."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    add_export_file,
    assert_results_equal,
    run_sql,
    collect_sorted_rows,
    unreadable,
)
from tests.test_streaming import QUARANTINE_CASES
from tillhouse import Store
from tillhouse.plans.loading.history import daily_history_load
from tillhouse.sources.shop import stream_table
from tillhouse.statements import load_statement
from tillhouse.streaming.carts import stream_carts
from tillhouse.streaming.events import build_event_log_job, event_log_stream_ingest


@pytest.mark.parametrize("job", [event_log_stream_ingest, stream_carts])
def test_new_checkpoint_writes_no_duplicates(
    spark, messy_shop, tmp_path, target, monkeypatch, job
):
    monkeypatch.setattr("tillhouse.streaming.tables.MAX_PARTS", 1)
    source = tmp_path / "source"
    events = run_sql(messy_shop, "FROM event_log")
    add_export_file(source, "shop_sessions", run_sql(messy_shop, "FROM shop_sessions"))
    for part, checkpoint in enumerate(["lost", "new"]):
        add_export_file(
            source, "event_log", events.take(list(range(part, events.num_rows, 2)))
        )
        result_df = job(
            spark,
            str(source),
            target,
            str(tmp_path / checkpoint),
            take_over=checkpoint == "new",
        )
    assert_results_equal(result_df, run_sql(messy_shop, load_statement(job.__name__)))
    if job.__name__ in QUARANTINE_CASES:
        table, query = QUARANTINE_CASES[job.__name__]
        assert_results_equal(
            Store(spark, target).read(table).select("event_id"),
            run_sql(messy_shop, query),
        )


def test_takeover_reads_existing_events_only_for_old_ids(
    spark, shop_of, tmp_path, target
):
    old_source = shop_of(event_log=[{}, {}])
    new_source = shop_of(event_log=[{"event_id": 2}])
    checkpoint = str(tmp_path / "new")
    event_log_stream_ingest(spark, old_source, target)
    job = build_event_log_job(
        stream_table(spark, new_source, "event_log"), target, checkpoint, take_over=True
    )
    job.run()
    add_export_file(Path(new_source), "event_log", [{"event_id": 3}])
    with unreadable(Path(target, "event_log")):
        job.run()

    add_export_file(Path(new_source), "event_log", [{"event_id": 1}, {"event_id": 4}])
    assert collect_sorted_rows(
        event_log_stream_ingest(spark, new_source, target, checkpoint), "event_id"
    ) == [(1,), (2,), (3,), (4,)]
    add_export_file(Path(old_source), "event_log", [{"event_id": 4}])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        event_log_stream_ingest(spark, old_source, target)


def test_resumed_job_deduplicates_against_rows_loaded_while_stopped(
    spark, shop_of, target
):
    shop = shop_of(event_log=[{}])
    job = build_event_log_job(stream_table(spark, shop, "event_log"), target)
    job.run()
    add_export_file(Path(shop), "event_log", [{"event_id": 2}])
    daily_history_load(spark, shop, target)
    assert collect_sorted_rows(job.run(), "event_id") == [(1,), (2,)]
