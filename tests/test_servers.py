"""Tests for publishing to live stores, using fake clients that record calls to files."""

import json
import re
import sys
import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark import cloudpickle

from tests.support import at
from tillhouse.operators import events
from tillhouse.sources import live_stores

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingClient:
    """Fake graph, document and cache client that records each batch in a separate file."""

    def __init__(self, folder, existing_records=None):
        self.folder = Path(folder)
        self.held = existing_records or {}
        self.queued = []
        self.opened = time.time()

    def _note(self, kind, **call):
        (self.folder / f"{kind}-{time.time_ns()}-{uuid4().hex}").write_text(
            json.dumps(call)
        )

    def execute_query(self, query, batch=None):
        self._note("graph", query=query, batch=batch)

    def session(self):
        return SimpleNamespace(run=self._run, close=lambda: None)

    def _run(self, query, number, n_slices):
        return self.held.get(re.search(r"item:(\w+)", query)[1], [])[number::n_slices]

    def get_default_database(self):
        return self

    def get_collection(self, name):
        return SimpleNamespace(
            find=lambda query, _: (
                [] if query["$expr"]["$eq"][1] else self.held.get(name, [])
            )
        )

    def command(self, name, collection, ordered, updates=(), deletes=()):
        self._note("documents", updates=updates, deletes=deletes)
        return {"writeErrors": ["too large"]} if collection == "full" else {"ok": 1}

    def pipeline(self, transaction):
        assert transaction
        return RecordingClient(self.folder)

    def delete(self, key):
        self.queued.append((key, None))

    def rpush(self, key, *values):
        self.queued.append((key, values))

    def rename(self, key, new_key):
        self.queued.append((key, new_key))

    def expire(self, key, seconds=None):
        pass

    persist = expire

    def execute(self):
        self._note("cache", commands=self.queued)

    def close(self):
        self._note("connection", changes=[(self.opened, 1), (time.time(), -1)])


def read_recorded_calls(folder, kind):
    return [json.loads(file.read_text()) for file in sorted(folder.glob(f"{kind}-*"))]


def test_put_lists_writes_full_list_in_bounded_chunks_and_is_retry_safe(
    spark, tmp_path
):
    views_df = spark.range(2500).selectExpr(
        "1L AS user_id", "timestamp(0) AS created_at", "id AS event_id", "id AS sku"
    )
    pages_df = events.paginate_views(views_df).selectExpr(
        "cache_key AS key", "page", "skus AS values"
    )
    live_stores.LiveStores(
        None, None, partial(RecordingClient, tmp_path), batch_rows=1
    ).put_lists(pages_df)

    cache = {}
    calls = read_recorded_calls(tmp_path, "cache")
    for key, argument in (
        command for call in calls[:2] + calls for command in call["commands"]
    ):
        if isinstance(argument, str):
            cache[argument] = cache.pop(key)
        else:
            assert len(argument or []) <= events.VIEWS_PER_PAGE
            cache[key] = [] if argument is None else cache[key] + argument
    assert cache == {"user:1:recent_views": list(reversed(range(2500)))}


def test_document_upsert_raises_on_write_errors(tmp_path):
    with pytest.raises(RuntimeError, match="too large"):
        live_stores.make_document_upserter("full")(
            RecordingClient(tmp_path), [{"sku": "A", "document": "{}"}]
        )
