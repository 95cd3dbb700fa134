"""Tests for commits, upserts and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, make_df, collect_rows, settings, collect_sorted_rows
from tillhouse import Store
from tillhouse.operators.merge import conform, upsert
from tillhouse.sources import schema, scratch
from tillhouse.streaming import tables

NOW = at("2025-10-01")


def test_commit_is_atomic_across_tables(spark, target):
    store = Store(spark, target)
    store.replace("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit("stopped") as commit:
        commit.replace_all({"a": spark.range(5), "b": spark.range(5)})
        raise KeyboardInterrupt
    assert collect_rows(store.read("a")) == [(0,)]
    assert not store.has("b") and not store.has_commit("stopped")
    with pytest.raises(FileNotFoundError):
        store.read("b")

    with store.commit("second-try") as commit:
        commit.append("a", spark.range(1, 3))
        assert store.read("a").count() == 1
    assert collect_sorted_rows(store.read("a")) == [(0,), (1,), (2,)]
    assert store.has_commit("second-try")


def test_replace_preserves_snapshot_for_existing_readers(spark, target):
    store = Store(spark, target)
    old_df = store.replace("a", spark.range(2))
    store.replace("a", old_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(store.read("a")) == [(10,), (11,)]
    assert collect_sorted_rows(old_df) == [(0,), (1,)]


def test_compaction_preserves_upserts_and_deletes(spark, target, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    store, expected = Store(spark, target), {}
    table = tables.UpsertTable(store, "t", "key int, value string", ["key"])
    for changes, deleted_key in (
        ({1: "a", 2: "b"}, 9),
        ({2: None}, 1),
        ({3: "c"}, 9),
        ({3: "e"}, 2),
        ({1: "d"}, 9),
    ):
        with store.commit() as commit:
            table.upsert(
                commit,
                make_df(changes.items(), "key int, value string"),
                make_df([(deleted_key,)], "key int"),
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if key != deleted_key
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert len(store.paths("t")) <= 2
    assert collect_rows(table.read(among=make_df([(3,), (4,)], "key int"))) == [
        (3, "e")
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path) for file in files
    )


def test_short_lived_scratch_is_cleaned_up_on_exit(spark):
    def materialize_and_get_first_file(df):
        return Path(
            scratch.materialize(df, "numbers").inputFiles()[0].removeprefix("file://")
        )

    retained_file = materialize_and_get_first_file(spark.range(1))
    with scratch.short_lived_scratch(spark):
        temp_file = materialize_and_get_first_file(spark.range(1))
        assert temp_file.exists()
    assert retained_file.exists() and not temp_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_conform_fills_missing_columns_but_preserves_nulls():
    ddl = "sku string, product_id string, price string, status string, x string"
    input_df = make_df([("A", "7", "1.005", None, "extra")], ddl)
    conformed_df = conform(input_df, schema.VARIANTS, NOW).selectExpr(
        "* EXCEPT (price)", "string(price)"
    )
    assert collect_rows(conformed_df) == [
        ("A", 7, "USD", None, None, None, NOW, NOW, "1.01")
    ]


def test_upsert_overwrites_with_nulls_and_timestamps_only_changed_rows():
    original_ts = at("2025-01-01")
    current_df = make_df(
        [
            (1, "x", 5, original_ts, original_ts),
            (3, None, 6, original_ts, original_ts),
            (4, "z", 7, None, None),
        ],
        "key int, value string, other int, created_at timestamp, updated_at timestamp",
    )
    changes_df = make_df([(1, None), (2, "y"), (3, None)], "key int, value string")
    assert collect_sorted_rows(upsert(current_df, changes_df, ["key"], NOW)) == [
        (1, None, 5, original_ts, NOW, "updated"),
        (2, "y", None, NOW, NOW, "inserted"),
        (3, None, 6, original_ts, original_ts, "unchanged"),
        (4, "z", 7, None, None, "unchanged"),
    ]
