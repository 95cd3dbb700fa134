"""Test the pipeline stages on synthetic documents, using "zorg" as a placeholder toxic word."""

import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.queries import PACKING_TOKENIZER
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store


def text(seed: int, n_words: int = 80) -> str:
    return generate_text(seed, n_words, 300)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{text(n, n % 50)} {'' if n % 4 else 'zorg'} {text(n + 500, 30)}"
        for n in range(200)
    ]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    make_df(
        [(n, int(n % 4 == 0)) for n in range(200)], "doc_id long, toxic int"
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts_by_id = {
        100: f"{text(100)} zorg {text(101)}",
        101: f"menu\nhome\n{text(102)}",
        102: f"{text(103)}\nmenu\nhome",
        103: "menu\nhome",
        104: text(104),
        105: f"{text(104)} more",
        106: f"before {text(105)} é{text(106)}",
        107: f"{text(107)}!{text(105)} è",
        108: text(108, 30_000),
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *texts_by_id.items(),
        *[(109, text(109))] * 2,
        (None, text(110)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "kept", "n_removed_lines", "length"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_changes = [
        ([100], {}),
        ([103], {102: text(103)}),
        ([105], {}),
        ([], {106: f"before {text(106)}", 107: f"{text(107)}!"}),
    ]

    expected, input_dtypes = dict(rows), docs.dtypes
    for (name, stage), (dropped_ids, updates) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, folder), name)
        expected = {
            doc_id: doc_text
            for doc_id, doc_text in (expected | updates).items()
            if doc_id not in dropped_ids
        }
        assert dict(collect_rows(docs, "doc_id", "text")) == expected
        assert docs.dtypes == input_dtypes and preserves_conflicting_columns(docs)
        assert docs.where("NOT n_chars <=> length(text)").isEmpty()

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert docs.count() == packed_df.where("piece = 0").count() == len(expected)
    assert packed_df.selectExpr("max(offset + length)").first()[0] == 4096


def test_line_dedup_removes_single_repeated_line(spark, folder):
    docs = documents(spark, ["a\nfooter\nb", "c\nfooter\nd", "footer"])
    result_df = corpus_pipeline.line_dedup(spark, docs, folder)
    assert sorted(collect_rows(result_df, "doc_id", "text")) == [
        (0, "a\nfooter\nb"),
        (1, "c\nd"),
    ]


def test_failed_run_resumes_and_completed_run_restarts(
    spark, folder, target, monkeypatch
):
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, stage

    first = make_filter_stage("first", "doc_id < 10")
    last = make_filter_stage("last", "doc_id > 6")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first, make_filter_stage("last", "assert_true(doc_id < 5, 'lost') IS NULL")],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, folder, target)
    assert [label.partition(".")[0] for label in Store(spark, target).labels()] == [
        "first"
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", [first, last])
    for expected in (["last"], ["first", "last"]):
        started_stages.clear()
        assert sorted(
            collect_rows(corpus_pipeline.run(spark, folder, target), "doc_id")
        ) == [(7,), (8,), (9,)]
        assert started_stages == expected


def test_failed_run_does_not_resume_after_source_changes(
    spark, folder, tmp_path, target, monkeypatch
):
    def noop_stage(spark, docs, sf_dir):
        return docs

    def failing_stage(spark, docs, sf_dir):
        raise OSError("crash made up for the test")

    source = str(shutil.copytree(folder, tmp_path / "source"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", noop_stage), ("last", failing_stage)]
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, source, target)
    documents(spark, [(999, "new")]).write.mode("append").parquet(
        f"{source}/documents.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", noop_stage), ("last", noop_stage)]
    )
    assert corpus_pipeline.run(spark, source, target).count() == 201


def test_stored_sequences_contain_token_ids_of_cleaned_documents(
    spark, folder, target, monkeypatch
):
    cleaned_rows = [
        (1, text(1, 5000)),
        (2, text(2)),
        (2, text(2)),
        (None, text(3)),
        (4, None),
    ]
    stages = [
        ("cleaning", lambda *_: documents(spark, cleaned_rows)),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main([folder, target])

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = []
    stored = []
    for doc_id, doc_text in cleaned_rows:
        ids = [*tokenizer.encode(doc_text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, ids[pos : pos + 4096]) for pos in range(0, len(ids), 4096)
        ]
    for row in Store(spark, target).read(corpus_pipeline.SEQUENCES).collect():
        stored += zip(
            row.doc_ids,
            (
                ids.tolist()
                for ids in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
            ),
        )
    assert sorted(stored, key=str) == sorted(expected, key=str)


def test_packing_after_dedup_removes_all_rows(spark, folder):
    empty_df = materialize(
        corpus_pipeline.suffix_array_dedup(
            spark, documents(spark, [text(1)] * 2), folder
        ),
        "none",
    )
    assert corpus_pipeline.best_fit_packing(spark, empty_df, folder).collect() == []


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
