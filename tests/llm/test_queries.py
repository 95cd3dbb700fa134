"""Compare the full-table reports with Python reference implementations on the sample tables."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_packing import check_sequence_lengths
from tests.llm.test_substring_dedup import find_removed_spans
from tests.support import collect_rows, collect_sorted_rows
from tillhouse.llm import queries


@pytest.fixture(scope="module")
def folder(samples):
    """Return the sample directory with nulls and duplicates, falling back to sf0.01."""
    return samples / "odd" if (samples / "odd").exists() else samples / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    rows = collect_sorted_rows(
        pq.read_table(folder / "documents.parquet"), "doc_id", "text"
    )
    return [(doc_id, text or "") for doc_id, text in rows]


@pytest.fixture
def run(spark, folder):
    def run_report(report, schema):
        df = report(spark, str(folder))
        assert ", ".join(map(" ".join, df.dtypes)).startswith(schema)
        return df.select(df.columns[: schema.count(",") + 1])

    return run_report


def sha256_hex(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_toxicity(run, texts):
    rows = collect_sorted_rows(
        run(
            queries.toxicity_scores,
            "doc_id bigint, held_out boolean, score double, predicted int",
        )
    )
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id, _ in texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )


def test_sentencepiece(run, texts):
    processor = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    encoded = [(doc_id, processor.encode(text, add_eos=True)) for doc_id, text in texts]
    result_df = run(
        queries.piece_round_trip,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    assert collect_sorted_rows(result_df) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_packing(run, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, i, 4096 * i, len(chunk), zlib.crc32(chunk)) for i, chunk in chunks
        ]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    rows = run(
        queries.packed_documents, f"{schema}, sequence_id bigint, offset bigint"
    ).collect()
    assert sorted(row[:5] for row in rows) == expected
    sequence_lengths = check_sequence_lengths(rows, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 * 1.01 + 1


def test_jaccard_join(run, texts):
    result_df = run(
        queries.near_duplicate_report,
        "doc_id bigint, n_shingles bigint, component_id bigint",
    )
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_clusters(texts)
    ]


def test_license_scan(run, texts):
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    schema = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string"
    result = collect_sorted_rows(
        run(queries.license_report, f"{schema}, labels string, score double")
    )
    for (doc_id, text), row in zip(texts, result, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            pos: label
            for phrase, label in phrases.items()
            for pos in range(len(words))
            if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[:6] == (
            doc_id,
            len(words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row[6].split(",")) and 0 <= row[7] <= 1


def test_suffix_array_dedup(run, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts, find_removed_spans([text.encode() for _, text in texts], 200)
    ):
        data = text.encode()
        deduplicated = np.delete(
            np.frombuffer(data, np.uint8),
            [pos for span in spans for pos in range(*span)],
        ).tobytes()
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                sha256_hex(deduplicated),
            )
        )
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert (
        collect_sorted_rows(run(queries.repeated_substring_report, schema)) == expected
    )


def test_nearest_neighbours(run, folder):
    rows = collect_sorted_rows(
        pq.read_table(folder / "embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in rows
        if vector and None not in vector and any(vector)
    }
    exact = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda i: (-vectors[query_id] @ vectors[i], i),
        )[:20]
    }
    approx = collect_rows(
        run(
            queries.embedding_neighbours,
            "query_id bigint, rank int, vec_id bigint, score double",
        )
    )
    assert len(approx) == len(exact) and len(
        exact & {(row[0], row[2]) for row in approx}
    ) >= 0.9 * len(exact)
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-14)
        for query_id, _, vec_id, score in approx
    )
