from base64 import b64encode
from hashlib import sha256
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows
from tillhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_byte_pairs,
    encode_byte_pairs,
    read_ranks,
)
from tillhouse.llm.corpus import read_table, get_tokenizer_path
from tillhouse.llm.queries import BYTE_RANKS, byte_pair_round_trip

ALPHABET = (
    sorted({*"".join(filter(None, EDGE_CASE_TEXTS)), *map(chr, range(256))})
    + [" "] * 90
    + ["'", "\n", "\xa0"] * 15
)


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def split_by_offsets(values, offsets):
    return [part.tolist() for part in np.split(values, offsets[1:-1])]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(BYTE_RANKS)


@pytest.fixture(scope="module")
def library(path):
    return make_tiktoken_encoding(read_ranks(path))


@pytest.fixture(scope="module")
def codec(spark, path):
    return ByteCodec(spark, path, SPLIT_PATTERN)


@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS[1:])
        | st.text(st.sampled_from(ALPHABET))
        | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tiktoken_and_round_trip(codec, library, texts):
    ids, offsets = codec.encode(pa.array(["skipped", *texts]).slice(1))
    assert split_by_offsets(ids, offsets) == [
        library.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode_scripts(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xF900, 0x20100),
        *range(0x20100, 0x34000, 16),
        *range(0xE0000, 0xE0200),
    ]
    texts = [
        "".join(f"1{chr(code)}'s" for code in code_points[start : start + 64])
        for start in range(0, len(code_points), 64)
    ]
    assert split_by_offsets(
        *codec.encode(pa.array(texts))
    ) == library.encode_ordinary_batch(texts)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, "[ab ]+"])
def test_handles_shuffled_ranks_and_unreachable_tokens(spark, tmp_path, pattern):
    rng = Random(0)
    multibyte_tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab ", repeat=length)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 200),
    ]
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%s %d\n" % (b64encode(token), n) for n, token in enumerate(tokens))
    )
    texts = ["".join(rng.choices("aaabbb c", k=rng.randrange(30))) for _ in range(2000)]
    expected = make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}, pattern
    ).encode_ordinary_batch(texts)
    assert (
        split_by_offsets(
            *ByteCodec(spark, str(tmp_path / "ranks"), pattern).encode(pa.array(texts))
        )
        == expected
    )


def test_character_offsets_match_reference_tokenizer(spark):
    reference = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    reference.encode_special_tokens, reference.post_processor = True, None
    encoded_df = encode_byte_pairs(
        documents(spark, EDGE_CASE_TEXTS), get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    for text, ids, starts, ends in collect_rows(
        encoded_df, "text", "ids", "starts", "ends"
    ):
        expected = reference.encode(text or "", add_special_tokens=False)
        assert (ids, list(zip(starts, ends))) == (expected.ids, expected.offsets)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_with_byte_offsets(spark, path, library, packed):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "twice")] * 2,
        (51, generate_text(1, 100_000)),
        (52, "é" * 9000),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    result_df = decode_byte_pairs(
        encode_byte_pairs(docs, path, offsets="bytes", packed=packed), path
    )
    actual = collect_rows(
        result_df, "doc_id", "text", "ids", "starts", "ends", "decoded"
    )
    assert [row[:2] for row in actual] == rows and preserves_conflicting_columns(
        result_df
    )
    for _, text, ids, starts, ends, decoded in actual:
        expected = library.encode_ordinary(text or "")
        offsets = list(
            accumulate(map(len, library.decode_tokens_bytes(expected)), initial=0)
        )
        assert (np.frombuffer(ids, "<u4").tolist() if packed else ids) == expected
        assert (starts, ends, decoded) == (offsets[:-1], offsets[1:], text or "")


def test_decodes_ids_split_mid_character(spark, path, library):
    ids = library.encode_ordinary("a𝔘b")
    id_slices = [
        part for index in range(len(ids)) for part in (ids[:index], ids[index:])
    ]
    decoded_df = decode_byte_pairs(
        make_df([(part,) for part in id_slices], "ids array<long>"), path
    )
    actual = collect_rows(decoded_df, "decoded_bytes", "decoded")
    assert actual == [
        (library.decode_bytes(part), library.decode(part)) for part in id_slices
    ]
    assert any("�" in text for _, text in actual)


def test_handles_null_unknown_and_malformed_ids(spark, path, library):
    (token_id,) = library.encode_ordinary("a")
    ids_df = make_df(
        [
            (None,),
            ([token_id, None, token_id],),
            ([token_id, -1],),
            ([1 << 40],),
            ([token_id],),
        ],
        "ids array<long>",
    )
    assert collect_rows(decode_byte_pairs(ids_df, path), "decoded") == [
        ("",),
        ("aa",),
        (None,),
        (None,),
        ("a",),
    ]
    assert collect_rows(
        decode_byte_pairs(make_df([(None,), (b"abc",)], "ids binary"), path), "decoded"
    ) == [("",), (None,)]


def test_handles_invalid_utf8_and_empty_input(spark, path):
    # The invalid UTF-8 byte is synthetic test data.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_rows(
        encode_byte_pairs(invalid_df, path, round_trip=True), "decoded_bytes"
    ) == [("a�b".encode(),)]
    assert (
        decode_byte_pairs(encode_byte_pairs(documents(spark, []), path), path).collect()
        == []
    )


def test_round_trip_report_matches_tiktoken(spark, small_shop, library):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, small_shop, "documents"), "doc_id", "text"
    ):
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
                len(text),
            )
        )
    assert collect_rows(byte_pair_round_trip(spark, small_shop)) == expected
