from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tillhouse.llm.queries import PIECE_MODEL

ALPHABET = sorted(set("".join(filter(None, EDGE_CASE_TEXTS))))


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field."""
    length_parts = [
        len(payload) >> shift & 0x7F
        for shift in range(0, max(len(payload).bit_length(), 1), 7)
    ]
    return (
        bytes(
            [
                field_number << 3 | 2,
                *(part | 0x80 for part in length_parts[:-1]),
                length_parts[-1],
            ]
        )
        + payload
    )


@pytest.fixture(scope="module", params=["identity", "nfkc", "nmt_nfkc_cf"])
def codecs(request):
    """Return a PieceCodec and a SentencePieceProcessor with the same vocabulary and built-in normalization rule."""
    model = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    if request.param != "identity":
        charsmap = (
            Path(sentencepiece.__file__).parent
            / "package_data"
            / f"{request.param}.bin"
        ).read_bytes()
        remove_extra_whitespaces = bytes([4 << 3, request.param != "nfkc"])
        user_symbol = field(1, field(1, "ＦＵ".encode()) + bytes([3 << 3, 4]))
        model += field(3, field(2, charsmap) + remove_extra_whitespaces) + user_symbol
    return PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)


def assert_matches_sentencepiece(codecs, texts):
    codec, processor = codecs
    columns = codec.encode(pa.array([text.encode() for text in texts]), add_end=False)
    for text, ids, starts, ends in zip(
        texts, *(column.to_pylist() for column in columns)
    ):
        expected = processor.encode_as_offset_mapping(text.encode())
        assert ids == processor.encode(text)
        assert list(zip(starts, ends)) == [tuple(span) for span in expected["offsets"]]


def test_ids_and_spans_match_sentencepiece_on_edge_cases(codecs):
    assert_matches_sentencepiece(codecs, [text or "" for text in EDGE_CASE_TEXTS])


@given(
    st.lists(
        st.text(st.sampled_from(ALPHABET + [" "] * 20), max_size=30) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_ids_and_spans_match_sentencepiece_on_arbitrary_text(codecs, texts):
    assert_matches_sentencepiece(codecs, texts)


def test_edge_case_rows_round_trip(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(1, 100_000)),
        (3, "x" * 50_000),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows), "ids"), path
    )
    result = decode_pieces(encoded_df, path).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(encoded_df)
    for row in result:
        text = row.text or ""
        assert row.ids == processor.encode(text, add_eos=True)
        assert row.decoded == processor.decode(row.ids)
        assert [0, *row.ends] == [*row.starts, len(text.encode())]


def test_null_ids_and_empty_input(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    ids_df = spark.createDataFrame([(None,), ([],), ([None, 2],)], "ids array<int>")
    assert [row.decoded for row in decode_pieces(ids_df, path).collect()] == [
        "",
        "",
        "",
    ]
    assert encode_pieces(documents(spark, []), path).collect() == []
