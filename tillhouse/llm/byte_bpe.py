"""Byte-level BPE from a ranks file: encoding with offsets via the tokenizers library, and decoding.

The library merges characters rather than bytes, so every byte is mapped to a printable character and
the ranks are converted to a vocabulary and merge list in that alphabet. Decoding reverses the mapping.
A character may span several tokens, so bytes are concatenated before being decoded as UTF-8.
"""

import os
from base64 import b64decode
from functools import cached_property
from pathlib import Path
from string import ascii_letters, digits, punctuation
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    when,
)
from pyspark.sql.types import BinaryType
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from tillhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from tillhouse.llm.corpus import text_or_empty, with_computed_columns
from tillhouse.llm.word_tokens import TokenCache

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BATCH_BYTES = 4 << 20
CACHE_BYTES = 12 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SINGLE_WORD_PATTERN = r"^ ?\pL+$"
_OTHER, _SPACE, _LINE_END, _ALPHANUMERIC, _SIGN = range(5)
_CHAR_CLASSES = {
    " ": _SPACE,
    "\n": _LINE_END,
    ascii_letters + digits: _ALPHANUMERIC,
    punctuation: _SIGN,
}
_CHAR_CLASS_BY_BYTE = bytes(
    next((kind for chars, kind in _CHAR_CLASSES.items() if chr(byte) in chars), _OTHER)
    for byte in range(256)
)

OffsetUnit = Literal["characters", "bytes"]


def encode_byte_pairs(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    offsets: OffsetUnit = "characters",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding its token `ids` and each token's span as `starts` and `ends`.

    Each line of the ranks file holds a base64 token and its rank. Each match of `pattern` is merged
    independently, lowest rank first, with no special tokens. `offsets` sets the span unit: UTF-8 bytes,
    or code points, where a token containing part of a character spans the whole character. With `packed`,
    the ids are stored as little-endian uint32 values in a single binary value instead of an array.
    `round_trip` also decodes the ids into `decoded_bytes`.

    Rows are encoded independently and in full, regardless of id or length, without a shuffle. Null text
    is treated as empty and has no ids, and invalid UTF-8 is replaced with U+FFFD. Empty input returns an
    empty DataFrame. Existing columns are preserved unless an output column overwrites them.
    """
    if offsets not in ("characters", "bytes"):
        raise ValueError("offsets must be 'characters' or 'bytes'")
    codec = ByteCodec(docs.sparkSession, ranks_path, pattern)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, row_offsets = codec.encode(texts)
        columns = [
            (
                binary_array(ids, 4 * row_offsets)
                if packed
                else list_array(ids.view(np.int32), row_offsets)
            )
        ]
        columns += [
            list_array(positions, row_offsets)
            for positions in codec.spans(ids, row_offsets, offsets)
        ]
        return [*columns, codec.decode(ids, row_offsets)] if round_trip else columns

    schema = f"ids {'binary' if packed else 'array<int>'}, starts array<int>, ends array<int>"
    schema += ", decoded_bytes binary" if round_trip else ""
    return with_computed_columns(
        docs, make_valid_utf8(text_or_empty()), encode_batch, schema, BATCH_BYTES
    )


def decode_byte_pairs(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` (an array or packed binary), adding the exact bytes as `decoded_bytes` and the text as `decoded`.

    Ids sliced from a longer sequence may start or end mid-character. Partial characters become
    U+FFFD in the text, but concatenating the bytes of consecutive slices restores the original.

    Null ids are skipped, and a null array is treated as empty. Rows with an out-of-vocabulary id or a
    truncated packed id decode to null. Rows are decoded independently, and empty input returns an
    empty DataFrame. Existing columns are preserved unless an output column overwrites them.
    """
    codec = ByteCodec(df.sparkSession, ranks_path, SPLIT_PATTERN)
    if is_packed := isinstance(df.select("ids").schema[0].dataType, BinaryType):
        unknown_id = lit(b"\xff" * 4)
        ids_col = when(length("ids") % 4 != 0, unknown_id).otherwise(
            coalesce("ids", lit(b""))
        )
    else:
        ids_col = coalesce(array_compact("ids"), array())

    def decode_batch(values: pa.Array) -> list[pa.Array]:
        if is_packed:
            data, byte_offsets = flatten_bytes(values)
            return [codec.decode(data.view("<u4"), byte_offsets // 4)]
        return [
            codec.decode(
                values.flatten().to_numpy(),
                lengths_to_offsets(values.value_lengths().to_numpy()),
            )
        ]

    decoded_df = with_computed_columns(
        df, ids_col, decode_batch, "decoded_bytes binary", BATCH_BYTES
    )
    return decoded_df.withColumn(
        "decoded", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def read_ranks(path: str) -> dict[bytes, int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in filter(None, lines)}


def byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallbacks = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in map(chr, range(256))
    )


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Build a tokenizer that always merges the adjacent pair whose concatenation has the lowest rank.

    Every split of a token into two other tokens is listed as a merge. BPE builds a given token from
    the same split in any context, so the order of a token's splits does not matter.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"Byte-level ranks need a token for every byte, and lack {missing[0]:#04x}"
        )
    alphabet = byte_alphabet()
    vocabulary = {
        token.decode("latin-1").translate(alphabet): rank
        for token, rank in ranks.items()
        if token
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split in range(1, len(token))
        if token[:split] in vocabulary and token[split:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


class ByteCodec:
    """Encodes and decodes batches, represented as a flat array of ids with `row_offsets` delimiting each text.

    The ranks are read once on the driver, so executors do not need the file. Each task builds its own tokenizer.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str):
        self._definition = spark.sparkContext.broadcast(
            build_tokenizer(read_ranks(ranks_path), pattern).to_str()
        )
        self._is_standard = pattern == SPLIT_PATTERN

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts where the pattern is guaranteed to start a match, and encode each distinct chunk once."""
        data, text_offsets = flatten_bytes(texts)
        split_points = (
            _find_safe_split_points(data, text_offsets)
            if self._is_standard
            else np.unique(text_offsets)
        )
        chunks = binary_array(data, split_points).view(pa.string()).dictionary_encode()
        ids = self._memo.encode(chunks.dictionary).take(chunks.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def spans(
        self, ids: np.ndarray, row_offsets: np.ndarray, unit: OffsetUnit
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in its decoded text."""
        data, offsets = flatten_bytes(self._token_bytes)
        is_unit_start = np.append((data & 0xC0 != 0x80) | (unit == "bytes"), True)
        lengths = np.diff(lengths_to_offsets(is_unit_start)[offsets]).astype(np.int32)[
            ids
        ]
        cumulative_lengths = np.cumulative_sum(
            lengths, dtype=np.int32, include_initial=True
        )
        ends = cumulative_lengths[1:] - cumulative_lengths[row_offsets[:-1]].repeat(
            np.diff(row_offsets)
        )
        starts_mid_char = ~is_unit_start[offsets[:-1]]
        return ends - lengths - starts_mid_char[ids], ends

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        tokens = self._token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._token_bytes)))
        )
        data, offsets = flatten_bytes(tokens)
        unknown_idx = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        row_idx = pa.array(
            np.arange(len(row_offsets) - 1),
            mask=np.diff(np.searchsorted(unknown_idx, row_offsets)) > 0,
        )
        return binary_array(data, offsets[row_offsets]).take(row_idx)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition.value)

    @cached_property
    def _memo(self) -> TokenCache:
        tokenizer = self._tokenizer
        is_default_pattern = self._is_standard
        model, alphabet = tokenizer.model, byte_alphabet()

        def encode_chunk(chunk: str, is_single_word: bool) -> list[int]:
            # Single words can skip pre-tokenization, which accounts for half of the library's runtime.
            if is_single_word and is_default_pattern:
                return [
                    token.id
                    for token in model.tokenize(
                        chunk.encode().decode("latin-1").translate(alphabet)
                    )
                ]
            return tokenizer.encode(chunk).ids

        def encode_batch(batch: pa.Array) -> pa.Array:
            is_word = pc.match_substring_regex(batch, _SINGLE_WORD_PATTERN)
            return pa.array(
                map(encode_chunk, batch.to_pylist(), is_word.to_pylist()),
                _TOKEN_IDS_TYPE,
                size=len(batch),
            )

        return TokenCache(encode_batch, CACHE_BYTES)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, built by inverting the byte alphabet. Unused ranks are null."""
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        tokens = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in self._tokenizer.get_vocab().items()
        }
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and offsets where `SPLIT_PATTERN` starts a match regardless of context."""
    classes = np.frombuffer(bytes(data).translate(_CHAR_CLASS_BY_BYTE), np.uint8)
    before = np.roll(classes, 1)
    after = np.roll(classes, -1)
    after[text_offsets[text_offsets > 0] - 1] = _OTHER
    is_whitespace = (classes == _SPACE) | (classes == _LINE_END)
    is_split = np.append(
        is_whitespace & ((before >= _ALPHANUMERIC) | (after >= _ALPHANUMERIC)), True
    )
    is_split[:-1] |= (before == _ALPHANUMERIC) & (classes == _SIGN) | (
        before == _LINE_END
    ) & (classes >= _ALPHANUMERIC)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
