"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries into slices of about `target_size` bytes or list elements of `column`."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy() + 1
        )
        n_slices = -(-offsets[-1] // target_size)
        split_points = np.unique(
            np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
        )
        for start, length in zip(split_points, np.diff(split_points)):
            yield batch.slice(start, length)


def release_memory() -> None:
    """Release unused memory held by Arrow's pool and the C allocator to the OS.

    Spark reuses its Python workers, so each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def group_sorted_rows(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Iterator[dict[str, Any]]]:
    """Group consecutive rows of sorted batches by `keys`. Numeric lists are returned as NumPy arrays."""

    def get_values(column: pa.Array) -> Iterable:
        return (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )

    def iter_rows() -> Iterator[dict[str, Any]]:
        for batch in batches:
            names = batch.schema.names
            yield from (
                dict(zip(names, row)) for row in zip(*map(get_values, batch.columns))
            )

    return (group for _, group in groupby(iter_rows(), itemgetter(*keys)))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    _, offsets, data = (large_values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat `data` and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def grams(data: np.ndarray | bytes) -> np.ndarray:
    """Return the 8-byte n-gram at each position as a uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=(1,))


def truncate_grams(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Truncate the n-grams returned by `grams` to at most `n_bytes` bytes."""
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)


class Words(NamedTuple):
    """The words of a batch of texts, as spans of `data`. Text i has the words from `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts on spaces, after applying a `bytes.translate` table that maps every separator to a space."""
        raw, text_offsets = flatten_bytes(
            pc.binary_join_element_wise("", texts, "", " ")
        )
        data = np.frombuffer(bytes(raw).translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data == ord(" "))) + 1
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        ngrams = grams(self.data)
        hash_sums = mix64(
            truncate_grams(ngrams[self.starts], self.lengths)
        ) + self.lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = truncate_grams(
            ngrams[self.starts[word_idx] + chunk_offsets],
            self.lengths[word_idx] - chunk_offsets,
        )
        np.add.at(
            hash_sums, word_idx, mix64(chunks + mix64(chunk_offsets.astype(np.uint64)))
        )
        return mix64(hash_sums)
