"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts its suffixes into runs, range-partitions them on shared splitters and shuffles them as
front-coded blocks. The task receiving a range merges its blocks with a loser tree and detects duplicates
from the common prefix lengths that the merge already computes. `anchors` selects which suffixes are sorted.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from math import ceil
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    greatest,
    length,
    lit,
    octet_length,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.anchors import (
    Ranges,
    Span,
    find_anchors,
    choose_core_length,
    find_repeated_spans,
)
from tillhouse.llm.corpus import (
    join_spans,
    map_span_gaps,
    compute_and_checkpoint,
    document_key,
    map_in_arrow,
    let,
    merged_spans,
    get_shuffle_partitions,
    unpack_row,
    text_or_empty,
)
from tillhouse.llm.suffix_runs import Suffix, front_code, merge_runs, read_run

SUFFIXES_PER_RUN = 150_000
RANGE_TEXT_BYTES = 12 << 20
SAMPLE_PER_RANGE = 64
MAX_SAMPLE = 1 << 18
SAMPLE_THINNING = 16

# A message is either a front-coded block or a span already known to be a duplicate.
_MESSAGE_SCHEMA = "target int, block binary, id long, variant int, start int, end int"
_MESSAGE_TYPES = {
    "target": pa.int32(),
    "block": pa.binary(),
    "id": pa.int64(),
    "variant": pa.int32(),
    "start": pa.int32(),
    "end": pa.int32(),
}


def remove_repeated_substrings(
    docs: DataFrame, width: int = 200, fan_out: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `width` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Substrings are
    matched against the original input and never cross documents. Every row is kept, with these columns set:

    - `n_bytes`: the size of the input text
    - `spans`: the maximal removed spans, as byte offsets `start` and `end`
    - `kept`: the remaining bytes
    - `text`: the remaining bytes as valid text, dropping any partially removed character

    Identical rows count as duplicates of each other. Rows with a null or duplicate id are processed
    normally. Null text is treated as empty and stays null, and empty input produces empty output.
    Texts of any length are read in chunks. Existing columns with the names above are overwritten.

    Each task sends to at most `fan_out` others; if there are more ranges, the merge runs in several levels.
    """
    if width < 1 or fan_out < 2:
        raise ValueError("width must be at least 1 and fan_out at least 2")
    spans = compute_and_checkpoint(
        docs.sparkSession,
        "repeats",
        lambda: merged_spans(_find_duplicate_spans(docs, width, fan_out)),
    )
    data = text_or_empty("row.text").cast("binary")
    return unpack_row(
        join_spans(docs, spans),
        text=when(size("spans") > 0, let(data, _remove_char_aligned_spans)).otherwise(
            col("row.text")
        ),
        n_bytes=octet_length(text_or_empty("row.text")).cast("long"),
        spans=col("spans"),
        kept=let(data, _remove_byte_spans),
    )


def _find_duplicate_spans(docs: DataFrame, width: int, fan_out: int) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `end`) whose union is the bytes to remove."""
    texts = docs.where(octet_length("text") >= width).select(
        document_key().alias("key"), col("text").cast("binary").alias("data")
    )
    ranges = _choose_ranges(texts, width)
    strides = [1]
    while strides[0] * fan_out < ranges.count:
        strides.insert(0, strides[0] * fan_out)

    # Sort the input so that a retried task produces the same runs.
    sorted_texts = texts.select("data", "key.*").sortWithinPartitions("id", "variant")
    broadcast_ranges = docs.sparkSession.sparkContext.broadcast(ranges)
    messages = map_in_arrow(
        sorted_texts,
        partial(_sort_into_runs, broadcast_ranges, strides[0]),
        _MESSAGE_SCHEMA,
    )
    n_partitions = ceil(ranges.count / strides[0]) * strides[0]
    for stride in [*strides[1:], None]:
        shuffled = messages.repartitionById(n_partitions, "target")
        messages = map_in_arrow(
            shuffled, partial(_merge_received, width, stride), _MESSAGE_SCHEMA
        )
    return messages.select(struct("id", "variant").alias("key"), "start", "end")


def _choose_ranges(texts: DataFrame, width: int) -> Ranges:
    """Choose range partitions to suit the corpus size, from a sample of at most `MAX_SAMPLE` distinct suffixes."""
    n_bytes = texts.agg(F.sum(length("data"))).first()[0] or 1
    n_ranges = max(
        get_shuffle_partitions(texts.sparkSession), ceil(n_bytes / RANGE_TEXT_BYTES)
    )
    ranges_per_interval = ceil(n_ranges * SAMPLE_PER_RANGE / MAX_SAMPLE)
    n_intervals = ceil(n_ranges / ranges_per_interval)
    sample_size = min(n_intervals * SAMPLE_PER_RANGE, MAX_SAMPLE)
    suffix_fraction = sample_size * width / 2 / n_bytes
    doc_fraction = min(1.0, suffix_fraction * SAMPLE_THINNING)
    hash_threshold = suffix_fraction / doc_fraction * 2**32

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = (
                context
                for data in batch["data"]
                for _, context in find_anchors(data.as_py(), width)
            )
            if sampled := {
                (right, left)
                for right, left, _ in contexts
                if crc32(left + right) < hash_threshold
            }:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*sampled)], ["ahead", "behind"]
                )

    sampled = map_in_arrow(
        texts.select("data").sample(doc_fraction, seed=0),
        sample_anchors,
        "ahead binary, behind binary",
    )
    rows = (
        sampled.distinct()
        .orderBy(xxhash64("ahead", "behind"))
        .limit(sample_size)
        .collect()
    )
    sample = (
        (bytes(right), bytes(left), choose_core_length(width)) for right, left in rows
    )
    return Ranges.from_sample(sample, width, n_intervals, ranges_per_interval)


def _sort_into_runs(
    shared: Broadcast, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a task's suffixes into runs. Duplicates are resolved map-side and sent once, to avoid partition skew."""
    ranges: Ranges = shared.value
    suffixes = (
        suffix
        for batch in batches
        for document in zip(*batch.columns)
        for suffix in ranges.suffixes(*(value.as_py() for value in document))
    )
    while run := list(islice(suffixes, SUFFIXES_PER_RUN)):
        distinct, duplicates = {}, set()
        for suffix in run:
            first = distinct.setdefault(suffix[:2], suffix)
            if first is not suffix:
                duplicates.update((first, suffix))
        spans = _joined(
            (doc_id, variant, pos - len(left), pos + len(right))
            for right, left, _, doc_id, variant, pos in duplicates
        )
        yield from _span_messages(spans, ranges.count)
        yield _block_messages(sorted(distinct.values(), key=itemgetter(0)), stride)


def _merge_received(
    width: int, stride: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a task's input blocks, then repartition them by `stride`, or emit their duplicate spans if it is None."""
    blocks = []
    for batch in batches:
        blocks += batch["block"].drop_null().to_pylist()
        yield batch.filter(batch["block"].is_null())
    merged = merge_runs([read_run(block) for block in sorted(blocks)])
    if stride is None:
        yield from _span_messages(find_repeated_spans(merged, width), 1)
    else:
        while run := [suffix for _, suffix in islice(merged, SUFFIXES_PER_RUN)]:
            yield _block_messages(run, stride)


def _joined(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping spans. A text that repeats one character would otherwise emit one span per byte."""
    merged = []
    for span in sorted(spans):
        if merged and merged[-1][:2] == span[:2] and span[2] <= merged[-1][3]:
            merged[-1] = (*merged[-1][:3], max(merged[-1][3], span[3]))
        else:
            merged.append(span)
    return merged


def _block_messages(run: list[Suffix], stride: int) -> pa.RecordBatch:
    """Split a sorted run into one block per group of `stride` ranges, each hashed to a partition in its group."""
    groups = defaultdict(list)
    for suffix in run:
        groups[suffix[2] // stride].append(suffix)
    blocks = [front_code(suffixes) for suffixes in groups.values()]
    return _build_message_batch(
        target=[
            group * stride + crc32(block) % stride
            for group, block in zip(groups, blocks)
        ],
        block=blocks,
    )


def _span_messages(
    spans: Iterable[Span], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    spans = iter(spans)
    while chunk := list(islice(spans, SUFFIXES_PER_RUN)):
        ids, variants, starts, ends = zip(*chunk)
        partition_ids = [hash(span) % n_partitions for span in chunk]
        yield _build_message_batch(
            target=partition_ids, id=ids, variant=variants, start=starts, end=ends
        )


def _build_message_batch(**columns: list) -> pa.RecordBatch:
    nulls = [None] * len(columns["target"])
    return pa.record_batch(
        {
            name: pa.array(columns.get(name, nulls), dtype)
            for name, dtype in _MESSAGE_TYPES.items()
        }
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, greatest(end - start, lit(0))).cast("string")


def _remove_byte_spans(data: Column) -> Column:
    segments = map_span_gaps(
        col("spans"), length(data), lambda start, end: _slice_bytes(data, start, end)
    )
    return array_join(segments, "").cast("binary")


def _remove_char_aligned_spans(data: Column) -> Column:
    def find_char_boundary(offset: Column, step: int) -> Column:
        """Return the nearest UTF-8 character boundary in the direction of `step`."""
        positions = [offset + step * distance for distance in range(4)]
        return coalesce(
            *(
                when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in positions
            )
        )

    def slice_aligned(start: Column, end: Column) -> Column:
        return _slice_bytes(
            data, find_char_boundary(start, 1), find_char_boundary(end, -1)
        )

    return array_join(map_span_gaps(col("spans"), length(data), slice_aligned), "")
