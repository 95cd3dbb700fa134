"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length."""

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillhouse.llm.arrays import (
    binary_array,
    split_batches,
    group_sorted_rows,
    concat_ranges,
)
from tillhouse.llm.corpus import (
    compute_and_checkpoint,
    map_in_arrow,
    unpack_row,
    text_or_empty,
)
from tillhouse.llm.word_tokens import WordEncoder
from tillhouse.operators.ordered import with_row_number
from tillhouse.operators.relational import union_all
from tillhouse.sources.scratch import materialize


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`,
    and the `ids` as little-endian uint32 bytes. A null or empty text yields only the EOS id.
    Duplicate rows and rows with a null id are tokenized like any other. Other columns are
    dropped, and empty input produces empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core. Build the encoder per task, since caching it would retain 200 MB per worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = WordEncoder(tokenizer_broadcast.value)
        for batch in split_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            boundaries = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(boundaries),
                    "ids": binary_array(ids, 4 * boundaries),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return map_in_arrow(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_best_fit(
    items: DataFrame,
    capacity: int = 4096,
    fill_threshold: float = 0.99,
    group_items: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Bin-pack items by `length`, adding a `sequence_id` and an `offset`, contiguous from 0 and within `capacity`.

    Items are hashed into groups of about `group_items`, and each group is packed with best-fit
    decreasing. Bins whose fill ratio reaches `fill_threshold` are closed. Underfull bins become the
    items of the next round, which merges `fan_in` groups into one tree node, up to a single root. A bin
    is carried over unless even the smallest other bin would not fit in it. To bound task size, a node
    with more than `group_items` items is split into groups again, with the smallest bins together.
    Rounds continue until no two underfull bins can be merged.

    Every row, including duplicates, is assigned once; placement among items of equal length is
    nondeterministic. Items whose length is null, negative or over capacity get nulls. Empty input produces
    empty output. Other columns are preserved, but existing `sequence_id` and `offset` columns are overwritten.
    """
    if capacity < 1 or not 2 <= fan_in <= group_items:
        raise ValueError(
            "capacity must be at least 1, and fan_in between 2 and group_items"
        )
    wrapped = items.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("item")
    )
    indexed = materialize(wrapped, "pack-items")
    sizes = indexed.select("item", col("row.length").cast("long").alias("size"))
    sizes = sizes.where(col("size").between(0, capacity))
    pack = partial(_pack_groups, capacity, ceil(capacity * fill_threshold))

    def compute_assignments() -> DataFrame:
        n_groups = max(ceil(sizes.count() / group_items), 1)
        pending = sizes.selectExpr(
            "*", f"pmod(xxhash64(item), {n_groups}) AS node", "0L AS part"
        )
        rounds = []
        while True:
            grouped = pending.repartition(n_groups, "node", "part")
            grouped = grouped.sortWithinPartitions("node", "part", desc("size"), "item")
            schema = "node long, item long, bin long, offset long, open_size long"
            rounds.append(
                materialize(map_in_arrow(grouped, pack, schema), "pack-round")
            )
            underfull = rounds[-1].where("open_size IS NOT NULL AND item = bin")
            underfull = underfull.selectExpr(
                "item", "open_size AS size", f"node div {fan_in} AS node"
            )
            smallest_sizes = [row.size for row in underfull.orderBy("size").take(2)]
            if len(smallest_sizes) < 2 or sum(smallest_sizes) > capacity:
                return _resolve_bin_assignments(rounds)
            mergeable = underfull.where(col("size") + smallest_sizes[0] <= capacity)
            pending = with_row_number(
                mergeable, ["node"], ["size", "item"], "place", start=0
            )
            pending = pending.selectExpr(
                "item", "size", "node", f"place div {group_items} AS part"
            )

    assigned = indexed.join(
        compute_and_checkpoint(items.sparkSession, "pack-places", compute_assignments),
        "item",
        "left",
    )
    return unpack_row(assigned, sequence_id=col("bin"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated `ids`, `doc_ids` and their `offsets`.

    Items that `pack_best_fit` could not assign are excluded. Null and duplicate document ids are
    preserved, other columns are dropped, and empty input produces empty output.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def assign_best_fit_bins(
    sizes: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in order using best fit. Return each item's bin id (the index of the bin's first item) and offset."""
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    bin_ids, offsets = [], []
    for item, size in enumerate(sizes):
        bin_id, free_space = item, capacity
        if (idx := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def _pack_groups(
    capacity: int, full_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin-pack each group. A bin is identified by its first item, and has an `open_size` only if it is underfull."""
    for rows in group_sorted_rows(batches, "node", "part"):
        nodes, items, sizes = np.array(
            [(row["node"], row["item"], row["size"]) for row in rows]
        ).T
        bin_ids, offsets = assign_best_fit_bins(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]
        open_sizes = pa.array(bin_sizes, mask=bin_sizes >= full_size)
        yield pa.record_batch(
            {
                "node": nodes,
                "item": items,
                "bin": items[bin_ids],
                "offset": offsets,
                "open_size": open_sizes,
            }
        )


def _resolve_bin_assignments(rounds: list[DataFrame]) -> DataFrame:
    """Resolve the final `bin` and `offset` of each first-round `item` by following open bins from the root down."""
    assignments = rounds[-1].select("item", "bin", "offset")
    for round_df in reversed(rounds[:-1]):
        repacked = round_df.where("open_size IS NOT NULL").join(
            assignments.toDF("bin", "outer_bin", "shift"), "bin", "left"
        )
        assignments = union_all(
            [
                round_df.where("open_size IS NULL").select("item", "bin", "offset"),
                repacked.selectExpr(
                    "item",
                    "coalesce(outer_bin, bin) AS bin",
                    "`offset` + nvl(shift, 0) AS `offset`",
                ),
            ]
        )
    return assignments
