"""Stateful deduplication that tracks every ID in a stream, so duplicates are dropped however late they arrive.

`dropDuplicates` shuffles every row and does a state lookup and write for it, which costs more than
storing the row. Here only the IDs reach the state store. Each state row covers a block of IDs, encoded
as contiguous intervals. The stateful operator emits only duplicate IDs, and the full rows bypass it.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillhouse.session import add_package_to_worker_path

# A block is one lane (a bucket, `id % N_LANES`) of an ID range. Ranges stop a batch from touching the state of
# old IDs, and lanes spread the newest range across tasks. Changing these three constants invalidates checkpoints.
N_LANES = 61
MIN_RANGE_BITS = 20
# IDs share a range if this many leading bits match, so sparse IDs also map to few blocks.
LEADING_BITS = 6

PACK_BATCH_SIZE = 500_000

_NULL_BLOCK = N_LANES


def find_duplicate_ids(stream_df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of a stream's integer `key` column as `repeated_id`.

    `is_new` is false if the ID appeared in an earlier batch, and true if it is duplicated only within this batch.
    Null is treated as a single ID. The same ID may be emitted more than once.
    """
    add_package_to_worker_path(stream_df.sparkSession)
    output_ddl = "block bigint, ids array<bigint>, is_new boolean"
    return (
        stream_df.selectExpr(f"bigint({key}) AS id")
        .mapInArrow(_pack_ids_by_block, "block bigint, ids array<bigint>")
        .groupBy("block")
        .applyInPandasWithState(
            _update_seen_ids,
            output_ddl,
            "bounds binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("id", explode("ids"))
        .selectExpr(f"if(block = {_NULL_BLOCK}, NULL, id) AS repeated_id", "is_new")
    )


def deduplicate_batch(
    batch_df: DataFrame, key: str, duplicates_df: DataFrame
) -> DataFrame:
    """Return one row per `key` not seen in an earlier batch, given this batch's `find_duplicate_ids` output."""
    join_condition = col(key).eqNullSafe(col("repeated_id"))
    new_duplicates_df = batch_df.join(
        duplicates_df.where("is_new"), join_condition, "semi"
    )
    return batch_df.join(duplicates_df, join_condition, "anti").unionByName(
        new_duplicates_df.dropDuplicates([key])
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["id"])
        n_buffered += len(batch)
        if n_buffered >= PACK_BATCH_SIZE:
            yield pa.concat_arrays(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_arrays(buffer)


def _pack_ids_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group IDs by block. Two copies are enough to detect a duplicate, so extras are dropped to avoid hot-key skew."""
    for batch_ids in _coalesce_batches(batches):
        ids, counts = np.unique(batch_ids.drop_null().to_numpy(), return_counts=True)
        ids = np.repeat(ids, np.minimum(counts, 2))
        range_bits = np.maximum(np.frexp(ids)[1] - LEADING_BITS, MIN_RANGE_BITS)
        blocks = (ids >> range_bits << range_bits) + ids % N_LANES
        order = np.argsort(blocks)
        blocks, offsets = np.unique(blocks[order], return_index=True)
        yield pa.record_batch(
            {
                "block": blocks,
                "ids": pa.ListArray.from_arrays([*offsets, len(ids)], ids[order]),
            }
        )
        if batch_ids.null_count:
            yield pa.record_batch(
                {"block": [_NULL_BLOCK], "ids": [[0] * min(batch_ids.null_count, 2)]}
            )


def _update_seen_ids(
    key: tuple[int], arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add a block's IDs to its state and yield the duplicates.

    The state encodes the positions seen in the lane as the sorted bounds of half-open intervals.
    """
    old_bounds = bounds = np.frombuffer(state.get[0] if state.exists else b"", "<i8")
    for pdf in arrived:
        ids, counts = np.unique(
            np.concatenate(pdf["ids"].to_numpy()), return_counts=True
        )
        positions = ids // N_LANES
        is_old, is_seen = (
            np.searchsorted(runs, positions, "right") % 2 == 1
            for runs in (old_bounds, bounds)
        )
        # The symmetric difference cancels shared bounds, which merges adjacent intervals.
        new_bounds = np.setxor1d(
            positions[~is_seen], positions[~is_seen] + 1, assume_unique=True
        )
        if len(new_bounds):
            bounds = np.setxor1d(bounds, new_bounds, assume_unique=True)
        if (is_duplicate := is_seen | (counts > 1)).any():
            duplicate_ids = [ids[is_old], ids[is_duplicate & ~is_old]]
            yield pd.DataFrame(
                {"block": key[0], "ids": duplicate_ids, "is_new": [False, True]}
            )
    if bounds is not old_bounds:
        state.update((bounds.astype("<i8").tobytes(),))
