"""Shuffle small fixed-width records by packing many into each row.

There are about as many fingerprints as words, and one Spark row per fingerprint would cost several times the
fingerprint itself. Records are NumPy structured arrays. They are sharded by their `hash` field unless another
partition key function is given.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formcast.llm.arrays import mark_run_starts, text_bytes

PARCEL_SCHEMA = "shard int, parcel binary"
SHARD_BYTES = 2**24

CombineFn = Callable[[np.ndarray], np.ndarray]
FinalizeFn = Callable[[np.ndarray], pa.RecordBatch]
PartitionKeyFn = Callable[[np.ndarray], np.ndarray]

_get_hash_key: PartitionKeyFn = itemgetter("hash")


def estimate_shard_count(n_records: float, dtype: np.dtype) -> int:
    """Estimate how many shards are needed for each to fit comfortably in a task's memory."""
    return max(1, math.ceil(n_records * dtype.itemsize / SHARD_BYTES))


def shuffle_records(
    df: DataFrame,
    dtype: np.dtype,
    n_shards: int,
    map_fn: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    combine_fn: CombineFn,
    finalize_fn: FinalizeFn,
    schema: str,
    partition_key_fn: PartitionKeyFn = _get_hash_key,
) -> DataFrame:
    """Map rows to records, shuffle them by partition key, and convert each shard's records back to rows.

    `combine_fn` merges records with the same hash. It runs map-side and again while a shard is read,
    so even a hot key adds little to shuffle size and task memory.
    """

    def map_partition(batches):
        for records in coalesce_arrays(map_fn(batches), SHARD_BYTES // dtype.itemsize):
            yield pack_records(combine_fn(records), n_shards, partition_key_fn)

    return shuffle_packed_records(
        df.mapInArrow(map_partition, PARCEL_SCHEMA),
        dtype,
        combine_fn,
        finalize_fn,
        schema,
    )


def shuffle_packed_records(
    packed_df: DataFrame,
    dtype: np.dtype,
    combine_fn: CombineFn,
    finalize_fn: FinalizeFn,
    schema: str,
) -> DataFrame:
    """Run the shuffle and reduce steps of `shuffle_records` on records that are already packed."""

    def reduce_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combined = np.empty(0, dtype)
        unpacked = (unpack(batch["parcel"], dtype) for batch in batches)
        for records in coalesce_arrays(unpacked, SHARD_BYTES // dtype.itemsize):
            combined = combine_fn(np.concatenate([combined, records]))
        yield finalize_fn(combined)

    return packed_df.groupBy("shard").applyInArrow(reduce_shard, schema)


def pack_records(
    records: np.ndarray, n_shards: int, partition_key_fn: PartitionKeyFn = _get_hash_key
) -> pa.RecordBatch:
    """Serialize records into one (shard, parcel) row per non-empty shard, preserving their order within each shard."""
    shards = (partition_key_fn(records) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    shards, records = shards[order], records.take(order)
    shard_starts = np.flatnonzero(mark_run_starts(shards))
    payloads = [part.tobytes() for part in np.split(records, shard_starts)[1:]]
    return pa.record_batch(
        {
            "shard": shards[shard_starts].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack(payloads: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize binary payloads into a single array of records."""
    return text_bytes(payloads).values.view(dtype)


def add_up(records: np.ndarray) -> np.ndarray:
    """Sum (hash, value) records by hash, returning one record per hash in ascending order."""
    hashes, values = (records[field] for field in records.dtype.names)
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(mark_run_starts(hashes[order]))
    return np.rec.fromarrays(
        [hashes[order[group_starts]], np.add.reduceat(values[order], group_starts)],
        records.dtype,
    )


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least `min_records` elements. The last may be smaller."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= min_records:
            batch = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield np.concatenate(buffer)
