"""Store a model of any size as sorted arrays of n-gram hashes and weights, and sum those weights per text.

The arrays are sharded by hash in shared storage. Every scoring task loads a fixed-size resident partition: the
most frequent n-grams, which serve most lookups, and a Bloom filter over all n-grams, which rules out most of the
rest. Remaining lookups are shuffled to their shard. Weights are integers, so a sum does not depend on where its
terms were looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formcast.llm.arrays import iter_chunks, sum_by_key, mix64, mark_run_starts
from formcast.llm.files import read_parquet_dir
from formcast.llm.ngrams import HASH_BITS, LANGUAGE_BITS
from formcast.llm.parcels import (
    shuffle_records,
    pack_records,
    estimate_shard_count,
    unpack,
)
from formcast.llm.tables import DIGEST_BYTES, materialize_parquet
from formcast.session import get_shuffle_partitions

RESIDENT_BYTES = 48 * 2**20
FILTER_BYTES = 16 * 2**20

WEIGHT_COLUMNS = ("weight", "word_weight")

_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("weights", "<i4", (len(WEIGHT_COLUMNS),))])
_TERM_DTYPE = np.dtype([*_ENTRY_DTYPE.descr, ("count", "<f4")])
_REQUEST_DTYPE = np.dtype(
    [("hash", "<u8"), ("count", "<i4"), ("digest", f"V{DIGEST_BYTES}")]
)
_SUMS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "n_predicted": pa.int64(),
        **dict.fromkeys(WEIGHT_COLUMNS, pa.int64()),
    }
)
_SUMS_OR_REQUESTS_SCHEMA = _SUMS_SCHEMA.append(pa.field("shard", pa.int32())).append(
    pa.field("parcel", pa.binary())
)
# Requests can be larger than their source texts, so each pass shuffles them for only a subset of the texts.
_REQUEST_PASSES = 2
_RESIDENT_SHARD = -1
_ENTRIES_PER_FILTER_WORD = _BITS_PER_ENTRY = 4
_RECORDS_AT_ONCE = 2**18

# For one n-gram order: the hashes, the row index of each one's text, and each one's run length.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]
Reader = Callable[[pa.RecordBatch], tuple[np.ndarray, Iterable[Occurrences]]]


class WeightStore(NamedTuple):
    """Paths to the shards and the resident partition, with the number of shards and of non-resident entries."""

    shards: str
    resident: str
    n_shards: int
    n_remote: int


class _SortedHashIndex:
    """Entries sorted by hash. Hashes are uniformly distributed within a language, so a hash predicts its position.

    Each language has as many buckets as entries, and a lookup probes linearly from the first entry of its bucket.
    """

    def __init__(self, folder: str):
        entries = _read_records(folder, "entries", _ENTRY_DTYPE)
        # Append the maximum hash as a sentinel to stop probes that run past the last entry.
        self.hashes = np.append(entries["hash"], ~np.uint64(0))
        self.weights = entries["weights"].copy()
        del entries
        language_prefixes = np.arange(2**LANGUAGE_BITS, dtype=np.uint64) << HASH_BITS
        self.first_buckets = np.searchsorted(self.hashes, language_prefixes)
        self.n_buckets = np.diff(self.first_buckets, append=len(self.weights))
        self.starts = np.zeros(len(self.hashes), dtype=np.int32)
        for start in range(0, len(self.weights), _RECORDS_AT_ONCE):
            buckets = self._buckets(self.hashes[:-1][start : start + _RECORDS_AT_ONCE])
            self.starts[buckets[0] + 1 : buckets[-1] + 2] += np.bincount(
                buckets - buckets[0]
            )
        np.cumsum(self.starts, out=self.starts)

    def add_weights(
        self,
        totals: np.ndarray,
        hashes: np.ndarray,
        row_indices: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Add the weights of matched hashes to their rows' totals, and return the indices of unmatched hashes."""
        positions = self.starts.take(self._buckets(hashes)).astype(np.int64)
        active_probes = np.flatnonzero(self.hashes.take(positions) < hashes)
        while len(active_probes):
            positions[active_probes] = next_positions = positions[active_probes] + 1
            active_probes = active_probes.compress(
                self.hashes.take(next_positions) < hashes[active_probes]
            )
        is_match = (self.hashes.take(positions) == hashes) & (
            positions < len(self.weights)
        )
        matches = np.flatnonzero(is_match)
        row_indices = row_indices[matches]
        counts = counts[matches].astype(np.int64, copy=False)
        run_starts = np.flatnonzero(mark_run_starts(row_indices))
        for total, weights in zip(
            totals, self.weights.take(positions[matches], axis=0).T
        ):
            np.add.at(
                total,
                row_indices[run_starts],
                np.add.reduceat(weights * counts, run_starts),
            )
        return np.flatnonzero(~is_match)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        languages = (hashes >> HASH_BITS).view(np.int64)
        buckets = (hashes << LANGUAGE_BITS >> 32).view(np.int64)
        buckets *= self.n_buckets.take(languages)
        buckets >>= 32
        buckets += self.first_buckets.take(languages)
        return buckets


def write_weight_store(terms: DataFrame, folder: str) -> WeightStore:
    """Write (gram, weight, word_weight, count) terms to a new folder, summing terms for the same n-gram."""
    n_grams = terms.count()
    n_shards = estimate_shard_count(n_grams, _TERM_DTYPE)
    n_resident = RESIDENT_BYTES // _ENTRY_DTYPE.itemsize // n_shards
    n_words = max(
        1, min(FILTER_BYTES // 8, n_grams // _ENTRIES_PER_FILTER_WORD) // n_shards
    )

    def split_shard(shard_terms: np.ndarray) -> pa.RecordBatch:
        entries = shard_terms[list(_ENTRY_DTYPE.names)].astype(_ENTRY_DTYPE)
        bloom_filter = np.zeros(n_words, dtype=np.uint64)
        np.bitwise_or.at(bloom_filter, *_bloom_filter_bits(entries["hash"], n_words))
        is_resident = np.zeros(len(shard_terms), dtype=bool)
        is_resident[np.argsort(-shard_terms["count"], kind="stable")[:n_resident]] = (
            True
        )
        shard = int(shard_terms["hash"][0]) % n_shards
        parts = (entries[is_resident], entries[~is_resident])
        columns = {
            "part": [_RESIDENT_SHARD, shard],
            "shard": [shard, shard],
            "n_remote": [0, len(parts[1])],
        }
        columns |= {
            "entries": [part.tobytes() for part in parts],
            "filter": [bloom_filter.tobytes(), b""],
        }
        return pa.record_batch(columns)

    def merge_resident_parts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entry_arrays = [np.empty(0, _ENTRY_DTYPE)]
        for batch in batches:
            entry_arrays.append(unpack(batch["entries"], _ENTRY_DTYPE))
            yield pa.record_batch(
                {"entries": [b""] * batch.num_rows, "filter": batch["filter"]}
            )
        entries = np.concatenate(entry_arrays)
        entries = entries.take(np.argsort(entries["hash"], kind="stable"))
        for start in range(0, len(entries) + 1, _RECORDS_AT_ONCE):
            yield pa.record_batch(
                {
                    "entries": [entries[start : start + _RECORDS_AT_ONCE].tobytes()],
                    "filter": [b""],
                }
            )

    shards_path = f"{folder}/shards"
    resident_path = f"{folder}/resident"
    schema = "part long, shard long, n_remote long, entries binary, filter binary"
    parts = materialize_parquet(
        shuffle_records(
            terms,
            _TERM_DTYPE,
            n_shards,
            _term_records,
            _aggregate_terms,
            split_shard,
            schema,
        ),
        shards_path,
        ["part"],
    )
    # A single partition is safe here: its size is bounded by RESIDENT_BYTES plus FILTER_BYTES.
    resident_parts = (
        parts.where(F.col("part") == _RESIDENT_SHARD)
        .repartition(1)
        .sortWithinPartitions("shard")
    )
    materialize_parquet(
        resident_parts.mapInArrow(
            merge_resident_parts, "entries binary, filter binary"
        ),
        resident_path,
    )
    return WeightStore(
        shards_path,
        resident_path,
        n_shards,
        parts.agg(F.sum("n_remote")).first()[0] or 0,
    )


def sum_weights(
    texts: DataFrame, store: WeightStore, extract_ngrams: Reader
) -> DataFrame:
    """Return digest, n_predicted and the summed `WEIGHT_COLUMNS` for each text. Unknown n-grams have zero weight.

    `extract_ngrams` returns n_predicted and the n-grams for a chunk of rows. Digests must be distinct.
    """

    def lookup_resident(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _lookup_resident_weights(batches, store, extract_ngrams),
            from_arrow_schema(_SUMS_OR_REQUESTS_SCHEMA),
        )

    if not store.n_remote:
        return lookup_resident(texts).drop("shard", "parcel")
    # When partitions outnumber shards, salt the shuffle key to spread each shard's requests over several tasks.
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    salt = F.pmod(F.hash("parcel"), F.lit(-(-n_partitions // store.n_shards)))
    pass_sums = []
    for pass_index in range(_REQUEST_PASSES):
        sums_and_requests = lookup_resident(
            texts.where(F.pmod(F.hash("text"), F.lit(_REQUEST_PASSES)) == pass_index)
        )
        shuffled = sums_and_requests.repartition(
            n_partitions, "digest", "shard", salt
        ).sortWithinPartitions("shard")
        partial_sums = shuffled.mapInArrow(
            lambda batches: _resolve_shard_requests(batches, store),
            from_arrow_schema(_SUMS_SCHEMA),
        )
        pass_sums.append(
            materialize_parquet(
                partial_sums.groupBy("digest").agg(
                    *[F.sum(name).alias(name) for name in _SUMS_SCHEMA.names[1:]]
                )
            )
        )
    return reduce(DataFrame.unionByName, pass_sums)


def _term_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        records = np.empty(batch.num_rows, _TERM_DTYPE)
        records["hash"], records["count"] = (
            batch["gram"].to_numpy().view(np.uint64),
            batch["count"].to_numpy(),
        )
        records["weights"] = np.column_stack(
            [batch[name].to_numpy() for name in WEIGHT_COLUMNS]
        )
        yield records


def _aggregate_terms(terms: np.ndarray) -> np.ndarray:
    unique_indices, weights, counts = sum_by_key(
        terms["hash"], terms["weights"], terms["count"]
    )
    terms = terms.take(unique_indices)
    terms["weights"], terms["count"] = weights, counts
    return terms


def _bloom_filter_bits(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bitmask in its shard's Bloom filter."""
    mixed_hashes = mix64(hashes)
    bitmasks = np.zeros(len(hashes), dtype=np.uint64)
    for _ in range(_BITS_PER_ENTRY):
        bitmasks |= np.uint64(1) << (mixed_hashes & np.uint64(63))
        mixed_hashes >>= np.uint64(6)
    return (mixed_hashes % np.uint64(n_words)).view(np.int64), bitmasks


def _lookup_resident_weights(
    batches: Iterable[pa.RecordBatch], store: WeightStore, extract_ngrams: Reader
) -> Iterator[pa.RecordBatch]:
    """Yield each text's sums over resident n-grams, plus packed shard requests for misses that pass the Bloom filter."""
    resident_index = _SortedHashIndex(store.resident)
    bloom_filter = _read_records(store.resident, "filter", np.dtype("<u8"))
    n_words = len(bloom_filter) // store.n_shards
    requests = []
    for chunk in iter_chunks(batches):
        n_predicted, ngrams_by_order = extract_ngrams(chunk)
        totals = np.zeros((len(WEIGHT_COLUMNS), chunk.num_rows), dtype=np.int64)
        digests = unpack(chunk["digest"], _REQUEST_DTYPE["digest"])
        for hashes, row_indices, counts in ngrams_by_order:
            misses = resident_index.add_weights(totals, hashes, row_indices, counts)
            if store.n_remote:
                word_indices, bitmasks = _bloom_filter_bits(hashes[misses], n_words)
                word_indices += (hashes[misses] % np.uint64(store.n_shards)).view(
                    np.int64
                ) * n_words
                misses = misses.compress(
                    bloom_filter.take(word_indices) & bitmasks == bitmasks
                )
                requests.append(
                    np.rec.fromarrays(
                        [hashes[misses], counts[misses], digests[row_indices[misses]]],
                        _REQUEST_DTYPE,
                    )
                )
        yield _pad_missing_columns(
            pa.record_batch(
                [chunk["digest"], n_predicted, *totals], schema=_SUMS_SCHEMA
            )
        )
        if sum(map(len, requests)) >= _RECORDS_AT_ONCE:
            yield _pad_missing_columns(
                pack_records(np.concatenate(requests), store.n_shards)
            )
            requests = []
    if requests:
        yield _pad_missing_columns(
            pack_records(np.concatenate(requests), store.n_shards)
        )


def _resolve_shard_requests(
    batches: Iterable[pa.RecordBatch], store: WeightStore
) -> Iterator[pa.RecordBatch]:
    """Pass existing sums through and resolve packed requests, which arrive sorted by shard, into partial sums."""
    loaded_shard = hash_index = None
    for batch in batches:
        yield batch.filter(batch["shard"].is_null()).select(_SUMS_SCHEMA.names)
        for shard, payload in zip(
            *batch.select(["shard", "parcel"]).drop_null().to_pydict().values()
        ):
            if shard != loaded_shard:
                loaded_shard = shard
                hash_index = _SortedHashIndex(f"{store.shards}/part={shard}")
            requests = np.frombuffer(payload, _REQUEST_DTYPE)
            is_run_start = mark_run_starts(requests["digest"])
            digests = requests["digest"][is_run_start]
            sums = np.zeros((1 + len(WEIGHT_COLUMNS), len(digests)), dtype=np.int64)
            hash_index.add_weights(
                sums[1:],
                requests["hash"],
                np.cumsum(is_run_start) - 1,
                requests["count"],
            )
            yield pa.record_batch([digests.tolist(), *sums], schema=_SUMS_SCHEMA)


def _read_records(folder: str, column: str, dtype: np.dtype) -> np.ndarray:
    records = np.concatenate(
        [unpack(batch[column], dtype) for batch in read_parquet_dir(folder, [column])]
    )
    pa.default_memory_pool().release_unused()
    return records


def _pad_missing_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Align a batch of sums or requests to the combined schema, filling missing columns with nulls."""
    null_columns = {
        field.name: pa.nulls(batch.num_rows, field.type)
        for field in _SUMS_OR_REQUESTS_SCHEMA
    }
    return pa.record_batch(null_columns | dict(zip(batch.schema.names, batch.columns)))
