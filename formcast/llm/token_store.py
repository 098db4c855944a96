"""Token ids in raw binary shards, with a minimal perfect hash index from document key to location.

Directory layout of a store:

- `ids/*.bin`: the token ids for one key range, as raw little-endian 16- or 32-bit integers;
- `index/*.mph`: for one hash partition of the keys, the byte length of a `PerfectHash` as a 64-bit integer,
  the serialized hash function, and one `INDEX_ENTRY_DTYPE` record per slot;
- `catalog/`: a Parquet table of the documents in each shard;
- `manifest.json`: the id type and the file lists. It is written last and commits the store.

Each task attempt writes to a unique file name, and the manifest lists only the files of attempts
that Spark committed, so executor loss and speculative execution cannot corrupt a store.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.arrays import (
    iter_chunks,
    lengths_to_offsets,
    mark_run_starts,
    text_bytes,
)
from formcast.llm.files import create_file, open_file
from formcast.llm.perfect_hash import PerfectHash
from formcast.llm.tables import materialize_parquet, text_or_empty
from formcast.llm.tokenizing import TokenizerFile
from formcast.operators.lookup import Lookup
from formcast.session import get_shuffle_partitions
from formcast.sources.folders import list_folder, make_folder, qualified, write_text
from formcast.sources.tables import create_summary_table

KEYS_PER_INDEX_PART = 50_000

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("n_tokens", "<u4"), ("offset", "<i8")]
)

# Field layout of a key's SHA-256 digest. The fingerprint does not overlap the bits that select the slot.
_KEY_DIGEST_DTYPE = np.dtype(
    [("part", ">u4"), ("unused", ">u4"), ("slot_key", "<u8", 2), ("fingerprint", "<u8")]
)
_IDS_PER_BATCH = 2**21


class TokenStore:
    """Key-based reader for a token store, usable inside a task or without Spark.

    Once an index partition's hash function is cached, a lookup costs one read for the entry and one for the ids.
    """

    def __init__(self, path: str):
        self.path = str(path).rstrip("/")
        with open_file(f"{self.path}/manifest.json") as file:
            self.manifest = json.loads(file.read())
        self.id_type = np.dtype(self.manifest["id_type"])
        self.shards = {shard["shard"]: shard for shard in self.manifest["shards"]}
        self._functions: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, key: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not in the store."""
        lookup_key = f"{occurrence}" if key is None else f"{occurrence}:{key}"
        (entry,) = self.locate(
            np.frombuffer(
                hashlib.sha256(lookup_key.encode()).digest(), _KEY_DIGEST_DTYPE
            )
        )
        if entry["shard"] < 0:
            return None
        return self.read(
            int(entry["shard"]),
            np.array([entry["offset"]]),
            np.array([entry["n_tokens"]], np.int64),
        )

    def locate(self, digests: np.ndarray) -> np.ndarray:
        """Return the index entry for each key digest. Missing keys get shard -1 and zero tokens."""
        results = np.zeros(len(digests), INDEX_ENTRY_DTYPE)
        results["shard"] = -1
        parts = digests["part"] % len(self.manifest["index"])
        for part in np.unique(parts).tolist():
            if self.manifest["index"][part]:
                key_indices = np.flatnonzero(parts == part)
                has_slot, entries = self._entries(
                    part, digests["slot_key"][key_indices]
                )
                is_match = (
                    entries["fingerprint"]
                    == digests["fingerprint"][key_indices[has_slot]]
                )
                results[key_indices[has_slot][is_match]] = entries[is_match]
        return results

    def read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of documents in a shard. Adjacent ranges are coalesced into one read."""
        run_starts = np.flatnonzero(
            mark_run_starts(offsets - lengths_to_offsets(lengths)[:-1])
        )
        bytes_per_id = self.id_type.itemsize
        byte_ranges = zip(
            (bytes_per_id * np.add.reduceat(lengths, run_starts)).tolist(),
            (bytes_per_id * offsets[run_starts]).tolist(),
        )
        with open_file(f"{self.path}/{self.shards[shard]['file']}") as file:
            ids = np.frombuffer(
                b"".join(
                    file.read_at(n_bytes, start) for n_bytes, start in byte_ranges
                ),
                self.id_type,
            )
        if len(ids) != lengths.sum():
            raise OSError(f"{self.shards[shard]['file']} of {self.path} is cut short")
        return ids

    def _entries(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        with open_file(f"{self.path}/{self.manifest['index'][part]}") as file:
            if part not in self._functions:
                n_bytes = int.from_bytes(file.read(8), "little")
                self._functions[part] = (
                    PerfectHash.from_bytes(file.read(n_bytes)),
                    8 + n_bytes,
                )
            perfect_hash, entries_offset = self._functions[part]
            slots = perfect_hash.slots(keys)
            has_slot, slots = slots >= 0, slots[slots >= 0]
            start_slot, end_slot = (
                (int(slots.min()), int(slots.max()) + 1) if len(slots) else (0, 0)
            )
            entry_bytes = file.read_at(
                (end_slot - start_slot) * INDEX_ENTRY_DTYPE.itemsize,
                entries_offset + start_slot * INDEX_ENTRY_DTYPE.itemsize,
            )
        return (
            has_slot,
            np.frombuffer(entry_bytes, INDEX_ENTRY_DTYPE)[slots - start_slot],
        )


def write_token_store(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    path: str,
    end_id: int | None = None,
    n_shards: int | None = None,
) -> TokenStore:
    """Encode each (doc_id, text) row, append `end_id`, and write the token ids in ascending doc_id order.

    Keys are integers or strings, with nulls sorted first. Every row is stored: rows with duplicate keys
    are ordered by a hash of their text and distinguished by a zero-based `occurrence`. A null or empty text
    yields only the end id, long texts are not truncated, and empty input creates an empty store. Extra
    columns are ignored regardless of name.

    `path` must be new or empty, on a file system that both Spark and PyArrow can access from every executor.
    """
    spark, path = docs.sparkSession, qualified(docs.sparkSession, path)
    if list_folder(spark, path):
        raise FileExistsError(f"{path} is not empty")
    for subdir in ("ids", "index"):
        make_folder(spark, f"{path}/{subdir}")
    id_type = "<u2" if max(tokenizer.largest_id, end_id or 0) < 2**16 else "<u4"

    texts = docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    texts = texts.repartitionByRange(
        n_shards or get_shuffle_partitions(spark), "doc_id", "tie"
    )
    doc_locations = texts.sortWithinPartitions("doc_id", "tie").mapInArrow(
        lambda batches: _write_shard(batches, tokenizer, path, id_type, end_id),
        f"doc_id {_key_type(docs)}, shard int, file string, row long, offset long, n_tokens long",
    )
    catalog = materialize_parquet(doc_locations, f"{path}/catalog")

    shard_sizes = catalog.groupBy("shard", "file").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    shards = [shard.asDict() for shard in sorted(shard_sizes.collect())]
    for shard, start in zip(
        shards, lengths_to_offsets([shard["n_tokens"] for shard in shards]).tolist()
    ):
        shard["start"] = start
    index_files = _write_index(
        _with_occurrence(catalog), path, sum(shard["n_docs"] for shard in shards)
    )
    manifest = {
        "tokenizer": tokenizer.version,
        "id_type": id_type,
        "end_id": end_id,
        "shards": shards,
        "index": index_files,
    }
    write_text(spark, f"{path}/manifest.json", json.dumps(manifest))
    return TokenStore(path)


def read_stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the (doc_id, occurrence) key of every document in the store."""
    return _with_occurrence(spark.read.parquet(f"{store.path}/catalog")).select(
        "doc_id", "occurrence"
    )


def fetch_tokens(keys: DataFrame, store: TokenStore, packed: bool = False) -> DataFrame:
    """Look up (doc_id, occurrence) rows in the index and read their token ids from the shards.

    Adds start (the document's global token offset), n_tokens and ids: an array or, if `packed`, a binary
    value of little-endian 32-bit integers. Keys missing from the store are dropped.
    """
    key_schema = f"doc_id {_key_type(keys)}, occurrence long"
    n_partitions = get_shuffle_partitions(keys.sparkSession)

    def locate_documents(batches):
        for batch in batches:
            entries = store.locate(
                text_bytes(batch["digest"]).values.view(_KEY_DIGEST_DTYPE)
            )
            location_columns = {
                name: entries[name].astype(np.int64)
                for name in ("shard", "offset", "n_tokens")
            }
            location_batch = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "occurrence": batch["occurrence"],
                    **location_columns,
                }
            )
            yield location_batch.filter(entries["shard"] >= 0)

    lookup_keys = keys.select("doc_id", F.col("occurrence").cast("long")).withColumn(
        "digest", _key_digest()
    )
    part = _index_part(len(store.manifest["index"]))
    lookup_keys = lookup_keys.repartition(n_partitions, part).sortWithinPartitions(part)
    doc_locations = lookup_keys.mapInArrow(
        locate_documents, f"{key_schema}, shard long, offset long, n_tokens long"
    )
    doc_locations = doc_locations.repartition(
        n_partitions, "shard", F.expr(f"offset DIV {_IDS_PER_BATCH}")
    )
    return doc_locations.sortWithinPartitions("shard", "offset").mapInArrow(
        lambda batches: _read_documents(batches, store, packed),
        f"{key_schema}, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def _key_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def _key_digest() -> Column:
    return F.unhex(F.sha2(F.concat_ws(":", "occurrence", "doc_id"), 256))


def _index_part(n_parts: int) -> Column:
    return F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % n_parts


def _with_occurrence(catalog: DataFrame) -> DataFrame:
    """Add `occurrence`. Rows with the same key are contiguous, so it is the offset from the key's first row."""
    shard_counts = sorted(catalog.groupBy("shard").count().collect())
    shard_offsets = zip(
        [shard for shard, _ in shard_counts],
        lengths_to_offsets([n_docs for _, n_docs in shard_counts]).tolist(),
    )
    shard_offsets = create_summary_table(
        catalog.sparkSession, list(shard_offsets), "shard int, rows_before long"
    )
    docs = catalog.join(F.broadcast(shard_offsets), "shard")
    docs = docs.withColumns(
        {"key": F.struct("doc_id"), "row": F.col("rows_before") + F.col("row")}
    )
    key_stats = docs.groupBy("key").agg(
        F.min("row").alias("first_row"), F.count("*").alias("n_rows")
    )
    docs = Lookup(key_stats.filter("n_rows > 1")).attach(docs, ["key"], "left")
    return docs.withColumn(
        "occurrence", F.coalesce(F.col("row") - F.col("first_row"), F.lit(0))
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    tokenizer: TokenizerFile,
    path: str,
    id_type: str,
    end_id: int | None,
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encode = tokenizer.encoder()
    file_name = f"ids/{shard:06d}-{uuid.uuid4().hex}.bin"
    n_docs = n_ids = 0
    with create_file(f"{path}/{file_name}") as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encode(chunk["text"])
            if end_id is not None:
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
            file.write(ids.astype(id_type).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(chunk.num_rows, shard, np.int32),
                    "file": pa.repeat(file_name, chunk.num_rows),
                    "row": n_docs + np.arange(chunk.num_rows),
                    "offset": n_ids + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            n_docs, n_ids = n_docs + chunk.num_rows, n_ids + len(ids)


def _write_index(catalog: DataFrame, path: str, n_docs: int) -> list[str | None]:
    """Write the index partitions and return their file names, with None for empty partitions."""
    n_parts = max(1, math.ceil(n_docs / KEYS_PER_INDEX_PART))

    def write_partition(keys: pa.Table) -> pa.Table:
        digests = text_bytes(keys["digest"].combine_chunks()).values.view(
            _KEY_DIGEST_DTYPE
        )
        perfect_hash = PerfectHash.build(digests["slot_key"])
        entries = np.empty(len(digests), INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(digests["slot_key"])
        entries["fingerprint"][slots] = digests["fingerprint"]
        for field in ("shard", "n_tokens", "offset"):
            entries[field][slots] = keys[field].to_numpy()
        part = keys["part"][0].as_py()
        hash_bytes = perfect_hash.to_bytes()
        file_name = f"index/{part:06d}-{uuid.uuid4().hex}.mph"
        with create_file(f"{path}/{file_name}") as file:
            file.write(
                len(hash_bytes).to_bytes(8, "little") + hash_bytes + entries.tobytes()
            )
        return pa.table({"part": [part], "file": [file_name]})

    keys = catalog.select(_key_digest().alias("digest"), "shard", "n_tokens", "offset")
    keys_by_part = keys.withColumn("part", _index_part(n_parts)).groupBy("part")
    file_by_part = dict(
        keys_by_part.applyInArrow(write_partition, "part long, file string").collect()
    )
    return [file_by_part.get(part) for part in range(n_parts)]


def _read_documents(
    batches: Iterable[pa.RecordBatch], store: TokenStore, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        is_boundary = mark_run_starts(batch["shard"].to_numpy()) | mark_run_starts(
            batch_offsets // _IDS_PER_BATCH
        )
        boundaries = [*np.flatnonzero(is_boundary), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            chunk = batch.slice(start, end - start)
            shard = chunk["shard"][0].as_py()
            offsets = chunk["offset"].to_numpy()
            lengths = chunk["n_tokens"].to_numpy()
            ids = store.read(shard, offsets, lengths).astype("<i4")
            list_offsets = lengths_to_offsets(lengths).astype(np.int32)
            if packed:
                ids = pa.Array.from_buffers(
                    pa.binary(),
                    len(chunk),
                    [None, pa.py_buffer(4 * list_offsets), pa.py_buffer(ids)],
                )
            else:
                ids = pa.ListArray.from_arrays(list_offsets, ids)
            keys = {"doc_id": chunk["doc_id"], "occurrence": chunk["occurrence"]}
            global_offsets = store.shards[shard]["start"] + offsets
            yield pa.record_batch(
                {**keys, "start": global_offsets, "n_tokens": lengths, "ids": ids}
            )
