"""SimHash near-duplicate detection (Charikar, 2002) with pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance k agree on at least one of any k + 1 disjoint blocks of bits. Distinct
fingerprints are therefore bucketed by each block, and distances are verified only within a bucket.

The same holds inside a bucket for the bits in which its members still differ. Oversized buckets are therefore
split repeatedly until every bucket is small, without losing any matching pair. This handles both large clusters of
near duplicates and corpora that are too large for 16-bit blocks.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from formcast.llm.arrays import Ragged, iter_chunks, lengths_to_offsets
from formcast.llm.components import connected_components
from formcast.llm.tables import (
    text_digest,
    deduplicate_by_digest,
    materialize_parquet,
    tidy,
    text_or_empty,
    exclude_documents,
)
from formcast.operators.lookup import Lookup

N_BITS = 64
SEED = 42
MAX_BUCKET_SIZE = 1024

_SHINGLE_BATCH_SIZE = 2**15
_BIT_MASKS = (np.int64(1) << np.arange(N_BITS)).tolist()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id and the 64-bit `fingerprint`, as a signed long, for each (doc_id, text) row.

    Text is split on ASCII whitespace, lowercasing only A-Z. Each shingle of `shingle_words` space-joined words is
    hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes (a tie gives 0).
    A shorter text forms a single shingle of all its words. A null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")

    def fingerprint_partition(batches):
        for chunk in iter_chunks(batches):
            texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            packed = b"".join(
                _compute_fingerprint(text, shingle_words) for text in texts
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
            )

    docs_df = docs.select("doc_id", text_or_empty().alias("text"))
    return docs_df.mapInArrow(
        fingerprint_partition,
        StructType([docs_df.schema["doc_id"]])
        .toNullable()
        .add("fingerprint", LongType()),
    )


@tidy
def simhash_classes(
    docs: DataFrame, max_distance: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Cluster (doc_id, text) rows by linking `compute_fingerprints` values within Hamming distance `max_distance`.

    Returns doc_id, fingerprint, component_id (the smallest doc_id in the row's connected component) and
    component_size for every row. Texts are never truncated. Null and empty texts share fingerprint 0 and are
    linked like any others. Duplicate rows are preserved. component_id is null only if every doc_id in the
    component is null. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    fingerprints = materialize_parquet(compute_fingerprints(docs, shingle_words))
    agg_exprs = F.min("doc_id").alias("component_id"), F.count("*").alias(
        "component_size"
    )
    distinct = materialize_parquet(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")

    clustered = distinct.join(components.hint("merge"), "fingerprint", "left")
    clustered = clustered.filter("component IS NOT NULL OR component_size > 1")
    clustered = materialize_parquet(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = clustered.groupBy("component").agg(
        F.min("component_id").alias("component_id"),
        F.sum("component_size").alias("component_size"),
    )
    clusters = (
        Lookup(component_stats)
        .attach(clustered.select("fingerprint", "component"), ["component"])
        .drop("component")
    )
    return (
        Lookup(clusters)
        .attach(fingerprints, ["fingerprint"], "left")
        .select(
            "doc_id",
            "fingerprint",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, max_distance: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `simhash_classes` cluster, preserving all its columns.

    Null doc_ids sort last, ties are broken by text digest, and exact duplicate rows are kept once.
    Null and empty texts belong to the same cluster. Texts are never truncated, extra columns may have any name,
    and empty input returns no rows.
    """
    doc_id = F.col("doc_id")
    digest = text_digest(text_or_empty())
    sort_key = F.struct(
        doc_id.isNull().alias("lacks_id"), doc_id, digest.alias("digest")
    )
    clusters = simhash_classes(
        docs.select(sort_key.alias("doc_id"), "text"), max_distance, shingle_words
    )
    canonical_docs = exclude_documents(
        docs,
        clusters.filter("doc_id != component_id").select(
            "doc_id.doc_id", "doc_id.digest"
        ),
    )
    keyed_docs = canonical_docs.select(
        F.struct("*").alias("row"), text_digest(F.to_json(sort_key)).alias("digest")
    )
    return deduplicate_by_digest(keyed_docs).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return edges (a, b) connecting exactly those distinct fingerprints linked by a chain of near-duplicate pairs.

    The edges form spanning forests of the verified pairs, so a dense cluster needs one edge per member and bucket.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must lie in 0 to {N_BITS - 1}")

    def verify_candidates(batches):
        for batch in batches:
            members = batch["members"]
            buckets = Ragged(
                members.flatten().to_numpy(),
                lengths_to_offsets(members.value_lengths().to_numpy()),
            )
            yield _spanning_forest(buckets, max_distance)

    buckets = _build_candidate_buckets(fingerprints, max_distance).groupBy("bucket")
    buckets = buckets.agg(F.collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    return buckets.select("members").mapInArrow(verify_candidates, "a long, b long")


def _compute_fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    width = min(width, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*[islice(words, shift, None) for shift in range(width)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(N_BITS, dtype=np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _build_candidate_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (bucket, fingerprint) rows in which every near-duplicate pair of distinct fingerprints shares a bucket.

    Each split fixes more bits, so the loop terminates. Bucket hash collisions only add candidates.
    """
    n_blocks = max_distance + 1
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    initial_masks = F.lit(
        [sum(_BIT_MASKS[block::n_blocks]) for block in range(n_blocks)]
    ).cast("array<long>")
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), initial_masks.alias("blocks")
    )
    finalized = []
    while True:
        entries = pending.select(
            "fingerprint", "bucket", F.explode("blocks").alias("block")
        )
        entries = entries.selectExpr(
            "xxhash64(bucket, block, fingerprint & block) AS bucket", "fingerprint"
        )
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(
            (F.col("size") > MAX_BUCKET_SIZE) & (F.bit_count("varying") > max_distance)
        )
        splits = Lookup(
            oversized.select("bucket", _block_masks(F.col("varying"), n_blocks))
        )
        if splits.table.isEmpty():
            return reduce(DataFrame.unionByName, [*finalized, entries])
        entries = materialize_parquet(splits.attach(entries, ["bucket"], "left"))
        finalized.append(entries.filter("blocks IS NULL").drop("blocks"))
        pending = entries.filter("blocks IS NOT NULL")


def _block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits round-robin across `n_blocks` blocks and return the mask of each block."""
    set_bits = F.filter(F.lit(_BIT_MASKS), lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % n_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask).alias(
        "blocks"
    )


def _spanning_forest(buckets: Ragged, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return an edge from each linked fingerprint to its union-find root."""
    nodes, node_indices = np.unique(buckets.values, return_inverse=True)
    parents = np.arange(len(nodes))
    values = buckets.values.view(np.uint64)
    active = np.arange(len(values))
    bucket_ends = np.repeat(buckets.offsets[1:], buckets.lengths)
    for offset in range(1, buckets.lengths.max(initial=0)):
        active = active[active + offset < bucket_ends[active]]
        matches = active[
            np.bitwise_count(values[active] ^ values[active + offset]) <= max_distance
        ]
        _union(parents, node_indices[matches], node_indices[matches + offset])
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"a": nodes[children], "b": nodes[_find_roots(parents, children)]}
    )


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = (
            np.minimum(left, right)[left != right],
            np.maximum(left, right)[left != right],
        )
        np.minimum.at(parents, right, left)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving to `parents` in place."""
    while not np.array_equal(parents[nodes], nodes):
        grandparents = parents[parents[nodes]]
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes
