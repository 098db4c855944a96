"""Group near-duplicate documents using an exact Jaccard self-join on word shingles, backed by prefix trees.

1. Deduplicate identical texts so that each is joined only once.
2. Prune texts with too many singleton shingles (those found in no other text) to reach the threshold. Checking
   a fraction of the hash range rules out most texts before their shingle sets are shuffled.
3. Sort the remaining shingles by ascending document frequency. Merge shingles that occur in exactly the same
   texts into one weighted token, so a near-duplicate pair shares a few tokens instead of hundreds.
4. Apply prefix filtering: similar sets must share a token in their prefixes. Each token is bucketed by the first
   text that contains it, and each set is sent to the few buckets of its prefix tokens.
5. Split buckets into bounded-size blocks. For each block pair (tile), probe one block's prefix tree with the other
   and emit per-set link counts and a spanning forest instead of all matching pairs. Blocks of large buckets take part
   in many tiles, so they are written once to shared storage and only their file names are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from formcast.llm.arrays import (
    Ragged,
    iter_chunks,
    lengths_to_offsets,
    mark_run_starts,
    hash_shingles,
    hash_words,
)
from formcast.llm.components import connected_components
from formcast.llm.files import read_parquet_dir
from formcast.llm.parcels import (
    PARCEL_SCHEMA,
    add_up,
    shuffle_packed_records,
    shuffle_records,
    pack_records,
    estimate_shard_count,
)
from formcast.llm.prefix_tree import TokenSets, find_similar_pairs
from formcast.llm.tables import (
    text_digest,
    with_digest,
    salted_join_by_counts,
    deduplicate_by_digest,
    materialize_parquet,
    tidy,
    text_or_empty,
    exclude_documents,
    new_working_path,
)
from formcast.operators.lookup import Lookup
from formcast.session import get_shuffle_partitions

# Approximate upper bounds on the number of tokens and sets per block.
TOKENS_PER_BLOCK = 2**16
SETS_PER_BLOCK = 512

# The prefilter samples this multiple of the largest singleton-shingle fraction that a matching text can have.
_SCREENING_MARGIN = 1.5
_POSTING_DTYPE = np.dtype([("hash", "<u8"), ("owner", "<i8")])
_SHARED_OWNER = 0
_BLOCK_CACHE_SIZE = 8
_SINGLETON_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("n_lone", "<u4")])


@tidy
def similarity_classes(
    docs: DataFrame, min_percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Group (doc_id, text) rows by linking those whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words`
    words produces a single shingle of all its words. Shingles are compared by 64-bit hash.

    Returns one row per input row with doc_id, digest, n_shingles, component_id (the smallest doc_id in the
    connected component), n_links (the number of other rows linked directly) and is_first (whether the row sorts
    first in its class by doc_id, then digest).

    Null texts and texts without words are never linked. Duplicate rows are linked like any identical texts.
    Null doc_ids sort last. Texts are never truncated, and the `min_percent` threshold is inclusive.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError("min_percent must lie in 1 to 100, and a shingle needs a word")
    hashed_docs = with_digest(docs, "doc_id")
    doc_sizes = materialize_parquet(
        _with_shingles(hashed_docs, shingle_words, sizes_only=True)
    )
    digest_stats = doc_sizes.filter("size > 0").groupBy("digest", "size")
    digest_stats = materialize_parquet(
        digest_stats.agg(
            F.count("*").alias("n_copies"), F.min("doc_id").alias("first_id")
        )
    )
    distinct_texts = deduplicate_by_digest(
        hashed_docs.select("digest", "text"), digest_stats
    )

    candidates = Lookup(
        _prefilter_texts(distinct_texts, digest_stats, min_percent, shingle_words)
    ).attach(distinct_texts, ["digest"])
    candidates = materialize_parquet(
        _with_shingles(candidates, shingle_words).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    links = materialize_parquet(
        _find_similarity_links(
            _build_blocks(_build_token_sets(candidates, min_percent)), min_percent
        )
    )

    classes = Lookup(_assign_duplicate_classes(digest_stats, candidates, links)).attach(
        doc_sizes, ["digest"], "left"
    )
    is_unmatched = F.col("n_links").isNull()
    is_first = F.col("doc_id").eqNullSafe(F.col("class_id")) & (
        F.col("digest") == F.col("class_digest")
    )
    return classes.select(
        "doc_id",
        "digest",
        F.col("size").alias("n_shingles"),
        F.coalesce("class_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (is_unmatched | is_first).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep a single copy of the first row in each class from `similarity_classes`, preserving all columns."""
    duplicates = similarity_classes(docs, min_percent, shingle_words).filter(
        "NOT is_first"
    )
    dedup_key = text_digest(
        F.concat_ws(":", F.to_json(F.struct("doc_id")), text_or_empty())
    )
    representatives = exclude_documents(docs, duplicates.select("doc_id", "digest"))
    return deduplicate_by_digest(
        representatives.select(F.struct("*").alias("row"), dedup_key.alias("digest"))
    ).select("row.*")


def _build_shingle_sets(texts: pa.Array, width: int, share: float = 1.0) -> Ragged:
    """Return each text's distinct shingle hashes that fall in the lowest `share` fraction of the hash range."""
    shingles = hash_shingles(hash_words(pc.ascii_lower(texts)), width)
    if share < 1:
        is_sampled = shingles.values < np.uint64(share * 2**64)
        shingles = Ragged(
            shingles.values[is_sampled], lengths_to_offsets(shingles.counts(is_sampled))
        )
    hashes, offsets = shingles
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_run_start = mark_run_starts(hashes)
    is_run_start[offsets[offsets < len(hashes)]] = True
    return Ragged(
        hashes[is_run_start], lengths_to_offsets(shingles.counts(is_run_start))
    )


def _with_shingles(df: DataFrame, width: int, sizes_only: bool = False) -> DataFrame:
    """Replace `text` with its distinct shingle count (`size`) and, unless `sizes_only` is set, its `shingles`."""

    def shingle_batches(batches):
        for chunk in iter_chunks(batches):
            shingle_sets = _build_shingle_sets(chunk["text"], width)
            chunk = chunk.drop_columns("text").append_column(
                "size", pa.array(shingle_sets.lengths)
            )
            if not sizes_only:
                shingles = pa.ListArray.from_arrays(
                    shingle_sets.offsets.astype(np.int32),
                    shingle_sets.values.view(np.int64),
                )
                chunk = chunk.append_column("shingles", shingles)
            yield chunk

    schema = StructType(list(df.drop("text").schema)).add("size", LongType())
    return df.mapInArrow(
        shingle_batches,
        schema if sizes_only else schema.add("shingles", ArrayType(LongType())),
    )


def _prefilter_texts(
    texts: DataFrame, digest_stats: DataFrame, min_percent: int, width: int
) -> DataFrame:
    """Return (digest, n_copies, first_id) for texts not ruled out by their sampled singleton-shingle count."""
    sample_fraction = min(1.0, _SCREENING_MARGIN * max(100 - min_percent, 5) / 100)
    owner = F.xxhash64("digest").alias("owner")

    def generate_postings(batches):
        for chunk in iter_chunks(batches):
            shingle_sets = _build_shingle_sets(chunk["text"], width, sample_fraction)
            yield np.rec.fromarrays(
                [
                    shingle_sets.values,
                    np.repeat(chunk["owner"].to_numpy(), shingle_sets.lengths),
                ],
                _POSTING_DTYPE,
            )

    def count_singletons(shard):
        owners, counts = np.unique(
            shard["owner"][shard["owner"] != _SHARED_OWNER], return_counts=True
        )
        return pack_records(
            np.rec.fromarrays([owners.view(np.uint64), counts], _SINGLETON_COUNT_DTYPE),
            n_shards,
        )

    def to_record_batch(shard):
        return pa.record_batch(
            {
                "owner": shard["hash"].astype(np.int64),
                "n_lone": shard["n_lone"].astype(np.int64),
            }
        )

    (n_shingles,) = digest_stats.agg(F.sum("size")).first()
    n_shards = estimate_shard_count(sample_fraction * (n_shingles or 0), _POSTING_DTYPE)
    singleton_counts = shuffle_records(
        texts.select(owner, "text"),
        _POSTING_DTYPE,
        n_shards,
        generate_postings,
        _mark_shared,
        count_singletons,
        PARCEL_SCHEMA,
    )
    singleton_counts = materialize_parquet(
        shuffle_packed_records(
            singleton_counts,
            _SINGLETON_COUNT_DTYPE,
            add_up,
            to_record_batch,
            "owner long, n_lone long",
        )
    )
    joined_stats = digest_stats.select("*", owner).join(
        singleton_counts.hint("merge"), "owner", "left"
    )
    # An owner hash collision mixes the counts of different texts, making them unsafe to use for pruning.
    is_unique_owner = F.count("*").over(Window.partitionBy("owner")) == 1
    joined_stats = joined_stats.withColumn(
        "n_lone", F.coalesce(F.when(is_unique_owner, F.col("n_lone")), F.lit(0))
    )
    return joined_stats.filter(f"100 * (size - n_lone) >= {min_percent} * size").select(
        "digest", "n_copies", "first_id"
    )


def _mark_shared(postings: np.ndarray) -> np.ndarray:
    order = np.argsort(postings["hash"])
    run_starts = np.flatnonzero(mark_run_starts(postings["hash"][order]))
    distinct_postings = postings.take(order[run_starts])
    distinct_postings["owner"][np.diff(run_starts, append=len(order)) > 1] = (
        _SHARED_OWNER
    )
    return distinct_postings


def _build_token_sets(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's shared tokens in global order, along with the buckets of its prefix tokens.

    The probe prefix ends where less than `min_percent` of the set remains. The index prefix is shorter because
    the indexed set is the smaller of a pair, so a larger fraction of it must overlap.
    """
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_rows"),
        F.bit_xor(F.xxhash64("node")).alias("token"),
        F.min("node").alias("bucket"),
    )
    tokens = salted_join_by_counts(
        postings,
        materialize_parquet(shingle_stats.filter("n_rows > 1")),
        "shingle",
        F.xxhash64("node"),
    )
    tokens = tokens.groupBy("node", "n_rows", "token", "bucket").agg(
        F.count("*").alias("weight")
    )
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("n_rows"), F.desc("token")
    )
    tokens = tokens.withColumn("remaining", F.sum("weight").over(suffix_window))
    tokens = tokens.join(
        shingle_sets.select("node", "size", "n_copies").hint("merge"), "node"
    )
    in_probe_prefix = F.expr(f"100 * remaining >= {min_percent} * size")
    in_index_prefix = F.expr(
        f"{100 + min_percent} * remaining >= {2 * min_percent} * size"
    )
    token_sets = tokens.groupBy("node", "size", "n_copies").agg(
        F.sort_array(
            F.collect_list(F.struct("n_rows", "token", "bucket", "weight"))
        ).alias("tokens"),
        F.collect_set(F.when(in_probe_prefix, F.col("bucket"))).alias("probed_in"),
        F.collect_set(F.when(in_index_prefix, F.col("bucket"))).alias("indexed_in"),
    )
    return materialize_parquet(token_sets.filter("size(probed_in) > 0"))


def _build_blocks(token_sets: DataFrame) -> DataFrame:
    """Hash-partition each bucket's sets into bounded-size blocks, separating probe-only sets from indexed sets."""
    entries = token_sets.withColumn("bucket", F.explode("probed_in"))
    entries = entries.withColumn(
        "is_indexed", F.array_contains("indexed_in", F.col("bucket"))
    )
    effective_size = F.greatest(
        F.size("tokens"), F.lit(TOKENS_PER_BLOCK // SETS_PER_BLOCK)
    )
    block_counts = entries.groupBy("bucket", "is_indexed").agg(
        F.ceil(F.sum(effective_size) / TOKENS_PER_BLOCK).alias("n_blocks")
    )
    entries = Lookup(block_counts.filter("n_blocks > 1")).attach(
        entries, ["bucket", "is_indexed"], "left"
    )
    block_number = F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1))).alias(
        "number"
    )
    blocks = entries.groupBy(
        F.struct("bucket", "is_indexed", block_number).alias("block")
    ).agg(
        F.min("size").alias("least_size"),
        F.max("size").alias("most_size"),
        F.collect_list(F.struct("node", "size", "n_copies", "tokens")).alias("sets"),
        F.max("n_blocks").isNotNull().alias("is_one_of_many"),
    )
    return materialize_parquet(blocks)


def _find_similarity_links(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Join the block pairs in each bucket that pass the set-size filter and return (node, root, n_links) rows."""
    indexed, probes = (
        side_df.selectExpr(
            "block.bucket",
            f"block AS {side}",
            f"least_size AS least_{side}",
            f"most_size AS most_{side}",
        )
        for side, side_df in (
            ("indexed", blocks.filter("block.is_indexed")),
            ("probes", blocks),
        )
    )
    tiles = indexed.join(probes.hint("merge"), "bucket")
    tiles = tiles.filter(
        f"least_indexed <= most_probes AND 100 * most_indexed >= {min_percent} * least_probes"
    )

    folder = new_working_path(blocks.sparkSession)
    is_file_backed = F.col("is_one_of_many")
    file_name = F.concat_ws("_", "block.bucket", "block.is_indexed", "block.number")
    blocks = blocks.withColumn("file", F.when(is_file_backed, file_name))
    materialize_parquet(
        blocks.filter(is_file_backed).select("file", "sets"),
        folder,
        partition_by=["file"],
    )
    for side in ("indexed", "probes"):
        payloads = blocks.select(
            "block", "file", F.when(~is_file_backed, F.col("sets"))
        )
        tiles = tiles.join(
            payloads.toDF(side, f"{side}_file", f"{side}_sets").hint("merge"), side
        )
    tiles = tiles.filter(
        "indexed != probes OR indexed_file IS NOT NULL OR size(indexed_sets) > 1"
    )
    tiles = tiles.repartition(
        get_shuffle_partitions(blocks.sparkSession), "indexed", "probes"
    )
    tiles = tiles.select(
        "bucket", "indexed_file", "indexed_sets", "probes_file", "probes_sets"
    )
    return tiles.sortWithinPartitions("indexed_file").mapInArrow(
        lambda batches: _join_tiles(batches, folder, min_percent),
        "node long, root long, n_links long",
    )


def _join_tiles(
    batches: Iterable[pa.RecordBatch], folder: str, min_percent: int
) -> Iterator[pa.RecordBatch]:
    @lru_cache(_BLOCK_CACHE_SIZE)
    def load_block(file_name: str, data_type: pa.DataType) -> pa.StructArray:
        (block,) = read_parquet_dir(f"{folder}/file={file_name}", ["sets"])
        return block["sets"].flatten().cast(data_type)

    def resolve_sets(
        file_name: pa.StringScalar, inline_sets: pa.ListScalar
    ) -> pa.StructArray:
        return (
            load_block(file_name.as_py(), inline_sets.type.value_type)
            if file_name.is_valid
            else inline_sets.values
        )

    for batch in batches:
        tile_results = [
            _join_tile(
                bucket.as_py(),
                resolve_sets(*block_fields[:2]),
                resolve_sets(*block_fields[2:]),
                min_percent,
            )
            for bucket, *block_fields in zip(*batch.columns)
        ]
        yield pa.record_batch(
            list(np.concatenate(tile_results, axis=1)), ["node", "root", "n_links"]
        )


def _join_tile(
    bucket: int, indexed: pa.StructArray, probes: pa.StructArray, min_percent: int
) -> np.ndarray:
    """Return a 3-row array for one tile: linked nodes, the smallest node in each one's component, and link counts."""
    *scalar_columns, token_lists = pa.concat_arrays([indexed, probes]).flatten()
    nodes, sizes, n_copies = (column.to_numpy() for column in scalar_columns)
    frequencies, tokens, buckets, weights = (
        column.to_numpy() for column in token_lists.flatten().flatten()
    )
    order = np.lexsort((tokens, frequencies))
    is_run_start = mark_run_starts(tokens[order])
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_run_start) - 1

    nodes, node_indices = np.unique(nodes, return_inverse=True)
    n_indexed = len(indexed)
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    precedence = sizes * len(nodes) + node_indices
    match_matrix = find_similar_pairs(
        TokenSets(
            Ragged(ranks[: offsets[n_indexed]], offsets[: n_indexed + 1]),
            sizes[:n_indexed],
            precedence[:n_indexed],
        ),
        TokenSets(
            Ragged(
                ranks[offsets[n_indexed] :], offsets[n_indexed:] - offsets[n_indexed]
            ),
            sizes[n_indexed:],
            precedence[n_indexed:],
        ),
        weights[order[is_run_start]],
        buckets[order[is_run_start]] == bucket,
        min_percent,
    )

    n_links = np.zeros(len(nodes), dtype=np.int64)
    roots = np.arange(len(nodes))
    np.add.at(
        n_links,
        node_indices,
        np.concatenate(
            [match_matrix @ n_copies[n_indexed:], n_copies[:n_indexed] @ match_matrix]
        ),
    )
    for set_index in np.flatnonzero(match_matrix.any(axis=1)):
        merge_mask = np.zeros(len(nodes), dtype=bool)
        merge_mask[roots[node_indices[n_indexed:][match_matrix[set_index]]]] = (
            merge_mask[roots[node_indices[set_index]]]
        ) = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return np.stack([nodes, nodes[roots], n_links])[:, n_links > 0]


def _assign_duplicate_classes(
    digest_stats: DataFrame, shingle_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return (digest, class_id, class_digest, n_links) for each text that has exact or near duplicates."""
    components = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_near"))
        .join(components.hint("merge"), "node")
    )
    linked_nodes = materialize_parquet(
        linked_nodes.join(
            shingle_sets.select("node", "digest", "first_id").hint("merge"), "node"
        )
    )
    representative = F.min(F.struct(F.isnull("first_id"), "first_id", "digest")).alias(
        "first"
    )
    linked_nodes = Lookup(linked_nodes.groupBy("component").agg(representative)).attach(
        linked_nodes, ["component"]
    )
    joined_stats = digest_stats.join(
        linked_nodes.select("digest", "first", "n_near").hint("merge"), "digest", "left"
    )
    return joined_stats.filter("n_copies > 1 OR n_near > 0").select(
        "digest",
        F.coalesce("first.first_id", "first_id").alias("class_id"),
        F.coalesce("first.digest", "digest").alias("class_digest"),
        (F.col("n_copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"),
    )
