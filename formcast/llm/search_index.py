"""An inverted index whose posting lists are partitioned into blocks of similar documents (Bruch et al., 2024).

Each task indexes its own documents, one bounded shard at a time, so building the index needs no shuffle. Every
posting list longer than a block is clustered independently, around leaders sampled from it. A block's summary is the
element-wise maximum of its document vectors, rounded up and never pruned, so it is a safe upper bound on their scores.

Each shard ranks its terms by descending document frequency, and a search visits a query's posting lists in reverse
order. A document is fully evaluated in the first list that contains it. A summary can therefore omit terms that are
rarer than its own list's term, so the longest lists have the shortest summaries.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.arrays import (
    Ragged,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    text_bytes,
)
from formcast.llm.tables import materialize_parquet, text_or_empty
from formcast.session import resolve_output_dir
from formcast.sources.folders import read_json, write_text

SHARD_BYTES = 2**23
SHARD_DOCUMENTS = 2**14
BLOCK_DOCUMENTS = 32

# Real terms are never empty, so the empty string marks the header row that lists a shard's documents.
SHARD_HEADER_TERM = ""
MAX_IMPACT = 10**6
# Summaries quantize each impact to one byte, using this step size.
IMPACT_STEP = -(-MAX_IMPACT // 255)
PLACE, COUNT = np.dtype("<u2"), np.dtype("<u4")

_POSTING_LISTS_SCHEMA = (
    "shard long, term string, rank int, n_docs int, places binary, counts binary, blocks binary, summaries binary,"
    " doc_ids array<long>"
)
_IS_TERM_BYTE = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
) | (np.arange(256) > 127)
_SKETCH_WIDTH = 128
_ROWS_PER_BATCH = 1024
_STATISTICS_FILE = "statistics.json"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, stored as integers so that scores are exact: k1 in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie in 0 to 100 percent"
            )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide scoring statistics: the number of documents with at least one term, and total term occurrences."""

    n_docs: int
    n_terms: int
    bm25: Bm25Params

    def impacts(self, counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 score per unit of term weight for the given term frequencies and document lengths."""
        b = self.bm25.b_percent
        norms = (
            100
            - b
            + b * self.n_docs * doc_lengths.astype(np.int64) // max(self.n_terms, 1)
        )
        counts = counts.astype(np.int64)
        return (
            1000 * MAX_IMPACT * counts // (1000 * counts + self.bm25.k1_tenths * norms)
        )


class SearchIndex(NamedTuple):
    """Posting lists and corpus statistics. `lists` has one row per shard and term, with these packed arrays.

    `places` holds each document's index within the shard, `counts` its term frequency, and `blocks` its block id.
    `summaries` has one byte per block and per rank up to the term's own. A list that fits in one block has no
    `blocks` or `summaries`, since scoring it is as fast as computing its bound. In the `SHARD_HEADER_TERM` row,
    `doc_ids` and `counts` hold the id and the number of terms of the document at each index.
    """

    lists: DataFrame
    statistics: CorpusStatistics


def build_search_index(
    docs: DataFrame, bm25: Bm25Params = Bm25Params(), path: str | None = None
) -> SearchIndex:
    """Index every term of every (doc_id, text) row into a new directory, by default under the shared directory.

    Texts are tokenized with `split_terms` and never truncated, and doc_id is cast to long. A text that is null or
    has no terms is excluded from the statistics and never matches. Duplicate rows and rows with a null doc_id are
    indexed like any other document. Extra columns are ignored regardless of name. Empty input gives an empty index.
    """
    spark = docs.sparkSession
    docs_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    path = resolve_output_dir(spark, "search_index", path)
    statistics = CorpusStatistics(*_count_docs_and_terms(docs_df), bm25)

    def index_partition(batches):
        for shard_number, documents in enumerate(_rebatch_into_shards(batches)):
            yield from _build_shard_index(
                documents,
                (TaskContext.get().partitionId() << 32) + shard_number,
                statistics,
            )

    posting_lists = materialize_parquet(
        docs_df.mapInArrow(index_partition, _POSTING_LISTS_SCHEMA), f"{path}/lists"
    )
    write_text(spark, f"{path}/{_STATISTICS_FILE}", json.dumps(asdict(statistics)))
    return SearchIndex(posting_lists, statistics)


def open_search_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load an index written by `build_search_index`. Raises FileNotFoundError if it is missing or incomplete."""
    metadata = read_json(spark, f"{path}/{_STATISTICS_FILE}")
    if not metadata:
        raise FileNotFoundError(f"there is no finished search index at {path}")
    statistics = CorpusStatistics(
        metadata["n_docs"], metadata["n_terms"], Bm25Params(**metadata["bm25"])
    )
    return SearchIndex(
        spark.read.schema(_POSTING_LISTS_SCHEMA).parquet(f"{path}/lists"), statistics
    )


def split_terms(texts: pa.Array) -> pa.LargeListArray:
    """Tokenize each text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    content = text_bytes(pc.ascii_lower(texts))
    term_mask, starts, ends = _find_term_bounds(content)
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        content.values[term_mask]
    )
    terms = pa.LargeStringArray.from_buffers(len(starts), *buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(starts, content.offsets), terms
    )


def _find_term_bounds(content: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the bytes that belong to terms, and the start and end offset of each term."""
    term_mask = np.concatenate([[False], _IS_TERM_BYTE[content.values], [False]])
    is_boundary = term_mask[1:] != term_mask[:-1]
    is_boundary[content.offsets] = True
    return (
        term_mask[1:-1],
        np.flatnonzero(is_boundary & term_mask[1:]),
        np.flatnonzero(is_boundary & term_mask[:-1]),
    )


def _count_docs_and_terms(docs: DataFrame) -> tuple[int, int]:
    def count_partition(batches):
        for chunk in iter_chunks(batches):
            content = text_bytes(chunk["text"])
            doc_lengths = np.diff(
                np.searchsorted(_find_term_bounds(content)[1], content.offsets)
            )
            yield pa.record_batch(
                {
                    "n_docs": [int(np.count_nonzero(doc_lengths))],
                    "n_terms": [int(doc_lengths.sum())],
                }
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "n_docs long, n_terms long"
    )
    n_docs, n_terms = partial_counts.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    return n_docs or 0, n_terms or 0


def _rebatch_into_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `SHARD_BYTES` bytes and at most `SHARD_DOCUMENTS` rows."""
    buffered, n_rows, n_bytes = [], 0, 0
    for chunk in iter_chunks(batches):
        for start in range(0, chunk.num_rows, SHARD_DOCUMENTS):
            batch = chunk.slice(start, SHARD_DOCUMENTS)
            if n_rows + batch.num_rows > SHARD_DOCUMENTS or n_bytes >= SHARD_BYTES:
                yield pa.concat_batches(buffered)
                buffered, n_rows, n_bytes = [], 0, 0
            buffered.append(batch)
            n_rows = n_rows + batch.num_rows
            n_bytes = n_bytes + batch.nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def _build_shard_index(
    documents: pa.RecordBatch, shard: int, statistics: CorpusStatistics
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's header row, then its multi-block posting lists, then its single-block posting lists."""
    vocabulary, postings, counts, doc_lengths = _build_postings(documents["text"])
    n_long = np.count_nonzero(postings.lengths > BLOCK_DOCUMENTS)
    long_lists = Ragged(
        postings.values[: postings.offsets[n_long]], postings.offsets[: n_long + 1]
    )
    impacts = statistics.impacts(
        counts[: len(long_lists.values)], doc_lengths[long_lists.values]
    )
    blocks, summaries = _cluster_posting_lists(long_lists, impacts, documents.num_rows)

    def build_batch(terms: Sequence, first_rank: int, **overrides) -> pa.RecordBatch:
        n_rows = len(terms)
        return pa.record_batch(
            {
                "shard": np.full(n_rows, shard),
                "term": pa.array(terms).cast(pa.string()),
                "rank": np.arange(first_rank, first_rank + n_rows, dtype=np.int32),
                "n_docs": pa.nulls(n_rows, pa.int32()),
                **dict.fromkeys(
                    ("places", "counts", "blocks", "summaries"),
                    pa.nulls(n_rows, pa.binary()),
                ),
                "doc_ids": pa.nulls(n_rows, pa.list_(pa.int64())),
            }
            | overrides
        )

    def pack_postings(start: int, end: int) -> dict:
        offsets = postings.offsets[start : end + 1]
        packed = {
            "places": _pack_binary(postings.values, PLACE, offsets),
            "counts": _pack_binary(counts, COUNT, offsets),
        }
        return {"n_docs": np.diff(offsets).astype(np.int32), **packed}

    header_offsets = np.array([0, documents.num_rows], dtype=np.int32)
    doc_ids = pa.ListArray.from_arrays(header_offsets, documents["doc_id"])
    yield build_batch(
        [SHARD_HEADER_TERM],
        -1,
        counts=_pack_binary(doc_lengths, COUNT, header_offsets),
        doc_ids=doc_ids,
    )
    yield build_batch(
        vocabulary[:n_long],
        0,
        **pack_postings(0, n_long),
        blocks=blocks,
        summaries=summaries,
    )
    yield build_batch(
        vocabulary[n_long:], n_long, **pack_postings(n_long, len(vocabulary))
    )


def _build_postings(texts: pa.Array) -> tuple[pa.Array, Ragged, np.ndarray, np.ndarray]:
    """Return the terms by descending document frequency, their postings, term frequencies and document lengths."""
    tokens = split_terms(texts)
    doc_lengths = tokens.value_lengths().to_numpy()
    terms = tokens.flatten().dictionary_encode()
    keys = terms.indices.to_numpy().astype(np.int64) * SHARD_DOCUMENTS + np.repeat(
        np.arange(len(texts)), doc_lengths
    )
    keys, counts = np.unique(keys, return_counts=True)
    term_ids, doc_indices = np.divmod(keys, SHARD_DOCUMENTS)
    doc_freqs = np.bincount(term_ids)
    by_rank = np.argsort(-doc_freqs, kind="stable")
    order = concat_ranges(lengths_to_offsets(doc_freqs)[by_rank], doc_freqs[by_rank])
    return (
        terms.dictionary.take(by_rank),
        Ragged(doc_indices[order], lengths_to_offsets(doc_freqs[by_rank])),
        counts[order],
        doc_lengths,
    )


def _cluster_posting_lists(
    lists: Ragged, impacts: np.ndarray, n_docs: int
) -> tuple[pa.Array, pa.Array]:
    """Cluster each posting list. Returns the packed block ids of its documents and the packed block summaries."""
    vectors = np.zeros((n_docs, len(lists.lengths)), dtype=np.uint8)
    vectors[lists.values, lists.owners] = -(-impacts // IMPACT_STEP)
    sketches = _random_projections(vectors, np.log1p(n_docs / lists.lengths))
    blocks, summaries = [], []
    for rank, (list_start, list_end) in enumerate(
        zip(lists.offsets, lists.offsets[1:])
    ):
        doc_indices = lists.values[list_start:list_end]
        nearest_leader = (
            sketches[doc_indices] @ sketches[doc_indices[::BLOCK_DOCUMENTS]].T
        ).argmax(axis=1)
        order = np.argsort(nearest_leader, kind="stable")
        is_start = mark_run_starts(nearest_leader[order])
        block_ids = np.empty(len(doc_indices), PLACE)
        block_ids[order] = np.cumsum(is_start) - 1
        clustered, bounds = vectors[doc_indices[order], : rank + 1], [
            *np.flatnonzero(is_start).tolist(),
            len(doc_indices),
        ]
        blocks.append(block_ids.tobytes())
        summaries.append(
            b"".join(
                [
                    clustered[start:end].max(axis=0).tobytes()
                    for start, end in zip(bounds, bounds[1:])
                ]
            )
        )
    return pa.array(blocks, pa.binary()), pa.array(summaries, pa.binary())


def _random_projections(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return unit-length random projections whose dot products estimate the weighted vectors' cosine similarity."""
    projection = (
        np.random.default_rng(0).standard_normal((len(weights), _SKETCH_WIDTH))
        * weights[:, None]
    )
    batches = np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))
    sketches = np.concatenate(
        [batch.astype(np.float32) @ projection.astype(np.float32) for batch in batches]
    )
    return sketches / np.maximum(
        np.linalg.norm(sketches, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _pack_binary(values: np.ndarray, kind: np.dtype, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary value, using dtype `kind`."""
    data = values[offsets[0] : offsets[-1]].astype(kind)
    byte_offsets = ((offsets - offsets[0]) * kind.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
