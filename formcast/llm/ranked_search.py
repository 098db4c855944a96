"""Exact top-k BM25 search with block-max pruning over a `SearchIndex`.

Queries run in bounded groups, and the index scan is filtered to the posting lists of each group's terms. A task
tracks each query's top-k hits across its shards. The lowest of those scores is the pruning threshold: a block is
skipped if and only if the dot product of the query and the block summary is below it. A first pass over some shards
sets the thresholds for the rest, so the fraction of blocks skipped grows with the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from formcast.llm.arrays import (
    iter_chunks,
    lookup_sorted,
    lengths_to_offsets,
    mark_run_starts,
)
from formcast.llm.parcels import unpack
from formcast.llm.search_index import (
    COUNT,
    IMPACT_STEP,
    PLACE,
    SHARD_HEADER_TERM,
    SearchIndex,
    CorpusStatistics,
    split_terms,
)
from formcast.llm.tables import materialize_parquet, tidy, text_or_empty
from formcast.operators.lookup import Lookup
from formcast.session import get_shuffle_partitions

# Approximate number of terms per query group, excluding its longest query. Each group is sent to every task.
TERMS_PER_GROUP = 2**18
FIRST_PASS_FRACTION = 1 / 8

_LOOKUP_BATCH_SIZE = 2**20
# Sorting these records puts the best hit first (`loss` is the negated score).
_HIT_DTYPE = np.dtype([("loss", "<i8"), ("lacks_id", "?"), ("doc_id", "<i8")])


class Query(NamedTuple):
    """A query's terms and weights, with a known lower bound (`floor`) on its top-k scores."""

    number: int
    terms: list[str]
    weights: list[int]
    floor: int


class Shard:
    """One shard's header and a subset of its posting lists, loaded from rows sorted by rank."""

    def __init__(self, rows: pa.RecordBatch, statistics: CorpusStatistics):
        doc_ids = rows["doc_ids"][0].values
        doc_lengths = unpack(rows["counts"][:1], COUNT)
        lists = rows.slice(1)
        self.documents = np.zeros(len(doc_ids), _HIT_DTYPE)
        self.documents["lacks_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self.documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        self.list_of = {
            term: list_index
            for list_index, term in enumerate(lists["term"].to_pylist())
        }
        self.ranks = lists["rank"].to_numpy()
        n_docs = lists["n_docs"].to_numpy()
        self.offsets = lengths_to_offsets(n_docs)
        self.places = unpack(lists["places"], PLACE).astype(np.int64)
        self.keys = (
            np.repeat(np.arange(len(n_docs)), n_docs) * len(doc_ids) + self.places
        )
        self.impacts = statistics.impacts(
            unpack(lists["counts"], COUNT), doc_lengths[self.places]
        )
        self.blocks = lists["blocks"].to_pylist()
        self.summaries = lists["summaries"].to_pylist()

    def improve(self, top_hits: np.ndarray, query: Query, top: int) -> np.ndarray:
        """Merge this shard's hits into a query's current results, keeping the best `top`."""
        matched_terms = [
            (self.list_of[term], w)
            for term, w in zip(query.terms, query.weights)
            if term in self.list_of
        ]
        lists, weights = (
            np.array(sorted(matched_terms, reverse=True), dtype=np.int64)
            .reshape(-1, 2)
            .T
        )
        is_visited = np.zeros(len(self.documents), dtype=bool)
        for i, list_index in enumerate(lists.tolist()):
            threshold = -top_hits["loss"][-1] if len(top_hits) == top else query.floor
            doc_indices = self.places[
                self.offsets[list_index] : self.offsets[list_index + 1]
            ]
            is_candidate = ~is_visited[doc_indices]
            is_visited[doc_indices] = True
            if self.blocks[list_index] is not None:
                is_candidate &= self.bounds(lists[i:], weights[i:]) >= threshold
            if is_candidate.any():
                hits = self.documents[doc_indices[is_candidate]]
                hits["loss"] = -self.scores(
                    doc_indices[is_candidate], lists[i:], weights[i:]
                )
                hits = hits[hits["loss"] <= -threshold]
                top_hits = (
                    np.sort(np.concatenate([top_hits, hits]))[:top]
                    if len(hits)
                    else top_hits
                )
        return top_hits

    def bounds(self, lists: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each document in the first posting list, return its block's score upper bound over `lists`."""
        summaries = np.frombuffer(self.summaries[lists[0]], np.uint8).reshape(
            -1, self.ranks[lists[0]] + 1
        )
        return (summaries[:, self.ranks[lists]] @ weights * IMPACT_STEP)[
            np.frombuffer(self.blocks[lists[0]], PLACE)
        ]

    def scores(
        self, places: np.ndarray, lists: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Score the documents at the shard-local indices `places` against the given posting lists."""
        scores = np.zeros(len(places), dtype=np.int64)
        batch_size = max(1, _LOOKUP_BATCH_SIZE // len(places))
        for start in range(0, len(lists), batch_size):
            lookup_keys = (
                lists[start : start + batch_size, None] * len(self.documents) + places
            )
            scores += weights[start : start + batch_size] @ lookup_sorted(
                self.keys, self.impacts, lookup_keys, 0
            )
        return scores


@tidy
def search(index: SearchIndex, queries: DataFrame, top: int = 50) -> DataFrame:
    """Rank the indexed documents for each (item_id, text) query. Returns item_id, rank (from 1), doc_id and score.

    A term's IDF weight is floor(1000 ln((2N + 2) / (2df + 1))), and a score sums weight times impact over the query's
    distinct terms. Each query returns its `top` documents with a score above 0. Ties are broken by ascending
    doc_id, nulls last.

    Rows with the same item_id (including null) are merged into one query, with no limit on its terms. A text that
    is null or has no indexed term matches nothing. Extra columns are ignored, regardless of their names, and an
    empty index or query table produces no rows.
    """
    if top < 1:
        raise ValueError("top must be 1 or more")
    weighted_queries = materialize_parquet(
        _build_weighted_queries(index, queries).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    (n_terms,) = weighted_queries.agg(F.sum(F.size("terms"))).first()
    n_groups = max(1, math.ceil((n_terms or 0) / TERMS_PER_GROUP))
    shard_headers = index.lists.filter(F.col("rank") < 0)
    (max_first_pass_shard,) = shard_headers.agg(
        F.percentile_approx("shard", FIRST_PASS_FRACTION)
    ).first()
    in_first_pass = F.col("shard") <= (max_first_pass_shard or 0)

    hits = []
    for group_id in range(n_groups):
        group = weighted_queries.filter(
            F.pmod(F.xxhash64("number"), F.lit(n_groups)) == group_id
        )
        terms = group.select(
            F.explode(F.array_append("terms.term", SHARD_HEADER_TERM)).alias("term")
        )
        lists = index.lists.join(F.broadcast(terms), "term", "left_semi")
        group_queries = [
            Query(*row, floor=1)
            for row in group.select("number", "terms.term", "terms.weight").collect()
        ]
        first_pass_hits = materialize_parquet(
            _rank_hits(
                _search_shards(
                    lists.filter(in_first_pass), group_queries, index.statistics, top
                ),
                top,
            )
        )
        thresholds = dict(
            first_pass_hits.filter(F.col("rank") == top)
            .select("number", "score")
            .collect()
        )
        group_queries = [
            query._replace(floor=thresholds.get(query.number, 1))
            for query in group_queries
        ]
        second_pass_hits = _search_shards(
            lists.filter(~in_first_pass), group_queries, index.statistics, top
        )
        hits.append(
            materialize_parquet(
                _rank_hits(
                    first_pass_hits.drop("rank").unionByName(second_pass_hits), top
                )
            )
        )
    ranked = reduce(DataFrame.unionByName, hits).join(
        weighted_queries.select("number", "item_id").hint("merge"), "number"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def find_top_hits(
    batches: Iterable[pa.RecordBatch],
    queries: Sequence[Query],
    statistics: CorpusStatistics,
    top: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's best `top` hits as (number, doc_id, score). Index rows must be sorted by shard and rank."""
    top_hits = [np.empty(0, _HIT_DTYPE) for _ in queries]
    for rows in _rebatch_by_shard(batches):
        shard = Shard(rows, statistics)
        top_hits = [
            shard.improve(hits, query, top) for hits, query in zip(top_hits, queries)
        ]
    if any(map(len, top_hits)):
        query_ids = np.repeat(
            [query.number for query in queries], list(map(len, top_hits))
        )
        hits = np.concatenate(top_hits)
        doc_ids = pa.array(hits["doc_id"].copy(), mask=hits["lacks_id"].copy())
        yield pa.record_batch(
            {"number": query_ids, "doc_id": doc_ids, "score": -hits["loss"]}
        )


def _build_weighted_queries(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return each item_id with its distinct (term, weight) pairs, keeping only indexed terms with a positive weight."""

    def tokenize(batches):
        for chunk in iter_chunks(batches):
            terms = split_terms(chunk["text"])
            item_ids = chunk["item_id"].take(terms.value_parent_indices())
            yield pa.record_batch(
                {"item_id": item_ids, "term": terms.flatten().cast(pa.string())}
            )

    rows = queries.select("item_id", text_or_empty().alias("text"))
    schema = StructType([rows.schema["item_id"]]).toNullable().add("term", StringType())
    query_terms = materialize_parquet(rows.mapInArrow(tokenize, schema).distinct())
    doc_frequencies = index.lists.groupBy("term").agg(F.sum("n_docs").alias("df"))
    doc_frequencies = Lookup(query_terms.select("term").distinct()).keep(
        doc_frequencies, ["term"]
    )
    weight = F.floor(
        1000 * F.log((2.0 * index.statistics.n_docs + 2) / (2 * F.col("df") + 1))
    ).alias("weight")
    weighted_terms = Lookup(
        doc_frequencies.select("term", weight).filter("weight > 0")
    ).attach(query_terms, ["term"])
    return weighted_terms.groupBy("item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms")
    )


def _search_shards(
    lists: DataFrame, queries: Sequence[Query], statistics: CorpusStatistics, top: int
) -> DataFrame:
    partitioned = lists.repartition(
        get_shuffle_partitions(lists.sparkSession), "shard"
    ).sortWithinPartitions("shard", "rank")
    return partitioned.mapInArrow(
        lambda batches: find_top_hits(batches, queries, statistics, top),
        "number long, doc_id long, score long",
    )


def _rank_hits(hits: DataFrame, top: int) -> DataFrame:
    rank_window = Window.partitionBy("number").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top
    )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        boundaries = [
            *np.flatnonzero(mark_run_starts(batch["shard"].to_numpy())),
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if buffer and buffer[0]["shard"][0] != batch["shard"][start]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)
