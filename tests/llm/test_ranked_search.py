"""Test ranked search against brute-force BM25 scoring of every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from formcast.llm import ranked_search, search_index
from formcast.llm.ranked_search import Query, Shard, find_top_hits, search
from formcast.llm.search_index import Bm25Params, build_search_index, open_search_index
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support import assert_rows_equal

QUERIES_SCHEMA = "item_id long, text string"
TOPICS = [(f"{a}a", f"{a}e", f"{a}i") for a in "bdfgklmn"]


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def by_hand(docs, queries, top, bm25=Bm25Params()):
    term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    query_terms = defaultdict(set)
    hits = []
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def score(terms, counts):
        norm = (
            100 - bm25.b_percent + bm25.b_percent * counts.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + bm25.k1_tenths * norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        scored = [(doc_id, score(terms, counts)) for doc_id, counts in term_counts]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:top], start=1)
            if hit[1] > 0
        ]
    return hits


def make_topic_texts(rng, n_texts):
    return [
        f"the {random_text(rng, rng.randint(5, 60), rng.choice(TOPICS))} {random_text(rng, 3)}"
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def sample():
    rng = random.Random(3)
    duplicated = random_text(rng, 20)
    texts = [
        *make_topic_texts(rng, 700),
        *EDGE_CASE_TEXTS,
        *[duplicated] * 150,
        "It's 42_ÜNÏ",
        random_text(rng, 30_000),
        "ba " * 70_000,
    ]
    rng.shuffle(texts)
    docs = [
        *enumerate(texts, start=-5),
        (7, duplicated),
        (7, duplicated),
        (None, duplicated),
        (None, "x y"),
    ]
    query_texts = [
        *make_topic_texts(rng, 12),
        *EDGE_CASE_TEXTS,
        duplicated,
        "the",
        "THE the it 42",
        "unheard",
        random_text(rng, 20_000),
        "ba",
    ]
    return docs, [
        *enumerate(query_texts),
        (0, "bebi"),
        (0, "bebi"),
        (None, "x"),
        (None, "çödé"),
    ]


@pytest.mark.parametrize(
    ("top", "bm25"),
    [(1, Bm25Params()), (10, Bm25Params(0, 100)), (2000, Bm25Params(12, 75))],
)
def test_hits_match_brute_force_search(spark, sample, top, bm25):
    docs, queries = sample
    index = build_search_index(make_corpus(spark, docs), bm25)
    assert_rows_equal(
        search(index, make_corpus(spark, queries, QUERIES_SCHEMA), top),
        by_hand(docs, queries, top, bm25),
    )


def test_hits_are_independent_of_shard_block_and_group_sizes(
    spark, sample, monkeypatch, beyond_bounds, configure
):
    monkeypatch.setattr(search_index, "SHARD_DOCUMENTS", 64)
    monkeypatch.setattr(search_index, "BLOCK_DOCUMENTS", 3)
    monkeypatch.setattr(ranked_search, "TERMS_PER_GROUP", 2000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    docs, queries = sample
    index = build_search_index(make_corpus(spark, docs))
    assert index.lists.select("shard").distinct().count() > 12
    assert_rows_equal(
        search(index, make_corpus(spark, queries, QUERIES_SCHEMA), 5),
        by_hand(docs, queries, 5),
    )


def test_score_upper_bounds_hold_and_prune_most_documents(spark, monkeypatch):
    rng = random.Random(4)
    index = build_search_index(
        make_corpus(spark, enumerate(make_topic_texts(rng, 4000))).coalesce(1)
    )
    (batch,) = index.lists.orderBy("rank").toArrow().combine_chunks().to_batches()
    shard = Shard(batch, index.statistics)
    query = Query(0, ["the", "ba", "bebi", "ki"], [900, 1500, 2500, 800], 1)
    pairs = sorted(
        zip(map(shard.list_of.get, query.terms), query.weights), reverse=True
    )
    for step in range(len(pairs)):
        list_ids, weights = np.array(pairs[step:]).T
        postings = shard.places[
            shard.offsets[list_ids[0]] : shard.offsets[list_ids[0] + 1]
        ]
        assert (
            shard.bounds(list_ids, weights) >= shard.scores(postings, list_ids, weights)
        ).all()

    scored_docs, score_fn = [], Shard.scores
    monkeypatch.setattr(
        Shard,
        "scores",
        lambda self, docs, *args: scored_docs.extend(docs)
        or score_fn(self, docs, *args),
    )
    (hits,) = find_top_hits([batch], [query], index.statistics, top=5)
    assert hits.num_rows == 5
    assert len(scored_docs) == len(set(scored_docs)) < 400


def test_blocks_cluster_similar_documents(spark):
    rng = random.Random(5)
    topics = [rng.randrange(4) for _ in range(2000)]
    docs = [
        (doc_id, f"the {random_text(rng, 60, TOPICS[topic])}")
        for doc_id, topic in enumerate(topics)
    ]
    postings_df = build_search_index(make_corpus(spark, docs).coalesce(1)).lists
    doc_ids = postings_df.filter("term = ''").first().doc_ids
    common_term = postings_df.filter("term = 'the'").first()
    postings, blocks = (
        np.frombuffer(buffer, search_index.PLACE)
        for buffer in (common_term.places, common_term.blocks)
    )
    assert len(
        {(block, topics[doc_ids[posting]]) for posting, block in zip(postings, blocks)}
    ) < 1.1 * len(set(blocks))


def test_saved_index_can_be_reopened_and_queried(spark, sample, tmp_path):
    docs, queries = sample
    with pytest.raises(FileNotFoundError):
        open_search_index(spark, str(tmp_path))
    build_search_index(make_corpus(spark, docs), Bm25Params(15, 30), str(tmp_path))
    hits_df = search(
        open_search_index(spark, str(tmp_path)),
        make_corpus(spark, queries[:3], QUERIES_SCHEMA),
        4,
    )
    assert_rows_equal(hits_df, by_hand(docs, queries[:3], 4, Bm25Params(15, 30)))


@pytest.mark.parametrize(
    ("docs", "queries"),
    [
        ([], [(1, "x")]),
        ([(1, "x")], []),
        ([(1, None), (2, "?!")], [(1, "x"), (2, None)]),
    ],
)
def test_returns_no_hits_when_corpus_or_queries_have_no_terms(spark, docs, queries):
    assert_rows_equal(
        search(
            build_search_index(make_corpus(spark, docs)),
            make_corpus(spark, queries, QUERIES_SCHEMA),
        ),
        [],
    )
