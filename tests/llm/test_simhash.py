"""Test SimHash clustering against per-bit majority-vote fingerprints and an all-pairs comparison."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from formcast.llm import jobs, simhash
from formcast.llm.components import connected_components
from tests.league import read_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir, table


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Return the indices in each fingerprint's connected component, linking pairs within the given Hamming distance."""
    groups = [{i} for i in range(len(fingerprints))]
    for i in range(len(fingerprints)):
        for j in range(i):
            if (
                j not in groups[i]
                and (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
    return groups


def reference_clusters(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    rows = []
    for (doc_id, _), fingerprint, group in zip(
        docs, fingerprints, reference_components(fingerprints, 3)
    ):
        ids = [docs[member][0] for member in group if docs[member][0] is not None]
        rows.append((doc_id, fingerprint, min(ids, default=None), len(group)))
    return rows


def to_signed_int64(fingerprint):
    return int(np.uint64(fingerprint).astype(np.int64))


@pytest.mark.parametrize("is_large", [False, True])
def test_clusters_match_all_pairs_comparison(spark, request, monkeypatch, is_large):
    if is_large:
        request.getfixturevalue("beyond_bounds")
        monkeypatch.setattr(simhash, "MAX_BUCKET_SIZE", 16)
    rng = random.Random(1)
    original = random_text(rng, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "a b c d",
        "É a b",
        "é a b",
        "la " * 70_000,
        random_text(rng, 40_000),
    ]
    texts += (
        [original] * 20
        + [replace_random_words(rng, original, n % 6) for n in range(60)]
        + [random_text(rng, 30) for _ in range(30)]
    )
    docs = [
        *enumerate(texts),
        (3, "x"),
        (None, original),
        (None, "nobody else says this"),
    ]
    expected = [
        (doc_id, to_signed_int64(fingerprint), *rest)
        for doc_id, fingerprint, *rest in reference_clusters(docs)
    ]
    assert len({row[1] for row in expected if row[3] > 40}) > 20
    assert_rows_equal(simhash.simhash_classes(make_corpus(spark, docs)), expected)


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "MAX_BUCKET_SIZE", 12)
    rng = random.Random(2)
    base = rng.getrandbits(64)
    variable_bits = [*range(0, 64, 4), 1, 5, 9, 63]
    fingerprints = list(
        {
            base ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(1, 9)))
            for _ in range(500)
        }
    )
    fingerprints_df = table(
        spark,
        "fingerprint long",
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
    )
    assert (
        simhash._build_candidate_buckets(fingerprints_df, max_distance)
        .groupBy("bucket")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 12
    )

    components = connected_components(
        simhash.find_near_duplicate_edges(fingerprints_df, max_distance)
    )
    actual = {
        frozenset(nodes)
        for _, nodes in collect_rows(
            components.groupBy("component").agg(F.collect_list("node"))
        )
    }
    groups = [
        group
        for group in reference_components(fingerprints, max_distance)
        if len(group) > 1
    ]
    assert len(actual) > 3
    assert actual == {
        frozenset(to_signed_int64(fingerprints[member]) for member in group)
        for group in groups
    }


def test_jobs_match_reference_on_sample_documents(spark):
    data_dir = sample_data_dir("sf0.001")
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id, _ in reference_clusters(docs)
    ]
    assert_rows_equal(jobs.fingerprint_classes(spark, data_dir), expected)
    deduplicated_df = jobs.documents_without_close_duplicates(spark, data_dir)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {(canonical_id,) for *_, canonical_id in expected},
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(3)
    original = random_text(rng, 600)
    long_text = random_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 5,
        *[replace_random_words(rng, original, n % 9) for n in range(30)],
    ]
    docs = [
        *enumerate(texts),
        (8, original),
        (None, original),
        (99, long_text),
        (99, long_text.upper()),
        (99, "not alike"),
    ]
    docs += [(None, "nobody else says this")] * 2

    def sort_key(doc):
        return (
            doc[0] is None,
            doc[0] or 0,
            hashlib.sha256((doc[1] or "").encode()).digest(),
        )

    groups = reference_components([reference_fingerprint(text) for _, text in docs], 3)
    canonical_docs = {
        min((docs[member] for member in group), key=sort_key) for group in groups
    }
    deduplicated_df = simhash.drop_near_duplicates(make_corpus(spark, docs))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        deduplicated_df,
        [(*doc, *["extra"] * len(CONFLICTING_COLUMNS)) for doc in canonical_docs],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_rows_equal(simhash.simhash_classes(make_corpus(spark, [])), [])
    assert_rows_equal(simhash.drop_near_duplicates(make_corpus(spark, [])), [])
