"""Tests for n-gram window building, partitioning and lookup, which run on every corpus pass and must be fast and exact."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from formcast.llm import kneser_ney, ngrams, weight_store
from tests.llm.corpus import make_corpus

LANGUAGES = ["aa", None]


def reference_windows(text, language, order):
    words, in_slot = ngrams._tokenize_words(pa.array([text]))
    hashes = list(zip((words.values >> ngrams.LANGUAGE_BITS).tolist(), in_slot))
    layout = [ngrams.SLOT if slot else word for word, slot in hashes]
    wording = [word for word, slot in hashes if slot]
    for model_id, sequence in enumerate(
        [layout, wording], start=2 * LANGUAGES.index(language)
    ):
        keys = [0] * (order - 1) + [
            key | model_id << ngrams.HASH_BITS
            for key in (ngrams.BEGIN, *sequence, ngrams.END)
        ]
        yield Counter(zip(*[keys[shift:] for shift in range(order)]))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_windows_are_strided_views_and_match_reference_counts(order):
    rng = random.Random(order)
    texts = [
        "",
        "x " * 9,
        "| " * 9,
        "| " * 9,
        " ",
        *[" ".join(rng.choices("xxy|", k=n % 30)) for n in range(91)],
    ]
    languages = rng.choices(LANGUAGES, k=len(texts))
    (windows, offsets), repeats, _ = ngrams.build_windows(
        pa.record_batch({"lang": languages, "text": texts}), LANGUAGES, order
    )
    assert windows.strides == (8, 8)
    expected = [
        row
        for text, language in zip(texts, languages)
        for row in reference_windows(text, language, order)
    ]
    rows = [
        np.repeat(windows[start:end], repeats[start:end], axis=0)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert [Counter(map(tuple, row.tolist())) for row in rows] == expected


@pytest.mark.parametrize("n_stored", [0, 1, 3000])
def test_weight_lookup_handles_unsorted_hashes_without_binary_search(
    monkeypatch, n_stored
):
    rng = np.random.default_rng(1)
    languages = (
        rng.choice(np.array([0, 1, 1, 1, 7, 1023], np.uint64), 5000) << ngrams.HASH_BITS
    )
    hashes = rng.integers(2**ngrams.HASH_BITS, size=5000, dtype=np.uint64) | languages
    hashes[:5], hashes[-1] = (0, 1, 2, 3, 2**64 - 1), 5 << ngrams.HASH_BITS
    entries = np.empty(n_stored, weight_store._ENTRY_DTYPE)
    entries["hash"], entries["weights"] = np.sort(hashes[:n_stored]), rng.integers(
        -(2**31), 2**31, (n_stored, 2)
    )
    monkeypatch.setattr(weight_store, "_read_records", lambda *_: entries)
    monkeypatch.setattr(weight_store, "_RECORDS_AT_ONCE", 700)
    index = weight_store._SortedHashIndex("")

    row_indices = rng.integers(9, size=5000)
    counts = rng.integers(1, 9, 5000, dtype=np.int32)
    totals, expected = np.zeros((2, 2, 9), dtype=np.int64)
    with monkeypatch.context() as patch:
        patch.setattr(
            np, "searchsorted", lambda *_: pytest.fail("the entries were bisected")
        )
        assert index.add_weights(totals, hashes, row_indices, counts).tolist() == list(
            range(n_stored, 5000)
        )
    weights = dict(zip(entries["hash"], entries["weights"].astype(np.int64)))
    for ngram_hash, row_index, count in zip(hashes[:n_stored], row_indices, counts):
        expected[:, row_index] += count * weights[ngram_hash]
    assert totals.tolist() == expected.tolist()


def test_small_ngram_count_files_are_read_into_few_partitions(
    spark, beyond_bounds, many_slices, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    rows = [(0, " ".join(f"w{n}" for n in range(2000)), "aa")]
    texts = make_corpus(spark, rows, "doc_id long, text string, lang string").select(
        "lang", "text"
    )
    counts_df = kneser_ney._count_ngrams(
        texts, LANGUAGES, kneser_ney.ModelSettings(), n_words=5000
    )
    assert len(counts_df.inputFiles()) > 10
    assert counts_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
