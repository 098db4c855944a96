import itertools
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import bwt, repeated_passages
from formcast.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    random_text,
)
from tests.support import assert_rows_equal

BYTE_FRAGMENTS = st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababab"])
STRINGS = st.lists(
    st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join), min_size=1, max_size=4
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 40))
def test_merge_shards_matches_naive_suffix_order_and_lcp(shards, depth):
    transforms = [bwt.transform(strings, depth) for strings in shards]
    interleave, lcp = bwt.merge_shards(transforms, depth)
    suffixes = [
        [string[n : n + depth] for string in strings for n in range(len(string) + 1)]
        for strings in shards
    ]
    position_iters = [iter(shard.positions) for shard in transforms]
    merged = [suffixes[shard][next(position_iters[shard])] for shard in interleave]
    assert merged == sorted(sum(suffixes, []))
    assert lcp.tolist() == [
        0,
        *[len(os.path.commonprefix(pair)) for pair in itertools.pairwise(merged)],
    ]


def make_rows(length):
    rng = random.Random(1)
    passage = random_text(rng, length // 3)
    original = random_text(rng, length)
    duplicated = random_text(rng, length)
    at_threshold, too_short, split_text = (
        random_text(rng, length)[:n_bytes] for n_bytes in (length, length - 1, length)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        duplicated,
        duplicated,
        f"#{duplicated[: length + 9]}#",
        "a" * length,
        "b" * (length + 1),
        "雨é" * length,
    ]
    texts += [
        at_threshold,
        f"1{at_threshold}2",
        f"3{too_short}4",
        f"5{too_short}6",
        too_short,
        too_short,
    ]
    texts += [split_text, split_text[: length // 2], split_text[length // 2 :]]
    texts += [replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(6)]
    texts += [
        f"{random_text(rng, rng.randint(0, 80))} {passage} {random_text(rng, rng.randint(0, 80))}"
        for _ in range(25)
    ]
    long_text = random_text(rng, 30_000)
    texts += [f"{long_text} {long_text[125_000:140_000]}"]
    return [
        *enumerate(texts),
        (None, random_text(rng, length)),
        *[(99, random_text(rng, length))] * 2,
    ]


def by_hand(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_removed = [False] * len(text)
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                is_removed[n : n + length] = [True] * length
        runs = [
            list(run)
            for removed, run in itertools.groupby(
                range(len(text)), is_removed.__getitem__
            )
            if removed
        ]
        remaining_bytes = bytes(
            byte for byte, removed in zip(text, is_removed) if not removed
        )
        yield doc_id, len(text), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], remaining_bytes


@pytest.mark.parametrize("length", [400, 24])
def test_removed_bytes_match_brute_force_reference(spark, length):
    rows = make_rows(length)
    assert_rows_equal(
        remove_repeated_passages(make_corpus(spark, rows), length),
        by_hand(rows, length),
    )


def test_finds_all_repeats_with_skewed_anchors_and_small_merge_batches(
    spark, beyond_bounds, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "BUCKET_STRETCHES", ((2, 256), (4, 16)))
    monkeypatch.setattr(repeated_passages, "_BYTES_PER_MERGE", 2**11)
    rows = make_rows(100)
    assert_rows_equal(
        remove_repeated_passages(make_corpus(spark, rows), 100), by_hand(rows, 100)
    )


def test_handles_skew_from_long_single_character_run(spark):
    rows = [
        (1, f"before {'-' * 2_500} after"),
        (2, f"{'-' * 399} after"),
        (3, "-" * 399),
    ]
    assert_rows_equal(
        remove_repeated_passages(make_corpus(spark, rows)), by_hand(rows, 400)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_passages(make_corpus(spark, [])), [])
