"""Test that token counts and stored ids exactly match the tokenizer libraries' output for whole texts."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formcast.llm import jobs, token_store, tokenizing
from formcast.llm.perfect_hash import PerfectHash
from formcast.llm.token_counts import count_tokens, unify_line_ends
from formcast.llm.token_store import (
    TokenStore,
    fetch_tokens,
    read_stored_keys,
    write_token_store,
)
from formcast.llm.tokenizing import TokenizerFile
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support import assert_rows_equal, table

FRAGMENTS = [
    *"aZ9 \n\t\r,.!'s\x1c\x85\xa0 　 éàíдπ×雨😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def pieces():
    return TokenizerFile.read(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def byte_level():
    return TokenizerFile.read(jobs.TRAINING_TOKENIZER)


def load_reference_encoder(tokenizer_file):
    if tokenizer_file.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer_file.content
        )
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_buffer(tokenizer_file.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(rng, rng.randint(1, 40)) for _ in range(40)],
        random_text(rng, 20_000),
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    "name", [jobs.TRAINING_TOKENIZER, jobs.COUNTING_TOKENIZER, "word_bpe_49k.json"]
)
def test_encoder_matches_library_token_ids(name):
    tokenizer_file = TokenizerFile.read(name)
    encode = tokenizer_file.encoder()
    reference_encode = load_reference_encoder(tokenizer_file)

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check(texts):
        ids, offsets = encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            reference_encode(text) for text in texts
        ]

    check()


def check_cached_counts(spark, tokenizer, cache_dir):
    encode = load_reference_encoder(tokenizer)
    rows = make_rows()
    seen = set()
    for batch in (rows[:20], [*rows, rows[30], (None, rows[30][1])], rows):
        expected = [
            (n, len((text or "").encode()), len(encode(text)), (text or "") in seen)
            for n, text in batch
        ]
        assert_rows_equal(
            count_tokens(make_corpus(spark, batch), tokenizer, str(cache_dir)), expected
        )
        seen |= {text or "" for _, text in batch}
        assert spark.read.parquet(str(cache_dir)).count() == len(seen)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, pieces, tmp_path):
    check_cached_counts(spark, pieces, tmp_path)


def test_counts_without_broadcasts(spark, pieces, tmp_path, beyond_bounds):
    check_cached_counts(spark, pieces, tmp_path)


def test_cache_hit_requires_same_normalized_text_and_tokenizer(
    spark, pieces, byte_level, tmp_path
):
    count_tokens(make_corpus(spark, [(1, "a\nb")]), pieces, str(tmp_path))
    docs = make_corpus(spark, [(2, "a\r\nb")])
    for tokenizer, was_cached in ((pieces, True), (byte_level, False)):
        n_tokens = len(load_reference_encoder(tokenizer)("a\nb"))
        assert_rows_equal(
            count_tokens(docs, tokenizer, str(tmp_path), unify_line_ends),
            [(2, 3, n_tokens, was_cached)],
        )


def test_empty_corpus_produces_no_counts_and_empty_store(spark, pieces, tmp_path):
    assert_rows_equal(
        count_tokens(make_corpus(spark, []), pieces, f"{tmp_path}/cache"), []
    )
    assert_rows_equal(
        jobs.store_and_verify(make_corpus(spark, []), out_dir=f"{tmp_path}/store"), []
    )
    assert TokenStore(f"{tmp_path}/store").get(1) is None


@pytest.mark.parametrize("n_keys", [0, 1, 2, 64, 20_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys, 2), dtype=np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(n_keys))
    assert len(serialized) < 128 + n_keys / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), dtype=np.uint64))


def test_store_contains_all_token_ids_in_key_order(
    spark, byte_level, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "KEYS_PER_INDEX_PART", 2)
    encode = load_reference_encoder(byte_level)
    expected = {key: [*encode(text), jobs.END_ID] for key, text in sorted(make_rows())}
    offsets = itertools.accumulate(map(len, expected.values()), initial=0)
    checksums = [
        zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected.values()
    ]
    assert_rows_equal(
        jobs.store_and_verify(
            make_corpus(spark, make_rows()), out_dir=str(tmp_path)
        ).drop("occurrence"),
        zip(expected, offsets, map(len, expected.values()), checksums),
    )

    (tmp_path / "ids" / "000000-lost.bin").write_bytes(
        b"what a lost attempt left behind"
    )
    store = TokenStore(tmp_path.as_uri())
    payloads = [
        np.fromfile(tmp_path / shard["file"], "<u2")
        for shard in store.manifest["shards"]
    ]
    assert len(payloads) > 1 and np.concatenate(payloads).tolist() == sum(
        expected.values(), []
    )
    assert {key: store.get(key).tolist() for key in expected} == expected
    assert all(store.get(missing_key) is None for missing_key in range(-400, -50))
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(spark, []), byte_level, str(tmp_path))


def test_duplicate_and_null_keys_are_distinguished_by_occurrence(
    spark, byte_level, tmp_path, beyond_bounds
):
    rows = [
        *[("hot", f"text {n}") for n in range(30)],
        ("twin", "a"),
        ("twin", "a"),
        (None, "b"),
        ("", "c"),
    ]
    store = write_token_store(
        make_corpus(spark, rows, "doc_id string, text string"),
        byte_level,
        str(tmp_path),
        70_000,
    )
    keys = read_stored_keys(spark, store).union(
        table(spark, "doc_id string, occurrence long", [("twin", 2), ("no", 0)])
    )
    fetched = fetch_tokens(keys, store).orderBy("start").collect()
    encode = load_reference_encoder(byte_level)
    hot_keys = [("hot", n) for n in range(30)]
    assert [row[:2] for row in fetched] == [
        (None, 0),
        ("", 0),
        *hot_keys,
        ("twin", 0),
        ("twin", 1),
    ]
    assert sorted((str(row.doc_id), row.ids) for row in fetched) == sorted(
        (str(key), [*encode(text), 70_000]) for key, text in rows
    )
    assert store.get(None).tolist() == [*encode("b"), 70_000]


def test_cached_encoder_respects_size_limit_and_matches_reference(
    byte_level, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED", 60)
    monkeypatch.setattr(tokenizing, "_NEVER_FORGOTTEN", 40)
    encode = byte_level.encoder()
    reference_encode = load_reference_encoder(byte_level)
    assert TokenizerFile(byte_level.suffix, byte_level.content).encoder() is encode
    for start in range(0, 300, 20):
        text = " ".join(f"word{n}" for n in range(start, start + 30))
        assert encode(pa.array([text])).values.tolist() == reference_encode(text)
        assert len(encode) <= 60 + 30
