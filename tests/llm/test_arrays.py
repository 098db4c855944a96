import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm.arrays import iter_chunks, hash_shingles, hash_words
from tests.llm.corpus import split_on_whitespace

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "é", "\0", " ", "\n", "\x0b", "\x1c", "abcdefgh", "x" * 47]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=8
)


def is_one_to_one(values, hashes):
    return len(values) == len(hashes) and len(set(values)) == len(set(hashes)) == len(
        set(zip(values, hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_and_shingle_hashes_are_one_to_one(texts):
    words_per_doc = [split_on_whitespace(text) for text in texts]
    word_hashes = hash_words(pa.array(["skipped", *texts]).slice(1))
    assert word_hashes.lengths.tolist() == [len(words) for words in words_per_doc]
    assert is_one_to_one(sum(words_per_doc, []), word_hashes.values.tolist())

    shingles = [
        tuple(words[i : i + 3])
        for words in words_per_doc
        if words
        for i in range(max(len(words) - 2, 1))
    ]
    assert is_one_to_one(shingles, hash_shingles(word_hashes, 3).values.tolist())


def test_iter_chunks_splits_on_row_boundaries():
    texts = ["a" * size for size in (0, 3, 50, 0, 2, 2, 9, 0)]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in ([], texts)
    ]
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, n_bytes=8)]
    assert sum(chunks, []) == texts
    assert len(chunks) > 2 and all(chunks)
