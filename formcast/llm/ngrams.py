"""N-gram extraction. Each n-gram is encoded as one integer: a language ID followed by a hash of its words.

A text is split into two complementary sequences, each with its own n-grams: the layout, which contains the
standalone punctuation and a placeholder slot for every other word, and the words that fill those slots. This
makes a table's separators predictable even when its cells are all different.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from formcast.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    hash_slices,
    text_bytes,
    find_word_bounds,
)

# The language ID occupies the bits of an n-gram that are not used by its hash.
MAX_LANGUAGES = 512

# The layouts of language n are modelled as language 2n, and its words as language 2n + 1.
LANGUAGE_BITS = (2 * MAX_LANGUAGES - 1).bit_length()
HASH_BITS = 64 - LANGUAGE_BITS
BEGIN, END, SLOT = 1, 2, 3

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(string.punctuation.encode()))


class Windows(NamedTuple):
    """Sliding token windows ending at each position in a batch of texts.

    `rows` has two rows of windows per text: layout, then words. Runs of identical layout windows are run-length
    encoded, with their lengths in `repeats`. `n_slots` counts each text's words that are not purely punctuation.
    """

    rows: Ragged
    repeats: np.ndarray
    n_slots: np.ndarray


def build_windows(
    chunk: pa.RecordBatch, languages: list[str | None], order: int
) -> Windows:
    """Build the windows of `order` tokens ending at BEGIN, at each word and at END for each (lang, text) row.

    The windows are a view over a single token array, with zero padding before each BEGIN. Windows that end in
    padding do not represent an n-gram and have a repeat count of 0.
    """
    ids_by_language = {lang: (2 * i, 2 * i + 1) for i, lang in enumerate(languages)}
    language_ids = np.array(
        [ids_by_language[lang] for lang in chunk["lang"].to_pylist()], dtype=np.uint64
    ).ravel()
    words, is_slot = _tokenize_words(chunk["text"])
    hashes = words.values >> LANGUAGE_BITS
    n_slots = words.lengths - words.counts(~is_slot)
    layout, layout_repeats = _truncate_runs(
        Ragged(np.where(is_slot, SLOT, hashes), words.offsets), order
    )
    offsets = lengths_to_offsets(
        np.column_stack([layout.lengths, n_slots]).ravel() + order + 1
    )
    begin_indices = offsets[:-1] + order - 1
    padding_indices = offsets[:-1, None] + np.arange(order - 1)

    padded = np.zeros(order - 1 + offsets[-1], dtype=np.uint64)
    keys = padded[order - 1 :]
    repeats = np.ones(offsets[-1], dtype=np.int64)
    keys[begin_indices], keys[offsets[1:] - 1] = BEGIN, END
    layout_indices = concat_ranges(begin_indices[::2] + 1, layout.lengths)
    keys[layout_indices], repeats[layout_indices] = layout.values, layout_repeats
    keys[concat_ranges(begin_indices[1::2] + 1, n_slots)] = hashes[is_slot]
    keys |= np.repeat(language_ids << HASH_BITS, np.diff(offsets))
    keys[padding_indices] = repeats[padding_indices] = 0
    return Windows(
        Ragged(sliding_window_view(padded, order), offsets), repeats, n_slots
    )


def hash_ngrams(windows: np.ndarray) -> np.ndarray:
    """Hash each window into an n-gram key. A unigram's key is the word's own key."""
    return reduce(
        lambda contexts, words: words ^ (mix64(contexts) >> LANGUAGE_BITS), windows.T
    )


def extract_language(ngrams: np.ndarray) -> np.ndarray:
    """Return the order-0 key of each n-gram, which contains only the language bits."""
    return ngrams >> HASH_BITS << HASH_BITS


def iter_suffix_ngrams(
    rows: Ragged, repeats: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the windows' suffix n-grams, their text indices and their repeat counts for each order, starting at 0.

    The order-0 count includes every word and END, but not BEGIN.
    """
    text_indices = np.arange(len(rows.lengths)) // 2
    yield extract_language(
        rows.values[rows.offsets[1:] - 1, -1]
    ), text_indices, rows.sums(repeats) - 1
    windows = rows.values
    text_indices = np.repeat(text_indices, rows.lengths)
    is_unpadded = True
    for order in range(1, windows.shape[1] + 1):
        is_unpadded = is_unpadded & (windows[:, -order] != 0)
        yield hash_ngrams(windows[:, -order:])[is_unpadded], text_indices[
            is_unpadded
        ], repeats[is_unpadded]


def _truncate_runs(words: Ragged, max_run_length: int) -> tuple[Ragged, np.ndarray]:
    """Truncate each text's runs of identical words to `max_run_length`. Return the remaining words and their repeat counts."""
    keep_mask = np.append(mark_run_starts(words.values), True)
    keep_mask[words.offsets] = True
    for _ in range(1, max_run_length):
        keep_mask[1:] |= keep_mask[:-1].copy()
    indices = np.flatnonzero(keep_mask)
    return Ragged(
        words.values[indices[:-1]], np.searchsorted(indices, words.offsets)
    ), np.diff(indices)


def _tokenize_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's word hashes and a mask of the words that are not purely ASCII punctuation."""
    data, offsets = content = text_bytes(texts)
    starts, lengths = find_word_bounds(content)
    is_slot = _IS_WORD_BYTE.take(data.take(starts))
    punct_candidates = np.flatnonzero(~is_slot)
    candidate_bytes = Ragged(
        data[concat_ranges(starts[punct_candidates], lengths[punct_candidates])],
        lengths_to_offsets(lengths[punct_candidates]),
    )
    is_slot[punct_candidates] = (
        candidate_bytes.counts(_IS_WORD_BYTE[candidate_bytes.values]) > 0
    )
    return (
        Ragged(hash_slices(data, starts, lengths), np.searchsorted(starts, offsets)),
        is_slot,
    )
