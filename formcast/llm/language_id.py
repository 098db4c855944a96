"""Language identification that labels the spans of mixed-language text.

A word is a run of letters in one script. Languages that do not use that script are excluded, a naive
Bayes model of character n-grams scores the word for the remaining ones, and the Viterbi algorithm finds
the best label sequence for a text's words, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.arrays import (
    ODD_MULTIPLIER,
    Ragged,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from formcast.llm.tables import collect_bounded, text_or_empty

UNDETERMINED = "und"

# Recognised Unicode scripts. Letters of all other scripts are grouped into one additional script.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()
_NO_LETTER, _MARK, _OTHER_SCRIPT = 0, 1, 2
_N_SCRIPTS = _OTHER_SCRIPT + 1 + len(SCRIPTS)

# Together these limit the size of the broadcast model to 64 MB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 16
_N_FEATURES = 2**_FEATURE_BITS

_MAX_NGRAM_LENGTH = 4
_UNSEEN_SHARE = 0.02
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e4
_CHUNK_BYTES = 2**21
_SCORES_PER_CHUNK = 2**24

_SPANS_SCHEMA = "array<struct<start: long, end: long, lang: string>>"


class LanguageModel(NamedTuple):
    """Log probabilities of hashed n-grams and script usage flags, with one row per language."""

    languages: list[str]
    log_probs: np.ndarray
    uses_script: np.ndarray


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit the model by counting character n-grams and scripts over the full text of each (text, lang) row.

    Rows with a null language or no letters are ignored. Each task pre-aggregates its counts, so the shuffle
    is unaffected by language skew. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    texts = labelled_docs.select(_valid_text(), F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    languages = sorted(
        lang
        for (lang,) in collect_bounded(
            texts.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    alphabet_broadcast = labelled_docs.sparkSession.sparkContext.broadcast(
        _build_alphabet_tables()
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _count_features(batches, languages, alphabet_broadcast.value),
        "cell long, n long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

    counts = np.zeros((len(languages), _N_FEATURES + _N_SCRIPTS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    is_seen = counts.any(axis=1)
    ngram_freqs, script_freqs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[is_seen], [_N_FEATURES])
    )
    log_probs = np.log(
        (1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / _N_FEATURES
    ).astype(np.float32)
    return LanguageModel(
        [lang for lang, seen in zip(languages, is_seen) if seen],
        log_probs,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return doc_id, lang_pred, score and spans for each (doc_id, text) row, based only on its full text.

    A span is (start, end, lang) in zero-based code points, from its first letter to just past its last.
    `switch_penalty` is the cost of a language switch, in nats. Each span votes for its language with its
    letter count, weighted by the confidence in its label. `lang_pred` is the language with the most votes,
    with ties broken in code-point order, and `score` is its votes divided by the total letter count.

    Null texts, texts without letters, and all texts under a model with no languages return 'und' with
    score 0 and no spans. A script that no language uses excludes no language. Duplicate rows are preserved.
    Extra columns are ignored regardless of their names, and empty input returns no rows.
    """
    if switch_penalty < 0:
        raise ValueError("switch_penalty cannot be negative")
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(model), _build_alphabet_tables())
    )
    n_bytes = min(_CHUNK_BYTES, _SCORES_PER_CHUNK // max(len(model.languages), 1))

    def predict_batches(batches):
        parameters, alphabet = model_broadcast.value
        for chunk in iter_chunks(batches, n_bytes=n_bytes):
            predictions = _predict_languages(
                _Words.of(chunk["text"], alphabet),
                LanguageModel(*parameters),
                switch_penalty,
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **predictions})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, spans {_SPANS_SCHEMA}"
    return docs.select("doc_id", _valid_text()).mapInArrow(predict_batches, schema)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path of each text, given a (languages, words) score array and the texts' word offsets.

    Texts are decoded as one batch, longest first, so step t processes the t-th word of every text that has one.
    """
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0)))
    step_offsets = lengths_to_offsets(n_active).tolist()
    text_ranks = concat_ranges(np.zeros_like(n_active), n_active)
    word_indices = offsets[by_length][text_ranks] + np.repeat(
        np.arange(len(n_active)), n_active
    )

    # Forward pass: the score of the best path ending in each language, relative to the best path overall.
    path_scores = np.take(scores, word_indices, axis=1)
    prev_scores = np.zeros((len(scores), len(lengths)), dtype=scores.dtype)
    for start, end in zip(step_offsets, step_offsets[1:]):
        step_scores = path_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    # Backtrack: a path keeps its language unless that language trails the best score by more than the penalty.
    path = path_scores.argmax(axis=0)
    can_keep_label = path_scores >= -penalty
    positions = np.arange(len(word_indices))
    for prev_start, start, end in zip(
        step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
    ):
        step_labels = path[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            path[prev_slice],
            step_labels,
            where=can_keep_label[step_labels, positions[prev_slice]],
        )
    labels = np.empty_like(path)
    labels[word_indices] = path
    return labels


class _Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts. Each word refers to one of the distinct `spellings`."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    spelling: np.ndarray
    spellings: Ragged
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: tuple[np.ndarray, np.ndarray]) -> _Words:
        script_table, lowercase_table = alphabet
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        scripts = script_table.take(code_points, mode="clip")
        mark_indices = np.flatnonzero(scripts == _MARK)
        is_first_mark = mark_run_starts(mark_indices - np.arange(len(mark_indices)))
        scripts[mark_indices] = scripts[
            np.maximum.accumulate(mark_indices * is_first_mark) - 1
        ]

        boundaries = np.flatnonzero(mark_run_starts(scripts))
        is_word = scripts[boundaries[:-1]] != _NO_LETTER
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(code_points)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        encoded_words = runs.filter(is_word).dictionary_encode()
        spelling_ids = encoded_words.indices.to_numpy()
        example_indices = np.empty(len(encoded_words.dictionary), dtype=np.int64)
        example_indices[spelling_ids] = np.arange(len(spelling_ids))

        letters = lowercase_table.take(
            code_points[
                concat_ranges(starts[example_indices], lengths[example_indices])
            ],
            mode="clip",
        )
        text_starts = 1 + lengths_to_offsets(
            np.array([len(string) + 1 for string in strings], dtype=np.int64)
        )
        offsets = np.searchsorted(starts, text_starts)
        relative_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
        spellings = Ragged(letters, lengths_to_offsets(lengths[example_indices]))
        return cls(
            offsets,
            relative_starts,
            lengths,
            spelling_ids,
            spellings,
            scripts[starts[example_indices]],
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (spelling id, feature) arrays for each n-gram length. Words are padded with a zero at both ends."""
        lengths = self.spellings.lengths + 2
        padded = Ragged(
            np.zeros(lengths.sum(), dtype=np.uint64), lengths_to_offsets(lengths)
        )
        padded.values[concat_ranges(padded.offsets[:-1] + 1, lengths - 2)] = (
            self.spellings.values
        )
        letter_hashes = mix64(padded.values + np.uint64(1))
        spelling_ids = padded.owners
        ngrams = np.zeros_like(letter_hashes)
        for shift in range(_MAX_NGRAM_LENGTH):
            shifted = letter_hashes[shift:]
            ngrams = (ngrams[: len(shifted)] + shifted) * ODD_MULTIPLIER
            is_within_word = spelling_ids[shift:] == spelling_ids[: len(shifted)]
            yield spelling_ids[shift:][is_within_word], (
                ngrams[is_within_word] >> np.uint64(64 - _FEATURE_BITS)
            ).view(np.int64)


def _valid_text():
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build script and lowercase lookup tables by code point for the four Unicode planes that contain letters."""
    characters = "".join(map(chr, range(0x40000)))
    script_table = np.full(len(characters), _NO_LETTER, dtype=np.uint8)
    char_classes = [
        r"\p{M}",
        r"\p{L}",
        *[rf"[\p{{Script={script}}}&&\p{{L}}]" for script in SCRIPTS],
    ]
    for script_id, char_class in enumerate(char_classes, start=_MARK):
        for match in regex.finditer(f"(?V1){char_class}+", characters):
            script_table[match.start() : match.end()] = script_id
    return script_table, np.array(
        [ord(character.lower()[0]) for character in characters], dtype=np.uint32
    )


def _count_features(
    batches: Iterable[pa.RecordBatch],
    languages: list[str],
    alphabet: tuple[np.ndarray, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse count matrix with one row per language: n-gram features, followed by letters per script."""
    counts = np.zeros((len(languages), _N_FEATURES + _N_SCRIPTS))
    for chunk in iter_chunks(batches, n_bytes=2 * _CHUNK_BYTES):
        for language in chunk["lang"].unique():
            words = _Words.of(
                chunk["text"].filter(pc.equal(chunk["lang"], language)), alphabet
            )
            spelling_counts = np.bincount(words.spelling).astype(float)
            row = counts[languages.index(language.as_py())]
            for spelling_ids, features in words.features():
                row[:_N_FEATURES] += np.bincount(
                    features, spelling_counts[spelling_ids], _N_FEATURES
                )
            row[_N_FEATURES:] += np.bincount(
                words.scripts, spelling_counts * words.spellings.lengths, _N_SCRIPTS
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells].astype(np.int64)})


def _score_words(words: _Words, model: LanguageModel) -> np.ndarray:
    """Return a (languages, words) array of log likelihoods, relative to each word's best language."""
    scores = np.zeros((len(model.languages), len(words.scripts)))
    for spelling_ids, features in words.features():
        for row, log_probs in zip(scores, model.log_probs):
            row += np.bincount(spelling_ids, log_probs[features], len(row))
    # Each letter appears in 1 + 2 + ... n-grams, so rescale to avoid overcounting its evidence.
    scores /= _MAX_NGRAM_LENGTH * (_MAX_NGRAM_LENGTH + 1) / 2
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=0))[
        :, words.scripts
    ]
    scores -= np.where(is_candidate, scores, -np.inf).max(axis=0)
    return np.take(
        np.where(is_candidate, scores, _EXCLUDED_SCORE).astype(np.float32),
        words.spelling,
        axis=1,
    )


def _predict_languages(
    words: _Words, model: LanguageModel, penalty: float
) -> dict[str, pa.Array]:
    n_texts = len(words.offsets) - 1
    label_names = pa.array([*model.languages, UNDETERMINED])
    votes = np.zeros((n_texts, len(label_names)))
    first_words = last_words = span_labels = np.empty(0, dtype=np.int64)
    if model.languages and len(words.starts):
        scores = _score_words(words, model)
        labels = viterbi_decode(scores, words.offsets, penalty)
        text_indices = Ragged(words.starts, words.offsets).owners
        first_words = np.flatnonzero(
            mark_run_starts(labels) | mark_run_starts(text_indices)
        )
        last_words = np.append(first_words[1:], len(labels)) - 1
        span_labels = labels[first_words]
        span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=float)
        likelihoods = np.exp(span_scores - span_scores.max(axis=0))
        confidence = likelihoods[
            span_labels, np.arange(len(first_words))
        ] / likelihoods.sum(axis=0)
        np.add.at(
            votes,
            (text_indices[first_words], span_labels),
            confidence * np.add.reduceat(words.lengths, first_words),
        )

    n_letters = Ragged(words.lengths, words.offsets).sums(words.lengths)
    fields = [
        words.starts[first_words],
        words.starts[last_words] + words.lengths[last_words],
        label_names.take(span_labels),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return {
        "lang_pred": label_names.take(
            np.where(votes.any(axis=1), votes.argmax(axis=1), len(label_names) - 1)
        ),
        "score": pa.array(
            np.minimum(votes.max(axis=1) / np.maximum(n_letters, 1), 1.0)
        ),
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.offsets).astype(np.int32), spans
        ),
    }
