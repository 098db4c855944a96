"""Document quality filtering using count-based heuristics and per-language perplexity thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.arrays import (
    Ragged,
    iter_chunks,
    is_space,
    lengths_to_offsets,
    hash_shingles,
    text_bytes,
    hash_words,
)
from formcast.llm.kneser_ney import (
    KneserNeyModel,
    deduplicate_texts,
    fit_kneser_ney,
    compute_log_perplexities,
    text_key,
)
from formcast.llm.tables import (
    WORD_PATTERN,
    text_digest,
    materialize_parquet,
    tidy,
    text_or_empty,
    exclude_documents,
)
from formcast.operators.lookup import Lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Values are rounded to this many decimals before taking medians, so memory does not grow with the document count.
_MEDIAN_DIGITS = 2


@dataclass(frozen=True)
class PerplexityBands:
    """The accepted perplexity range per language, from median / `lower_ratio` to median * `upper_ratio`.

    The perplexity of a short text is noisy, so the band is widened by `n_errors` standard errors for the
    text's length, which are estimated for each language.

    A text counts as memorized (`is_recited`) if its log perplexity is below `recited_share` times that under the
    model's lowest order. Ordinary fluent text never gets close: it means the model has seen the passages many times.
    """

    lower_ratio: float = 2.0
    upper_ratio: float = 1.5
    n_errors: float = 3.0
    recited_share: float = 0.5


@tidy
def judge_quality(
    docs: DataFrame,
    bands: PerplexityBands = PerplexityBands(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Evaluate the quality of each (doc_id, text, lang) row, by default using a model fitted to all of `docs`.

    Returns doc_id, lang, digest, and

    - n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines that contain a word and duplicate
      an earlier line) and n_repeat_words (words covered by 5-grams that occur more than once in the text);
    - base_failed: fewer than 10 words, or over 20% of them in repeated 5-grams;
    - perplexity, min_perplexity and max_perplexity: noise and tables score above the band, low-information text below;
    - unaided_perplexity: perplexity under the model's lowest order, adjusted by the language's median gain from context.
      The lowest order counts a word once per distinct preceding word, so duplicating a passage does not improve it;
    - kept: not base_failed, and neither above nor below the band. The bounds are inclusive.

    Duplicates are handled by deduplication and must not cause a text to pass or fail here. A text therefore counts
    as below the band only if its unaided perplexity is also significantly below the median. A memorized text is
    never below the band, and is above it if its unaided perplexity is. Bands are estimated from all distinct texts
    of a language that pass the base rules and are not memorized. A null language gets its own model and band. If a
    language has no model or no band, only the base rules apply.

    Texts are processed in full, regardless of length. Null or empty texts have no words and so fail the base rules.
    Duplicate rows each produce an output row. Extra columns are ignored, regardless of their names, and empty
    input produces no rows.
    """
    texts = deduplicate_texts(docs)
    scores = compute_log_perplexities(
        texts, fit_kneser_ney(texts) if model is None else model
    )
    flags = {
        "base_failed": F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
        "is_recited": F.col("log_perplexity")
        < bands.recited_share * F.col("word_log_perplexity"),
        "language": F.struct("lang"),
    }
    metrics = materialize_parquet(
        _compute_quality_counts(texts)
        .join(materialize_parquet(scores).hint("merge"), "digest", "left")
        .withColumns(flags)
    )

    margin = bands.n_errors * F.col("word_deviation") / F.sqrt(F.col("n_words") + 1)
    perplexities = {
        "perplexity": F.exp("log_perplexity"),
        "unaided_perplexity": F.exp(F.col("word_log_perplexity") - F.col("usual_gain")),
        "min_perplexity": F.exp(F.col("centre") - margin) / bands.lower_ratio,
        "max_perplexity": F.exp(F.col("centre") + margin) * bands.upper_ratio,
    }
    is_above = F.expr("if(is_recited, unaided_perplexity, perplexity) > max_perplexity")
    has_low_unigram_perplexity = F.col("unaided_perplexity") < F.exp(
        F.col("centre") - margin
    )
    is_below = (
        F.expr("NOT is_recited AND perplexity < min_perplexity")
        & has_low_unigram_perplexity
    )
    passes_filters = ~F.col("base_failed") & ~F.coalesce(
        is_above | is_below, F.lit(False)
    )
    results = metrics.join(
        F.broadcast(_compute_perplexity_baselines(metrics)), "language", "left"
    ).withColumns(perplexities)
    results = results.select(
        F.col("digest").alias("key"),
        *COUNT_COLUMNS,
        "base_failed",
        *perplexities,
        passes_filters.alias("kept"),
    )
    doc_keys = docs.select(
        "doc_id",
        "lang",
        text_digest(text_or_empty()).alias("digest"),
        text_key().alias("key"),
    )
    return (
        Lookup(results, may_broadcast=False)
        .attach(materialize_parquet(doc_keys), ["key"])
        .drop("key")
    )


def drop_low_quality(
    docs: DataFrame,
    bands: PerplexityBands = PerplexityBands(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return the documents that pass `judge_quality`, preserving all their columns."""
    return exclude_documents(
        docs,
        judge_quality(docs, bands, model)
        .where("NOT kept")
        .select("doc_id", "lang", "digest"),
    )


def _compute_perplexity_baselines(metrics: DataFrame) -> DataFrame:
    """Compute each language's median log perplexity, median gain from context, and per-word standard deviation."""
    eligible = metrics.where("NOT base_failed AND NOT is_recited")
    median_exprs = _rounded_median("log_perplexity", "centre"), _rounded_median(
        "word_log_perplexity - log_perplexity", "usual_gain"
    )
    medians = eligible.groupBy("language").agg(*median_exprs)
    baselines = eligible.join(F.broadcast(medians), "language").groupBy(
        *medians.columns
    )
    baselines = baselines.agg(
        _rounded_median(
            "abs(log_perplexity - centre) * sqrt(n_words + 1)", "word_deviation"
        )
    )
    return baselines.withColumn("word_deviation", F.col("word_deviation") / _NORMAL_MAD)


def _rounded_median(expression: str, name: str) -> Column:
    return F.median(F.round(F.expr(expression), _MEDIAN_DIGITS)).alias(name)


def _compute_quality_counts(texts: DataFrame) -> DataFrame:
    def compute_counts(batches):
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "digest": chunk["digest"],
                    "lang": chunk["lang"],
                    **_compute_batch_counts(chunk["text"]),
                }
            )

    return texts.mapInArrow(
        compute_counts,
        ", ".join(
            [
                "digest binary",
                "lang string",
                *[f"{name} long" for name in COUNT_COLUMNS],
            ]
        ),
    )


def _compute_batch_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    content = text_bytes(texts)
    words = hash_words(texts)
    data = content.values
    is_continuation_byte = data & np.uint8(0xC0) == 0x80
    return {
        "n_words": words.lengths,
        "word_chars": content.lengths
        - content.counts(is_space(data) | is_continuation_byte),
        "n_symbols": content.counts(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeats(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    split_lines = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    encoded = split_lines.flatten().dictionary_encode()
    lines = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(split_lines.value_lengths().to_numpy()),
    )
    has_word = pc.match_substring_regex(encoded.dictionary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return lines.counts(
        pd.Index((lines.owners << 32) | lines.values).duplicated()
        & has_word[lines.values]
    )


def _count_words_in_repeats(words: Ragged) -> np.ndarray:
    shingles = hash_shingles(words, REPEAT_WORDS)
    text_indices = shingles.owners
    duplicates = np.flatnonzero(
        pd.Series(shingles.values.view(np.int64) + text_indices).duplicated(keep=False)
    )
    shingle_starts = (
        duplicates + (words.offsets - shingles.offsets)[text_indices[duplicates]]
    )
    is_covered = np.zeros(len(words.values), dtype=bool)
    for offset in range(REPEAT_WORDS):
        is_covered[shingle_starts + offset] = True
    return words.counts(is_covered)
