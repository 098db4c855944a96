"""Word-level interpolated modified Kneser-Ney models, one per language (Chen and Goodman, 1998).

Spark counts the n-grams of all texts and estimates the model with aggregations and joins. Each word is modelled
individually and the vocabulary is never collected, so it can grow with the corpus.

The model is stored as sorted arrays of n-gram hashes. An n-gram's weight is the log of its probability gain over
backing off to its suffix, plus the log of its own back-off weight. The log probability of a text is then the sum
of the weights of its n-grams of all orders, where n-grams missing from the model have zero weight. A second weight
sums to the text's log probability under the unigram model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.arrays import ODD_MULTIPLIER, iter_chunks, sum_by_key, mix64
from formcast.llm.ngrams import (
    END,
    HASH_BITS,
    MAX_LANGUAGES,
    hash_ngrams,
    extract_language,
    iter_suffix_ngrams,
    build_windows,
)
from formcast.llm.parcels import shuffle_records, estimate_shard_count
from formcast.llm.tables import (
    collect_bounded,
    text_digest,
    salted_join_by_counts,
    deduplicate_by_digest,
    materialize_parquet,
    tidy,
    text_or_empty,
    new_working_path,
    working_tables,
)
from formcast.llm.weight_store import (
    WEIGHT_COLUMNS,
    WeightStore,
    write_weight_store,
    sum_weights,
)
from formcast.operators.lookup import MAX_HOT_KEYS
from formcast.sources.tables import create_summary_table

_WEIGHT_UNIT = 2**20
# Discounts for counts of 1, 2 and 3+, used when a language's counts of counts are too sparse to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Only used to choose the number of shards for n-gram counting.
_AVG_WORD_BYTES = 6
# N-grams are about three times the size of their text, so a large corpus is shuffled in multiple passes.
_MAX_PASSES = 6
_MIN_SHARDS_PER_PASS = 4
_JOIN_PASSES = 2
# The fraction of a shard that a word must fill to be common, and the fraction of texts sampled to estimate it.
_COMMON_SHARE, _SAMPLED_SHARE = 1 / 8, 1 / 128
# Limits the false positive rate of the common-word filter to about one in this many.
_SAMPLES_PER_COMMON_WORD = 64
# Coalesce shards: each writes a small file of counts, and model estimation scans them all about twenty times.
_COUNT_SHARDS_PER_TASK = 32

_COUNTS_SCHEMA = "kind int, order int, key long, count long, context long, suffix long"
_GRAM, _CONTEXT, _COUNT_OF_COUNTS, _SHARE_OF_WORD = range(4)


@dataclass(frozen=True)
class ModelSettings:
    """Model order and pruning threshold.

    Highest-order n-grams seen fewer than `min_gram_count` times are pruned, and their mass goes to the back-off.
    Equally rare lower-order n-grams that always follow the same word are pruned too; otherwise any training text,
    even noise, would score well on its own n-grams. Pruned n-grams still contribute to the totals, continuation
    counts and discounts. Unigrams are never pruned.
    """

    order: int = 3
    min_gram_count: int = 10


class KneserNeyModel(NamedTuple):
    """Per-language models. A language's id is its index in `languages`."""

    settings: ModelSettings
    languages: list[str | None]
    weights: WeightStore


class _WindowPartitioner:
    """Partitions windows for counting by their second-to-last word.

    Each shard then sees both the predecessors and the successors of its words. To limit skew, a common word's
    windows are salted with their last word, and its counts are summed across shards. The choice of common words
    affects shard balance but not the model. The end-of-text marker has no successor, so it must be treated as common.

    Every pass partitions every window, so the common-word check uses only the low bits of the hash for speed.
    """

    def __init__(self, common_words: np.ndarray, order: int):
        self.sees_predecessors = order > 2
        self.low_bits = (
            2 ** (_SAMPLES_PER_COMMON_WORD * len(common_words)).bit_length() - 1
        )
        self.marks = np.full(self.low_bits + 1, not self.sees_predecessors)
        self.marks[common_words & self.low_bits] = True

    def is_spread(self, words: np.ndarray) -> np.ndarray:
        return self.marks.take((words & self.low_bits).view(np.int64))

    def of_windows(self, windows: np.ndarray, n_partitions: int) -> np.ndarray:
        partition_ids = windows[:, -2] * ODD_MULTIPLIER
        partition_ids += windows[:, -1] * self.is_spread(windows[:, -2])
        partition_ids *= ODD_MULTIPLIER
        partition_ids >>= 32
        partition_ids *= n_partitions
        partition_ids >>= 32
        return partition_ids


def text_key() -> Column:
    """Return a digest of `lang` and `text`, the only columns that perplexity depends on."""
    return text_digest(
        F.concat(
            F.to_json(F.struct(F.col("lang").cast("string").alias("lang"))),
            text_or_empty(),
        )
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct (lang, text) rows with `text_key` as `digest`, so that duplicates cannot lower perplexity."""
    texts = docs.select(
        text_key().alias("digest"),
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
    )
    return deduplicate_by_digest(texts)


def fit_kneser_ney(
    texts: DataFrame, settings: ModelSettings = ModelSettings()
) -> KneserNeyModel:
    """Fit a model for each language, including null, on all words in the output of `deduplicate_texts`."""
    if settings.order < 2:
        raise ValueError("the order must be 2 or more")
    sizes = texts.groupBy("lang").agg(
        F.sum(F.octet_length("text") / _AVG_WORD_BYTES + 1)
    )
    sizes = dict(collect_bounded(sizes, MAX_LANGUAGES, "languages"))
    languages = sorted(sizes, key=lambda lang: (lang is None, lang))
    store_dir = new_working_path(texts.sparkSession)
    with working_tables(texts.sparkSession):
        terms = _estimate_model(
            texts.select("lang", "text"), languages, settings, sum(sizes.values())
        )
        return KneserNeyModel(settings, languages, write_weight_store(terms, store_dir))


def compute_log_perplexities(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return digest, log_perplexity and the unigram word_log_perplexity for each row from `deduplicate_texts`.

    Both are in nats per word, counting the end-of-text marker. Standalone punctuation is predicted but not counted
    as a word, so padding a text with it cannot lower its perplexity. Texts in languages the model lacks are dropped.
    """
    languages = model.languages
    order = model.settings.order

    def extract_ngrams(chunk):
        windows, repeats, n_slots = build_windows(chunk, languages, order)
        return n_slots + 1, iter_suffix_ngrams(windows, repeats)

    is_known_language = F.when(F.col("lang").isNull(), None in languages).otherwise(
        F.col("lang").isin(languages)
    )
    weight_sums = sum_weights(
        texts.where(is_known_language), model.weights, extract_ngrams
    )
    log_perplexities = [
        -F.col(name) / F.col("n_predicted") / _WEIGHT_UNIT for name in WEIGHT_COLUMNS
    ]
    return weight_sums.select("digest", *log_perplexities).toDF(
        "digest", "log_perplexity", "word_log_perplexity"
    )


@tidy
def _estimate_model(
    texts: DataFrame,
    languages: list[str | None],
    settings: ModelSettings,
    n_words: float,
) -> DataFrame:
    return _compute_weights(
        _count_ngrams(texts, languages, settings, n_words), settings
    )


def _count_ngrams(
    texts: DataFrame,
    languages: list[str | None],
    settings: ModelSettings,
    n_words: float,
) -> DataFrame:
    """Count n-grams of all orders, shuffling each window only once."""
    record_dtype = np.dtype([("words", "<u8", (settings.order,)), ("count", "<i8")])
    n_passes = min(
        _MAX_PASSES,
        math.ceil(estimate_shard_count(n_words, record_dtype) / _MIN_SHARDS_PER_PASS),
    )
    n_shards = estimate_shard_count(n_words / n_passes, record_dtype)
    common_words = _find_common_words(
        texts, languages, least_count=_COMMON_SHARE * n_words / n_passes / n_shards
    )
    partitioner = _WindowPartitioner(common_words, settings.order)

    def generate_records(pass_id, batches):
        for chunk in iter_chunks(batches):
            (windows, _), repeats, _ = build_windows(chunk, languages, settings.order)
            is_in_pass = partitioner.of_windows(windows, n_passes) == pass_id
            indices = np.flatnonzero(
                is_in_pass & (windows[:, -2] != 0) & (windows[:, -1] != 0)
            )
            records = np.empty(len(indices), record_dtype)
            for position, words in enumerate(windows.T):
                records["words"][:, position] = words[indices]
            records["count"] = repeats[indices]
            yield records

    def assign_partitions(records):
        return partitioner.of_windows(records["words"], n_passes * n_shards)

    def run_count_pass(pass_id: int) -> DataFrame:
        count_shard = partial(
            _count_shard_ngrams, settings=settings, routes=partitioner
        )
        return shuffle_records(
            texts,
            record_dtype,
            n_shards,
            partial(generate_records, pass_id),
            _merge_records,
            count_shard,
            _COUNTS_SCHEMA,
            assign_partitions,
        )

    spark = texts.sparkSession
    counts_dir = new_working_path(texts.sparkSession)
    for pass_id in range(n_passes):
        materialize_parquet(run_count_pass(pass_id), f"{counts_dir}/pass={pass_id}")
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_passes * n_shards / _COUNT_SHARDS_PER_TASK),
    )
    return spark.read.schema(_COUNTS_SCHEMA).parquet(counts_dir).coalesce(n_tasks)


def _find_common_words(
    texts: DataFrame, languages: list[str | None], least_count: float
) -> np.ndarray:
    """Return the end-of-text markers and the most frequent words whose estimated count exceeds `least_count`."""

    def count_words(batches):
        for chunk in iter_chunks(batches):
            words, counts = np.unique(
                build_windows(chunk, languages, 1).rows.values, return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})

    counts = texts.sample(_SAMPLED_SHARE, seed=0).mapInArrow(
        count_words, "word long, count long"
    )
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    common_words = (
        counts.where(F.col("count") > _SAMPLED_SHARE * least_count)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    end_markers = (np.arange(2 * len(languages), dtype=np.uint64) << HASH_BITS) | END
    return np.append(
        common_words.toArrow()["word"].to_numpy().view(np.uint64), end_markers
    )


def _merge_records(records: np.ndarray) -> np.ndarray:
    indices, counts = sum_by_key(
        reduce(lambda key, words: mix64(key + words), records["words"].T, 0),
        records["count"],
    )
    records = records.take(indices)
    records["count"] = counts
    return records


def _count_shard_ngrams(
    records: np.ndarray, settings: ModelSettings, routes: _WindowPartitioner
) -> pa.RecordBatch:
    """Return a shard's unigrams and retained n-grams, with its partial context totals and counts of counts."""
    batches = []

    def emit(kind, order, key, count, context=None, suffix=None):
        columns = {
            "kind": np.full(len(key), kind, np.int32),
            "order": np.full(len(key), order, np.int32),
        }
        for name, values in {
            "key": key,
            "count": count,
            "context": context,
            "suffix": suffix,
        }.items():
            columns[name] = (
                pa.nulls(len(key), pa.int64())
                if values is None
                else values.astype(np.int64)
            )
        batches.append(pa.record_batch(columns))

    def emit_sums(kind, order, keys, values=None):
        indices, sums = sum_by_key(
            keys, np.ones(len(keys), dtype=np.int64) if values is None else values
        )
        emit(kind, order, keys[indices], sums)

    windows = np.asfortranarray(records["words"])
    counts = raw_counts = records["count"]
    if routes.sees_predecessors:
        bigrams = windows[
            (windows[:, -3] != 0) & ~routes.is_spread(windows[:, -2]), -3:-1
        ]
        emit_sums(_GRAM, 1, bigrams[sum_by_key(hash_ngrams(bigrams))[0], -1])
    for order in range(settings.order, 1, -1):
        is_full = windows[:, 0] != 0
        ngrams = hash_ngrams(windows)
        contexts = hash_ngrams(windows[:, :-1])
        suffixes = hash_ngrams(windows[:, 1:])
        is_retained = is_full & (
            (raw_counts >= settings.min_gram_count)
            | ((order < settings.order) & (counts > 1))
        )
        emit(
            _GRAM,
            order,
            ngrams[is_retained],
            counts[is_retained],
            contexts[is_retained],
            suffixes[is_retained],
        )
        is_rare = is_full & (counts <= 4)
        emit_sums(
            _COUNT_OF_COUNTS,
            order,
            *np.unique_counts(
                extract_language(ngrams[is_rare]) | counts[is_rare].astype(np.uint64)
            ),
        )
        if order < settings.order or order == 2:
            may_need_total = is_full & (
                routes.is_spread(windows[:, -2])
                | pd.Index(contexts).isin(contexts[is_retained])
            )
            emit_sums(_CONTEXT, order, contexts[may_need_total], counts[may_need_total])
        if order == settings.order - 1:
            # At the highest order, a context's total equals its own raw count.
            is_frequent = is_full & (raw_counts >= settings.min_gram_count)
            emit(_CONTEXT, settings.order, ngrams[is_frequent], raw_counts[is_frequent])
        if order > 2:
            # Lower orders use continuation counts (distinct preceding words), except for n-grams that start a text.
            indices, counts, raw_counts = sum_by_key(
                suffixes, np.where(is_full, 1, raw_counts), raw_counts
            )
            windows = windows[indices, 1:]
    emit_sums(_SHARE_OF_WORD, 1, windows[routes.is_spread(windows[:, -1]), -1])
    return pa.concat_batches(batches)


def _compute_weights(counts: DataFrame, settings: ModelSettings) -> DataFrame:
    """Estimate the model as (gram, weight, word_weight, count) terms. An n-gram may have several terms."""

    def filter_counts(kind: int, order: int) -> DataFrame:
        return counts.where((F.col("kind") == kind) & (F.col("order") == order))

    unigrams = (
        filter_counts(_GRAM, 1)
        .select("key", "count")
        .unionByName(
            materialize_parquet(_sum_counts(filter_counts(_SHARE_OF_WORD, 1), "key"))
        )
    )
    language = _extract_language("key")
    # Add one to the vocabulary size for out-of-vocabulary words.
    uniform_aggs = (1 / (F.count("*") + 1)).alias("p"), F.sum("count").alias("count")
    lower_order = materialize_parquet(
        unigrams.groupBy(language.alias("gram")).agg(*uniform_aggs)
    )
    terms = [
        lower_order.selectExpr(
            "gram", "log(p) AS weight", "log(p) AS word_weight", "count"
        )
    ]
    for order in range(1, settings.order + 1):
        suffix_probs = lower_order.selectExpr("gram AS suffix", "p AS lower_p")
        if order == 1:
            ngrams = unigrams.withColumns({"context": language, "suffix": language})
            totals = lower_order.select("gram", "count")
            counts_of_counts = (
                unigrams.where("count <= 4")
                .groupBy((language + F.col("count")).alias("key"))
                .count()
            )
        else:
            ngrams = filter_counts(_GRAM, order)
            totals = filter_counts(_CONTEXT, order).select("key", "count")
            counts_of_counts = _sum_counts(
                filter_counts(_COUNT_OF_COUNTS, order), "key"
            )
            suffix_counts = ngrams.groupBy("suffix").agg(F.count("*").alias("n_rows"))
            suffix_probs = materialize_parquet(
                suffix_probs.join(suffix_counts.hint("shuffle_hash"), "suffix")
            )
        ngrams = _apply_discounts(
            ngrams.selectExpr("key AS gram", "count", "context", "suffix"),
            counts_of_counts,
        )
        contexts = materialize_parquet(
            _aggregate_contexts(ngrams, totals.toDF("context", "total"))
        )
        lower_order = _interpolate_probabilities(ngrams, contexts, suffix_probs, order)
        backoff_weights = contexts.selectExpr(
            "context AS gram", "log(spare / total) AS weight", "total AS count"
        )
        word_weight = F.col("weight") if order == 1 else F.lit(0.0)
        terms.append(
            lower_order.drop("p")
            .unionByName(backoff_weights)
            .withColumn("word_weight", word_weight)
        )
    quantized_weights = {
        name: F.rint(F.col(name) * _WEIGHT_UNIT).cast("int") for name in WEIGHT_COLUMNS
    }
    return reduce(DataFrame.unionByName, terms).withColumns(quantized_weights)


def _interpolate_probabilities(
    ngrams: DataFrame, contexts: DataFrame, suffix_probs: DataFrame, order: int
) -> DataFrame:
    """Compute each n-gram's probability `p` and its `weight`, the log gain over backing off to its suffix."""
    columns = (
        "gram",
        "(mass + spare * lower_p) / total AS p",
        "log1p(mass / (spare * lower_p)) AS weight",
        "count",
    )
    if order == 1:
        # For unigrams, both lookup tables have one row per language, so broadcast them.
        return (
            ngrams.join(F.broadcast(contexts), "context")
            .join(F.broadcast(suffix_probs), "suffix")
            .selectExpr(*columns)
        )
    pass_results, salt = [], F.xxhash64("gram")
    for pass_id in range(_JOIN_PASSES):
        pass_ngrams = ngrams.where(F.pmod("gram", F.lit(_JOIN_PASSES)) == pass_id)
        pass_ngrams = salted_join_by_counts(
            pass_ngrams, contexts, "context", salt
        ).drop("n_rows")
        pass_results.append(
            materialize_parquet(
                salted_join_by_counts(
                    pass_ngrams, suffix_probs, "suffix", salt
                ).selectExpr(*columns)
            )
        )
    return reduce(DataFrame.unionByName, pass_results)


def _extract_language(ngram_col: str) -> Column:
    return F.col(ngram_col).bitwiseAND(-1 << HASH_BITS)


def _sum_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum("count").alias("count"))


def _apply_discounts(ngrams: DataFrame, counts_of_counts: DataFrame) -> DataFrame:
    """Add each n-gram's `discount` and its discounted count, `mass`."""
    ngrams = ngrams.withColumn("language", _extract_language("gram")).join(
        F.broadcast(_estimate_discounts(counts_of_counts)), "language", "left"
    )
    discounts = F.coalesce("discounts", F.lit(list(_FALLBACK_DISCOUNTS)))
    discount = F.element_at(discounts, F.least("count", F.lit(3)).cast("int"))
    return ngrams.withColumns(
        {"discount": discount, "mass": F.col("count") - discount}
    ).drop("language", "discounts")


def _aggregate_contexts(ngrams: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate retained n-grams by context into a row count `n_rows`, a `total` and the back-off mass `spare`.

    Discounts are summed as exact decimals so that the model does not depend on row order.
    """
    retained_counts = ngrams.selectExpr(
        "context", "count", "CAST(discount AS decimal(8, 7)) AS discount"
    )
    backoff_mass = F.sum("total") - F.sum("count") + F.sum("discount").cast("double")
    contexts = retained_counts.unionByName(totals, allowMissingColumns=True).groupBy(
        "context"
    )
    aggs = (
        F.sum("total").alias("total"),
        backoff_mass.alias("spare"),
        F.count("count").alias("n_rows"),
    )
    return contexts.agg(*aggs).where("n_rows > 0")


def _estimate_discounts(counts_of_counts: DataFrame) -> DataFrame:
    """Estimate each language's three discounts from the number of its n-grams with counts of 1, 2, 3 and 4.

    `counts_of_counts` has (key, count) rows, where the key is the language prefix plus one of those four counts.
    """
    counts_by_key = dict(counts_of_counts.collect())
    rows = []
    for language in {key & (-1 << HASH_BITS) for key in counts_by_key}:
        n = [counts_by_key.get(language + k, 0) for k in (1, 2, 3, 4)]
        discounts = (
            [
                k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]
                for k in (1, 2, 3)
            ]
            if all(n)
            else [0]
        )
        if min(discounts) > 0:
            rows.append((language, discounts))
    return create_summary_table(
        counts_of_counts.sparkSession, rows, "language long, discounts array<double>"
    )
