"""Cached token counting, so that each text is encoded only once per tokenizer version."""

from __future__ import annotations

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.arrays import iter_chunks
from formcast.llm.tables import (
    count_by_digest,
    text_digest,
    deduplicate_by_digest,
    materialize_parquet,
    text_or_empty,
)
from formcast.llm.tokenizing import TokenizerFile
from formcast.operators.lookup import Lookup
from formcast.sources.folders import make_folder

log = logging.getLogger(__name__)

CACHE_SCHEMA = "digest binary, n_tokens long"


def unify_line_ends(text: Column) -> Column:
    """Normalize CRLF and CR line endings to LF. Can be passed to `count_tokens` as its normalizer."""
    return F.regexp_replace(text, "\r\n?", "\n")


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and was_cached for each (doc_id, text) row.

    The cache is keyed by the digest of the normalized text and the tokenizer version. Only distinct
    uncached texts are encoded, and their counts are appended to the cache. Normalization treats null as
    empty, replaces invalid UTF-8, and then applies `normalize`; both counts refer to the normalized text.

    Null and empty texts have 0 tokens, long texts are not truncated, and duplicate rows or ids are
    preserved. Concurrent runs that share a cache may append the same count twice, which is harmless.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    spark = docs.sparkSession
    text = F.make_valid_utf8(text_or_empty())
    text = F.coalesce(normalize(text), F.lit("")) if normalize else text
    texts = docs.select("doc_id", text.alias("text")).withColumn(
        "digest", text_digest(F.col("text"))
    )
    doc_digests = materialize_parquet(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")
        )
    )

    cache_results = materialize_parquet(
        count_by_digest(doc_digests).join(
            read_cached_counts(spark, tokenizer, cache_dir).hint("merge"),
            "digest",
            "left",
        )
    )
    n_texts, n_hits = cache_results.agg(F.count("*"), F.count("n_tokens")).first()
    log.info("the cache has %d of %d distinct texts", n_hits, n_texts)
    if n_hits < n_texts:
        cache_misses = _get_uncached_texts(
            texts.select("digest", "text"), cache_results, any_hits=n_hits > 0
        )
        _compute_token_counts(cache_misses, tokenizer).write.mode("append").parquet(
            _cache_path(tokenizer, cache_dir)
        )

    counts = cache_results.select(
        "digest", F.col("n_tokens").isNotNull().alias("was_cached")
    )
    counts = counts.join(
        read_cached_counts(spark, tokenizer, cache_dir).hint("merge"), "digest"
    )
    return (
        Lookup(counts)
        .attach(doc_digests, ["digest"])
        .select("doc_id", "n_bytes", "n_tokens", "was_cached")
    )


def read_cached_counts(
    spark: SparkSession, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Read the cached (digest, n_tokens) rows for a tokenizer version, deduplicated by digest."""
    cache_path = _cache_path(tokenizer, cache_dir)
    make_folder(spark, cache_path)
    return (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_path).dropDuplicates(["digest"])
    )


def _cache_path(tokenizer: TokenizerFile, cache_dir: str) -> str:
    return f"{cache_dir}/tokenizer_version={tokenizer.version}"


def _get_uncached_texts(
    texts: DataFrame, wanted: DataFrame, any_hits: bool
) -> DataFrame:
    if not any_hits:
        return deduplicate_by_digest(texts, wanted)
    uncached_digests = Lookup(wanted.filter("n_tokens IS NULL").select("digest"))
    return uncached_digests.keep(
        texts.groupBy("digest").agg(F.first("text").alias("text")), ["digest"]
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition_tokens(batches):
        encode = None
        for chunk in iter_chunks(batches):
            encode = encode or tokenizer.encoder()
            yield pa.record_batch(
                {"digest": chunk["digest"], "n_tokens": encode(chunk["text"]).lengths}
            )

    return texts.mapInArrow(count_partition_tokens, CACHE_SCHEMA)
