"""Detect benchmark items in documents by MinHash containment search, using only native Spark functions.

An item of 30 shingles inside a document of 20,000 has a Jaccard similarity near zero, so fixed-length
signatures would miss it. Instead, the signature length scales with the set size:

1. Items are partitioned by shingle count, in powers of two. An item's signature is its k smallest
   hashes, with k determined by the partition's upper bound.
2. A document's size determines which partitions' items it could contain, and its signature is all of its
   hashes up to the largest in any of those items' signatures. Longer documents thus have longer signatures.
3. A document that contains an item is missing at most m of its shingles, and so at most m of the k hashes.
   Pairs with fewer than k - m matching hashes are pruned, with no false negatives.
4. The remaining candidate pairs are verified against the actual shingles.

Items with fewer words than a shingle are partitioned separately and searched with shingles of their own width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from formcast.llm.tables import (
    text_digest,
    with_digest,
    materialize_parquet,
    tidy,
    exclude_documents,
)
from formcast.operators.lookup import Lookup

# Signature hashes beyond the maximum that may be missing, so that one common phrase does not create a candidate.
_EXTRA_HASHES = 2
# Unicode blocks of scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[\x00-\x{{0DFF}}[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"
_NO_HASH = -(2**63)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, min_percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Find the (item_id, text) benchmark items contained in each (doc_id, text) document.

    An item matches if the document contains at least `min_percent` of its shingles. Text is tokenized into
    lowercase runs of letters and digits, so matching ignores case, punctuation and spacing. In scripts
    without spaces between words, each character counts as a word. An item with fewer words than a shingle
    matches if all of its words appear consecutively in the document.

    Returns doc_id, contaminated, item_ids (ascending) and containment (the maximum across matched items,
    or 0) for every row, including duplicates. Null texts and texts without words match nothing. Items are
    identified by ID and text, and an item without an ID is reported as null. Texts are never truncated.
    Extra columns are ignored regardless of their names. Empty `docs` returns no rows, and empty `items`
    produces no matches.
    """
    matches = Lookup(_find_contaminated_texts(docs, items, min_percent, shingle_words))
    return matches.attach(
        with_digest(docs, "doc_id").drop("text"), ["digest"], "left"
    ).select(
        "doc_id",
        F.col("containment").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, min_percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Drop the documents that `find_benchmark_items` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs,
        _find_contaminated_texts(docs, items, min_percent, shingle_words).select(
            "digest"
        ),
    )


@tidy
def _find_contaminated_texts(
    docs: DataFrame, items: DataFrame, min_percent: int, width: int
) -> DataFrame:
    """Return the digest, item_ids and containment of each distinct text that contains a benchmark item."""
    if not 0 < min_percent <= 100 or width < 1:
        raise ValueError("min_percent must lie in 1 to 100, and a shingle needs a word")
    item_sets = materialize_parquet(_build_item_sets(items, min_percent, width))
    texts = with_digest(docs)
    partitions = item_sets.groupBy("width", "upper_bound").agg(
        F.min("min_shared"), F.max(F.array_max("signature"))
    )
    partitions = partitions.collect()
    widths = sorted({partition.width for partition in partitions}) or [width]
    hashes = reduce(
        DataFrame.unionByName,
        [_compute_signatures(texts, partitions, w) for w in widths],
    )
    candidates = materialize_parquet(_find_candidate_pairs(hashes, item_sets))

    candidate_texts = Lookup(candidates.select("digest").distinct())
    candidate_texts = candidate_texts.keep(
        texts.groupBy("digest").agg(F.first("text").alias("text")), ["digest"]
    )
    shingles = [
        _explode_shingle_positions(candidate_texts, ["digest"], w).select(
            "digest", _build_shingle(w).alias("shingle")
        )
        for w in widths
    ]
    shingles = reduce(DataFrame.unionByName, shingles)
    item_shingles = Lookup(
        item_sets.select(F.explode("shingles").alias("shingle"), "item")
    )
    shared = item_shingles.attach(shingles, ["shingle"]).join(
        candidates.hint("merge"), ["digest", "item"], "left_semi"
    )
    shared = shared.groupBy("digest", "item").agg(
        F.count_distinct("shingle").alias("n_shared")
    )
    verified = Lookup(item_sets.select("item", "item_id", "size")).attach(
        shared, ["item"]
    )
    verified = verified.filter(100 * F.col("n_shared") >= min_percent * F.col("size"))
    item_ids = F.transform(
        F.sort_array(F.collect_set(F.struct("item_id"))), lambda item: item["item_id"]
    )
    return verified.groupBy("digest").agg(
        item_ids.alias("item_ids"), F.expr("max(n_shared / size) AS containment")
    )


def _build_item_sets(items: DataFrame, min_percent: int, width: int) -> DataFrame:
    """Compute each item's shingle set, size, partition and signature, and how many hashes a candidate must match."""
    keyed_items = with_digest(items, "item_id").withColumn(
        "item", text_digest(F.to_json(F.struct("item_id", "digest")))
    )
    shingles = _explode_shingle_positions(keyed_items, ["item", "item_id"], width)
    shingles = shingles.withColumn("width", F.least(F.size("words"), F.lit(width)))
    shingles = shingles.select(
        "item",
        "item_id",
        "width",
        _build_shingle(width).alias("shingle"),
        _hash_shingle(width).alias("hash"),
    )
    item_sets = shingles.distinct().groupBy("item", "item_id", "width")
    item_sets = item_sets.agg(
        F.collect_list("shingle").alias("shingles"),
        F.sort_array(F.collect_list("hash")).alias("hashes"),
    )
    item_sets = item_sets.withColumn("size", F.size("shingles").cast("long"))
    item_sets = item_sets.withColumn(
        "upper_bound", F.pow(2, F.ceil(F.log2("size"))).cast("long")
    )

    def get_max_missing(size_column: str) -> Column:
        return F.expr(f"{size_column} * {100 - min_percent} DIV 100")

    signature = F.array_distinct(
        F.slice(
            "hashes", 1, (get_max_missing("upper_bound") + _EXTRA_HASHES).cast("int")
        )
    )
    return item_sets.withColumns(
        {
            "signature": signature,
            "min_agreeing": F.size(signature) - get_max_missing("size"),
            "min_shared": F.col("size") - get_max_missing("size"),
        }
    ).drop("hashes")


def _compute_signatures(
    texts: DataFrame, partitions: list[Row], width: int
) -> DataFrame:
    """Compute text signatures as (digest, hash) rows for the item partitions with the given shingle width."""
    bounds = [
        (min_shared, max_hash)
        for item_width, _, min_shared, max_hash in partitions
        if item_width == width
    ]
    thresholds = [
        F.when(F.col("n_places") >= min_shared, F.lit(max_hash))
        for min_shared, max_hash in bounds
    ]
    hashes = _explode_shingle_positions(texts, ["digest"], width).select(
        "digest", "n_places", _hash_shingle(width).alias("hash")
    )
    return hashes.filter(
        F.col("hash") <= F.greatest(F.lit(_NO_HASH), F.lit(None), *thresholds)
    ).drop("n_places")


def _find_candidate_pairs(hashes: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Return the (digest, item) pairs whose signatures share at least `min_agreeing` hashes."""
    signatures = Lookup(
        item_sets.select(F.explode("signature").alias("hash"), "item", "min_agreeing")
    )
    if not signatures.is_small:
        # Deduplicate before the shuffle join: hashes from duplicate texts would skew the same partitions.
        hashes = materialize_parquet(hashes.distinct())
    pairs = signatures.attach(hashes, ["hash"]).groupBy(
        "digest", "item", "min_agreeing"
    )
    pairs = pairs.agg(F.count_distinct("hash").alias("n_agreeing"))
    return pairs.filter("n_agreeing >= min_agreeing").select("digest", "item")


def _explode_shingle_positions(
    texts: DataFrame, keys: list[str], width: int
) -> DataFrame:
    """Return one row per shingle with the keys, `words`, shingle count (`n_places`) and start index (`place`).

    Unlike a higher-order array function, explode supports code generation, and a text's rows share one word array.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    # Emit the words from a generator so that tokenization runs once, however many expressions reference them.
    rows = texts.select(*keys, F.explode_outer(F.array(words)).alias("words")).filter(
        F.size("words") > 0
    )
    rows = rows.withColumn(
        "n_places", F.greatest(F.size("words") - width + 1, F.lit(1))
    )
    return rows.withColumn(
        "place", F.explode_outer(F.sequence(F.lit(0), F.col("n_places") - 1))
    )


def _get_shingle_words(width: int) -> list[Column]:
    return [F.get("words", F.col("place") + offset) for offset in range(width)]


def _hash_shingle(width: int) -> Column:
    return F.xxhash64(*_get_shingle_words(width))


def _build_shingle(width: int) -> Column:
    return F.concat_ws(" ", *_get_shingle_words(width))
