"""Full-table corpus jobs with their production settings. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.boilerplate import MAX_RATIO, MIN_PAGES, drop_site_boilerplate
from formcast.llm.conversation_repair import (
    compute_repair_edits,
    build_repair_report,
    apply_repair_edits,
)
from formcast.llm.decontamination import find_benchmark_items
from formcast.llm.html_text import extract_text
from formcast.llm.jaccard_join import similarity_classes
from formcast.llm.language_id import fit_language_model, identify_languages
from formcast.llm.markup import extract_text_lines
from formcast.llm.mixing import plan_mix
from formcast.llm.quality import COUNT_COLUMNS, judge_quality
from formcast.llm.ranked_search import search
from formcast.llm.repeated_passages import remove_repeated_passages
from formcast.llm.search_index import build_search_index
from formcast.llm.simhash import drop_near_duplicates, simhash_classes
from formcast.llm.token_counts import count_tokens
from formcast.llm.token_store import fetch_tokens, read_stored_keys, write_token_store
from formcast.llm.tokenizing import TokenizerFile
from formcast.session import resolve_output_dir
from formcast.sources.tables import read_table

N_FOLDS = 5
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
MIX_SETTINGS = {"weights": (3, 1, 2), "total_ratio": 1.5, "max_epochs": 2}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. One of five folds is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = CONTEXT_TOKENS,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each document. Later runs with the same `cache_dir` encode only new texts."""
    cache_dir = resolve_output_dir(spark, "token_counts", cache_dir)
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.read(tokenizer),
        cache_dir,
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "was_cached",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TRAINING_TOKENIZER,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids to a keyed store, then read them back to report offsets and checksums."""
    return store_and_verify(
        read_table(spark, data_dir, "documents"), tokenizer, out_dir
    )


def store_and_verify(
    docs: DataFrame, tokenizer: str = TRAINING_TOKENIZER, out_dir: str | None = None
) -> DataFrame:
    """Write a token store, then fetch each document by key and compute the CRC-32 of its token ids."""
    path = resolve_output_dir(docs.sparkSession, "token_store", out_dir)
    store = write_token_store(docs, TokenizerFile.read(tokenizer), path, END_ID)
    fetched = fetch_tokens(
        read_stored_keys(docs.sparkSession, store), store, packed=True
    )
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "occurrence"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check it against the base rules and its language's perplexity range."""
    quality = judge_quality(read_table(spark, data_dir, "documents"))
    perplexity_cols = (
        "perplexity",
        "unaided_perplexity",
        "min_perplexity",
        "max_perplexity",
    )
    return quality.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *perplexity_cols
    )


def pages_without_boilerplate(
    spark: SparkSession,
    data_dir: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Extract each page's lines, dropping those on more than `max_ratio` and at least `min_pages` of its host's pages."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_text_lines(F.col("html")).alias("text")
    )
    return drop_site_boilerplate(pages, max_ratio, min_pages)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph."""
    components = similarity_classes(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove passages repeated in the corpus and return each document's removal statistics and remaining text.

    The digest is computed over the remaining bytes. In `text`, a partially removed character becomes U+FFFD.
    """
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("has_repeats"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan a data mix of 150% of the corpus size, with at most two epochs per source."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_SETTINGS, seed=seed)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_search(
    spark: SparkSession, data_dir: str, top: int = 50, index_dir: str | None = None
) -> DataFrame:
    """Index all documents and rank them by BM25 for each benchmark item. Set `index_dir` to persist the index."""
    index = build_search_index(read_table(spark, data_dir, "documents"), path=index_dir)
    return search(index, read_table(spark, data_dir, "benchmark"), top)


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate component."""
    components = simhash_classes(read_table(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def documents_without_close_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the full row with the smallest id in each component."""
    return drop_near_duplicates(read_table(spark, data_dir, "documents"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after applying its minimum-cost repair."""
    return apply_repair_edits(
        compute_repair_edits(read_table(spark, data_dir, "conversations"))
    )


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's faults and list the edits in its minimum-cost repair."""
    return build_repair_report(
        compute_repair_edits(read_table(spark, data_dir, "conversations"))
    )
