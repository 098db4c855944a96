"""Remove boilerplate lines repeated across a site's pages, using only native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.markup import trimmed
from formcast.llm.tables import materialize_parquet, text_or_empty
from formcast.operators.lookup import Lookup

# Text on more than 10% of a site's pages is considered template content (Gibson, Punera and Tomkins, 2005).
MAX_RATIO = 0.1
MIN_PAGES = 3

_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?|(?=[\w-]+\.[\w-]))(\[[^\]/]*\]|[^/?#:\s]+)"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without user info, port or trailing dot. Return null if there is none."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def drop_site_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Drop from each (page_id, url, text) row the lines found on more than `max_ratio` of its host's pages.

    Lines are trimmed, compared by 64-bit hash and counted once per page. A line is only dropped if it appears
    on at least `min_pages` pages, so hosts with few pages are unaffected. Blank lines and lines at exactly
    `max_ratio` are kept. Only hashes are shuffled as long as the lookup tables are small enough to broadcast.

    Returns page_id, url, host, text, n_lines and n_dropped for every row. Null text is treated as empty and
    has no lines, but still counts towards its host's page total. Pages without a host are left unchanged.
    Duplicate rows count as separate pages, and pages are never truncated. Extra columns are ignored
    regardless of their names, and empty input returns no rows.
    """
    rows = pages.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        text_or_empty().alias("text"),
    )
    # Materialize first so that the generated page IDs are stable across task retries.
    rows = materialize_parquet(rows.withColumn("page", F.monotonically_increasing_id()))
    lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())

    pages_with_host = rows.filter(F.col("host").isNotNull())
    hashes = F.transform(
        lines, lambda line: F.when(trimmed(line) != "", F.xxhash64(trimmed(line)))
    )
    hashed_pages = materialize_parquet(
        pages_with_host.select("page", "host", hashes.alias("hashes"))
    )
    page_lines = hashed_pages.select(
        "page", "host", F.posexplode("hashes").alias("place", "line_hash")
    ).dropna()
    dropped = Lookup(
        _find_boilerplate_lines(hashed_pages, max_ratio, min_pages)
    ).attach(page_lines, ["host", "line_hash"])
    dropped = dropped.groupBy("page").agg(F.collect_list("place").alias("dropped"))

    rows = Lookup(dropped).attach(rows, ["page"], "left").withColumn("lines", lines)
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return rows.select(
        "page_id",
        "url",
        "host",
        F.coalesce(cleaned_text, "text").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _find_boilerplate_lines(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the (host, line_hash) pairs to drop. Both counts are partially aggregated before the shuffle."""
    host_totals = Lookup(
        hashed_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    lines = hashed_pages.select(
        "host", F.explode(F.array_distinct("hashes")).alias("line_hash")
    ).dropna()
    counts = (
        lines.groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    line_stats = host_totals.attach(counts, ["host"])
    return line_stats.filter(F.col("n_pages") / F.col("host_pages") > max_ratio).select(
        "host", "line_hash"
    )
