"""DataFrame helpers shared by the corpus operators. They shuffle digests instead of full texts wherever possible."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formcast.operators.lookup import MAX_HOT_KEYS, ROWS_PER_PART, Lookup
from formcast.session import resolve_output_dir, settings_changed
from formcast.sources.folders import qualified, remove_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16

# Once a result is written to the shared directory, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_WORKING_TABLES: ContextVar[list[str]] = ContextVar("working_tables")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash.

    The result is non-nullable, because otherwise a join on it would hash every text again just for the null check.
    """
    return F.coalesce(
        F.substring(F.unhex(F.sha2(text, 256)), 1, DIGEST_BYTES), F.lit(b"")
    )


def with_digest(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns, followed by `text` (with null replaced by an empty string) and its `digest`."""
    return docs.select(
        *columns,
        text_or_empty().alias("text"),
        text_digest(text_or_empty()).alias("digest"),
    )


def new_working_path(spark: SparkSession) -> str:
    """Return a new path in the shared directory, which tasks can also access. An enclosing `tidy` step deletes it."""
    path = qualified(spark, resolve_output_dir(spark, "corpus"))
    _WORKING_TABLES.get([]).append(path)
    return path


def materialize_parquet(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed once. `path` defaults to `new_working_path`."""
    spark = df.sparkSession
    path = path or new_working_path(spark)
    with settings_changed(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written to working paths inside a `with` block, once the block completes successfully."""
    token = _WORKING_TABLES.set(working_paths := [])
    try:
        yield
    finally:
        _WORKING_TABLES.reset(token)
    for path in working_paths:
        remove_folder(spark, path)


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate working tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ).sparkSession
        path = new_working_path(spark)
        with working_tables(spark):
            return materialize_parquet(step(*args, **kwargs), path)

    return wrapper


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a summary table to the driver. Raises ValueError, without collecting it all, if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def deduplicate_by_digest(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Keep one row per `digest`. The result is safe to read multiple times.

    If the duplicated digests are few enough to broadcast, only their rows are shuffled. In either case, each task
    deduplicates locally first. Pass `count_by_digest(df)` as `counts` if it has already been computed.
    """
    duplicate_lookup = Lookup(
        (count_by_digest(df) if counts is None else counts)
        .filter("n_copies > 1")
        .select("digest")
    )
    if not duplicate_lookup.is_small:
        return materialize_parquet(df.dropDuplicates(["digest"]))
    digests = F.broadcast(duplicate_lookup.table)
    deduplicated = materialize_parquet(
        df.join(digests, "digest", "left_semi").dropDuplicates(["digest"])
    )
    return df.join(digests, "digest", "left_anti").unionByName(deduplicated)


def count_by_digest(df: DataFrame) -> DataFrame:
    """Return the row count for each `digest` as `n_copies`."""
    return df.groupBy("digest").agg(F.count("*").alias("n_copies"))


def salted_join_by_counts(
    df: DataFrame, counts: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Inner-join `df` to `counts`, a materialized table with one row per join key and its match count in `n_rows`.

    To handle skew, rows with a hot key are salted by `spread_by`, and that key's `counts` row is replicated per salt.
    """
    hot_keys = (
        counts.filter(F.col("n_rows") > ROWS_PER_PART)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.select(key, F.ceil(F.col("n_rows") / ROWS_PER_PART).alias("n_parts"))
    )
    n_salts = F.coalesce("n_parts", F.lit(1))
    df, counts = (
        side.join(salt_counts, key, "left").withColumn("part", salt).drop("n_parts")
        for side, salt in (
            (df, F.pmod(spread_by, n_salts)),
            (counts, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )
    )
    return df.join(counts.hint("merge"), [key, "part"]).drop("part")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` to `rejected` on all its columns. The join is null-safe, and `digest` is computed from the text.

    If `rejected` is too large to broadcast, large groups of duplicates are salted by doc_id to spread them over tasks.
    """
    key_columns = [
        text_digest(text_or_empty()).alias(name) if name == "digest" else F.col(name)
        for name in rejected.columns
    ]
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct(*key_columns).alias("key"), "doc_id"
    )
    rejected_keys = Lookup(rejected.select(F.struct("*").alias("key")))
    return rejected_keys.attach(
        keyed_docs, ["key"], "left_anti", spread_by=["doc_id"]
    ).select("row.*")
