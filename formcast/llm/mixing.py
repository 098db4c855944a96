"""Weighted mixing of data sources, with an exact token budget per source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.tables import (
    WORD_PATTERN,
    collect_bounded,
    materialize_parquet,
    text_or_empty,
)
from formcast.operators.lookup import Lookup
from formcast.session import get_shuffle_partitions
from formcast.sources.tables import create_summary_table

Source = str | None

# Weights are configuration, so sources are collected to the driver and their budgets are broadcast.
MAX_SOURCES = 100_000


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each target at `max_epochs` times its source's size and redistributing the excess.

    A source without a weight gets a target of 0. If every source is capped, the targets sum to less than `total`.
    """
    if total < 0 or max_epochs < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "weights, the total and the number of epochs cannot be negative"
        )
    source_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_total = Fraction(total)
    remaining_weight = sum(source_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        source_weights, key=lambda source: sizes[source] / source_weights[source]
    ):
        targets[source] = min(
            remaining_total * source_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_total = remaining_total - targets[source]
        remaining_weight = remaining_weight - source_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    total_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many tokens to sample from each (doc_id, text, source) row, summed over all epochs.

    `compute_source_targets` allocates `total_ratio` times the corpus size across the sources. `weights` maps
    sources to weights, or is a sequence that is cycled over the sources in code-point order, nulls last.
    `size` is a document's token count and defaults to its word count.

    Each source contributes as many full epochs as fit its budget (its rounded target). The remainder is
    sampled from its documents in seeded hash order, and the document at the cutoff is truncated. The
    budget is therefore met exactly, and the result is deterministic regardless of partitioning.

    Returns doc_id, source, sort_key, size, source_size, target and taken, one row per input row.
    A null source is treated as a separate source. Null or empty texts and null or negative sizes count as 0.
    Duplicate rows are separate documents. Empty input produces an empty plan. Texts are counted in full,
    regardless of length. Extra columns are ignored, regardless of their names.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    doc_sizes = docs.select(
        "doc_id", *_build_key_columns(seed), size.cast("long").alias("size")
    )
    doc_sizes = materialize_parquet(
        doc_sizes.withColumn("part", F.spark_partition_id())
    )
    budgets = F.broadcast(
        _compute_source_budgets(doc_sizes, weights, total_ratio, max_epochs)
    )
    # Duplicate rows share a sort key, so aggregate them into one group per input partition.
    row_groups = doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    row_groups = row_groups.join(
        budgets, F.col("source").eqNullSafe(F.col("listed_source"))
    )
    # Hashes are uniform, so equal-width ranges are balanced without sampling.
    row_groups = row_groups.withColumn(
        "range", F.expr("shiftrightunsigned(sort_key, 31) * n_ranges DIV 4294967296")
    )

    full_epochs = F.coalesce(F.expr("budget DIV nullif(source_size, 0)"), F.lit(0))
    remaining_budget = (
        F.col("budget") - full_epochs * F.col("source_size") - F.col("tokens_before")
    )
    sampled_tokens = full_epochs * F.col("size") + F.least(
        "size", F.greatest(remaining_budget, F.lit(0))
    )
    columns = ["doc_id", "source", "sort_key", "size", "source_size", "target"]
    return _explode_row_groups(_with_tokens_before(row_groups)).select(
        *columns, sampled_tokens.alias("taken")
    )


def mix_documents(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    total_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to `plan_mix`, counting words as tokens and preserving the columns of `docs`.

    A document appears once per epoch that samples it. The document at a source's cutoff is truncated after its
    last sampled word, and `n_chars` is updated if that column exists. Documents without words are dropped.

    The plan reduces to one cutoff per source, so all other documents are replicated or dropped within
    their partitions, and their texts are never shuffled.
    """
    plan = plan_mix(docs, weights, total_ratio, max_epochs, seed).filter("size > 0")
    plan = materialize_parquet(
        plan.select("doc_id", "source", "sort_key", "size", "taken")
    )
    # The cutoff is the first sort key that the final, partial epoch does not include in full.
    cutoff = F.min(F.struct(F.expr("taken DIV size AS epochs"), "sort_key")).alias(
        "cut"
    )
    cutoffs = F.broadcast(
        plan.groupBy(F.col("source").alias("listed_source")).agg(cutoff)
    )
    rows = docs.filter(text_or_empty().rlike(WORD_PATTERN)).select(
        F.struct("*").alias("row"), "doc_id", *_build_key_columns(seed)
    )
    rows, plan = (
        df.join(cutoffs, F.col("source").eqNullSafe(F.col("listed_source")))
        for df in (rows, plan)
    )

    is_at_cutoff = F.col("sort_key") == F.col("cut.sort_key")
    n_epochs = (
        F.col("cut.epochs") + (F.col("sort_key") < F.col("cut.sort_key")).cast("long")
    ).cast("int")
    full_docs = (
        rows.filter(~is_at_cutoff)
        .select("row", F.explode(F.array_repeat(F.lit(0), n_epochs)))
        .select("row")
    )
    return full_docs.union(
        _apply_mix_plan(rows.filter(is_at_cutoff), plan.filter(is_at_cutoff))
    ).select("row.*")


def _apply_mix_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each `row` once per planned epoch, truncating its text after the last sampled word."""
    epochs = F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) DIV size"))).alias(
        "epoch"
    )
    epoch_plan = plan.filter("taken > 0").select(_row_key(), "size", "taken", epochs)
    epoch_plan = epoch_plan.withColumn(
        "n_words", F.least("size", F.expr("taken - epoch * size"))
    )
    sampled = Lookup(rows.select(_row_key(), "row").dropDuplicates(["key"])).attach(
        epoch_plan, ["key"]
    )

    text_parts = F.split(
        "row.text", F.lit(WORD_PATTERN), (F.col("n_words") + 1).cast("int")
    )
    n_chars = F.length("row.text") - F.length(F.element_at(text_parts, -1))
    truncated = F.col("row").withField("text", F.left("row.text", n_chars))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        truncated = truncated.withField(
            "n_chars", n_chars.cast(row_schema["n_chars"].dataType)
        )
    return sampled.select(
        F.when(F.col("n_words") < F.col("size"), truncated)
        .otherwise(F.col("row"))
        .alias("row")
    )


def _build_key_columns(seed: int) -> list[Column]:
    source = F.col("source").cast("string")
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", source, text_or_empty()), 1
    )
    return [source.alias("source"), sort_key.alias("sort_key")]


def _row_key() -> Column:
    return F.struct("sort_key", "doc_id").alias("key")


def _sort_sources(sources: Iterable[Source]) -> list[Source]:
    return sorted(sources, key=lambda source: (source is None, source))


def _compute_source_budgets(
    doc_sizes: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    total_ratio: float,
    max_epochs: float,
) -> DataFrame:
    """Return one budget row per source. A source of n documents gets about sqrt(n) ranges, keeping both prefix sums short."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size"), F.ceil(F.sqrt(F.count("*")))
    )
    totals = collect_bounded(totals, MAX_SOURCES, "sources")
    sizes = {source: size for source, size, _ in totals}
    if not isinstance(weights, Mapping):
        weights = dict(zip(_sort_sources(sizes), cycle(weights)))
    targets = compute_source_targets(
        sizes, weights, Fraction(total_ratio) * sum(sizes.values()), max_epochs
    )
    rows = [
        (
            source_number,
            source,
            size,
            n_ranges,
            float(targets[source]),
            round(targets[source]),
        )
        for source_number, (source, size, n_ranges) in enumerate(totals)
    ]
    schema = "source_number int, listed_source string, source_size long, n_ranges long, target double, budget long"
    return create_summary_table(doc_sizes.sparkSession, rows, schema)


def _with_tokens_before(row_groups: DataFrame) -> DataFrame:
    """Add each source's exclusive prefix sum of tokens in key order, computed across ranges and then within each."""
    keys = ["source_number", "range"]
    tokens = F.col("size") * F.col("n_rows")
    source_window = Window.partitionBy("source_number").orderBy("range")
    range_offsets = row_groups.groupBy(*keys).agg(F.sum(tokens).alias("range_size"))
    range_offsets = range_offsets.select(
        *keys,
        (F.sum("range_size").over(source_window) - F.col("range_size")).alias(
            "range_start"
        ),
    )
    range_window = Window.partitionBy(*keys).orderBy(
        "sort_key", "doc_id", "size", "part"
    )
    tokens_before = (
        F.col("range_start")
        + F.sum(tokens).over(range_window.rowsBetween(Window.unboundedPreceding, 0))
        - tokens
    )
    return row_groups.join(range_offsets.hint("merge"), keys).withColumn(
        "tokens_before", tokens_before
    )


def _explode_row_groups(row_groups: DataFrame) -> DataFrame:
    """Repartition the groups of duplicates and explode them into rows, each with its own `tokens_before`."""
    rows = row_groups.repartition(
        get_shuffle_partitions(row_groups.sparkSession), "sort_key", "part"
    )
    rows = rows.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1))
    )
    return rows.withColumn("tokens_before", F.expr("tokens_before + repeat * size"))
