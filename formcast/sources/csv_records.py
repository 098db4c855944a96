"""Split large CSV files into records in parallel, even when quoted cells contain line breaks.

Spark reads each multiline file in a single task, since a task cannot tell whether its block starts inside a
quoted cell. Quote parity resolves this: a line break ends a record if and only if an even number of quotes
precedes it. The first pass counts each block's quotes, and the second groups its lines into record fragments.
Only fragments of records that span a block boundary, at most two per block, need merging across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from formcast.operators.lookup import Lookup
from formcast.session import checkpoint_to_parquet

_BLOCK_KEYS = ["file", "start"]
_BLOCK_WINDOW_SQL = "PARTITION BY file ORDER BY start"

# `from_csv` would treat an unquoted U+FFFF as the end of the record.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\x{FFFF}]*+)'
_VALID_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"


def count_quotes(text: Column) -> Column:
    """Count the double quotes in a string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file at `path` exceeds `spark.sql.files.maxPartitionBytes`, without reading its contents."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") > max_partition_bytes)
        .isEmpty()
    )


def split_records(
    spark: SparkSession, path: str, detect_crlf: bool = True
) -> DataFrame | None:
    """Split files into (file, record_no, record) rows. Lines end in LF, or CRLF if detected in a file's first line.

    The header is record 0, and empty lines between records are not counted. Returns None if quote parity is
    unreliable because a quote appears inside an unquoted cell or is never closed.
    """
    fragments = checkpoint_to_parquet(
        _build_record_fragments(_read_lines(spark, path, detect_crlf))
    )
    blocks = fragments.groupBy(*_BLOCK_KEYS).agg(
        F.max("piece").alias("n_records"), F.bool_and("is_sound").alias("all_sound")
    )
    blocks = Lookup(
        blocks.withColumn(
            "n_earlier",
            F.expr(f"sum(n_records) OVER ({_BLOCK_WINDOW_SQL}) - n_records"),
        )
    )
    if not blocks.table.filter("NOT all_sound").isEmpty():
        return None
    numbered_df = blocks.attach(fragments, _BLOCK_KEYS, spread_by=["piece"])
    numbered_df = numbered_df.withColumn(
        "record_no", F.col("n_earlier") + F.col("piece") - 1
    )
    merged_df = (
        numbered_df.filter("is_cut")
        .groupBy("file", "record_no")
        .agg(_concat_ordered_lines("start", "record").alias("record"))
    )
    return (
        numbered_df.filter("NOT is_cut")
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )


def _read_lines(spark: SparkSession, path: str, detect_crlf: bool) -> DataFrame:
    """Read each line with its block keys, an ordering `id`, and flags for starting or ending inside a quoted cell."""
    line = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
        count_quotes(line).alias("n_quotes"),
        line,
    )
    first_ends_in_cr = F.min_by(line.endswith("\r") & F.lit(detect_crlf), "id")
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        F.sum("n_quotes").alias("n_quotes"), first_ends_in_cr.alias("is_crlf")
    )
    blocks = Lookup(
        blocks.selectExpr(
            *_BLOCK_KEYS,
            f"sum(n_quotes) OVER ({_BLOCK_WINDOW_SQL}) - n_quotes AS n_earlier",
            f"first(is_crlf) OVER ({_BLOCK_WINDOW_SQL}) AS is_crlf",
            "sum(n_quotes) OVER (PARTITION BY file) % 2 = 0 AS is_closed",
        )
    )
    # Use twice as many partitions as blocks so that few partitions receive more than one block.
    lines = blocks.attach(lines, _BLOCK_KEYS, spread_by=["value"]).repartition(
        max(1, 2 * blocks.table.count()), *_BLOCK_KEYS
    )
    cumulative_quotes = F.col("n_earlier") + F.sum("n_quotes").over(
        _cumulative_line_window()
    )
    return lines.withColumns(
        {
            "starts_inside": (cumulative_quotes - F.col("n_quotes")) % 2 == 1,
            "ends_inside": cumulative_quotes % 2 == 1,
            "value": F.when(
                F.col("is_crlf"), F.regexp_replace(line, r"\r\z", "")
            ).otherwise(line),
        }
    )


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    """Group each block's lines into record fragments, numbered from 1. Fragment 0 continues an earlier block's record."""
    lines = lines.filter("starts_inside OR value != ''")
    lines = lines.withColumn(
        "piece", F.count_if(~F.col("starts_inside")).over(_cumulative_line_window())
    )
    balanced_line = F.expr(
        """concat(if(starts_inside, '"', ''), value, if(ends_inside, '"', ''))"""
    )
    return lines.groupBy(*_BLOCK_KEYS, "piece").agg(
        _concat_ordered_lines("id", "value").alias("record"),
        ((F.col("piece") == 0) | F.max_by("ends_inside", "id")).alias("is_cut"),
        F.bool_and(
            F.col("is_closed") & balanced_line.rlike(_VALID_RECORD_PATTERN)
        ).alias("is_sound"),
    )


def _cumulative_line_window() -> WindowSpec:
    return (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _concat_ordered_lines(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], "\n"
    )
