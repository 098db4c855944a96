"""Locate the lines and cells in downloaded files that the loaders reject or silently coerce to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.csv_text import all_lines, present_cell, split_cells
from formcast.functions.numbers import coerce_integer, coerce_numeric
from formcast.sources.box_score_layout import BOX_SCORE_METRICS
from formcast.sources.csv_faults import CELL_COUNT, UNREADABLE, make_error_struct
from formcast.sources.downloads import (
    SCHEDULE_LAYOUT,
    STATS_LAYOUT,
    DatasetLayout,
    find_header_index,
    repartition_fixed,
)

NO_HEADER = "no_header"
REPEATED_HEADER = "repeated_header"
MISSING_KEY = "missing_key"


def find_download_errors(
    files: DataFrame, metrics: Sequence[str] = BOX_SCORE_METRICS
) -> DataFrame:
    """Return one row per error in the schedule and statistics files, including lines superseded by a later download.

    `line_no` is 1-based and counts empty lines, so it matches an editor's line numbers. A missing header, a repeated
    header and a wrong cell count are line-level errors. In all other lines, each column the loader uses is checked for
    a missing key or an unparseable value. `line_rejected` indicates whether the loader rejects the line.
    """
    stats_layout = STATS_LAYOUT._replace(
        readers={**STATS_LAYOUT.readers, **dict.fromkeys(metrics, coerce_numeric)}
    )
    return _find_dataset_errors(files, SCHEDULE_LAYOUT).unionByName(
        _find_dataset_errors(files, stats_layout)
    )


def _find_dataset_errors(files: DataFrame, layout: DatasetLayout) -> DataFrame:
    def make_line_error(error_type: str) -> Column:
        return F.array(make_error_struct(F.lit(""), F.lit(error_type), F.col("line")))

    errors = (
        F.when(F.col("line").isNull(), make_line_error(NO_HEADER))
        .when(F.col("repeats_header"), make_line_error(REPEATED_HEADER))
        .when(F.size("cells") != F.col("width"), make_line_error(CELL_COUNT))
        .otherwise(_find_cell_errors(layout))
    )
    is_fatal = F.exists(
        "faults", lambda error: error["column_name"].isin("", *layout.required)
    )
    lines = _number_data_lines(files.filter(F.col("dataset") == layout.dataset), layout)
    lines = lines.withColumn("cells", split_cells(F.col("line"))).withColumn(
        "faults", errors
    )
    # A non-outer explode would push down a non-empty filter, which would validate every line twice.
    errors_df = lines.withColumn(
        "line_rejected", F.col("line").isNotNull() & is_fatal
    ).select("file_id", "dataset", "line_no", F.inline_outer("faults"), "line_rejected")
    return errors_df.filter(F.col("problem").isNotNull())


def _get_header_aliases(layout: DatasetLayout) -> list[tuple[str, str, list[str]]]:
    """Return (alias, column, higher-priority aliases) for every accepted header name."""
    return [
        (alias, column, layout.names_of(column)[:index])
        for column in layout.readers
        for index, alias in enumerate(layout.names_of(column))
    ]


def _number_data_lines(files: DataFrame, layout: DatasetLayout) -> DataFrame:
    """Number the non-empty data lines and add header indices as `slots`. A headerless file yields one null line."""
    header_indices = [
        (
            F.when(
                find_header_index(*map(F.lit, preferred)).isNull(),
                find_header_index(F.lit(alias)),
            )
            if preferred
            else find_header_index(F.lit(alias))
        )
        for alias, _, preferred in _get_header_aliases(layout)
    ]
    split_df = files.withColumn("lines", all_lines(F.coalesce("body", F.lit(""))))
    split_df = split_df.withColumn("header_line", F.get(F.array_remove("lines", ""), 0))
    with_header = split_df.withColumn(
        "header", split_cells(F.col("header_line"))
    ).select(
        "file_id",
        "dataset",
        "lines",
        "header_line",
        F.array_position("lines", F.col("header_line")).alias("header_no"),
        F.size("header").alias("width"),
        F.array(*header_indices).alias("slots"),
    )
    lines = with_header.select(
        "*", F.posexplode_outer("lines").alias("place", "text")
    ).drop("lines")
    has_header = F.col("header_no").isNotNull()
    line_no = F.col("place") + 1
    is_data = (line_no > F.col("header_no")) & (F.col("text") != "")
    lines = lines.filter(F.when(has_header, is_data).otherwise(line_no == 1)).select(
        "file_id",
        "dataset",
        "width",
        "slots",
        F.when(has_header, line_no).otherwise(0).alias("line_no"),
        F.when(has_header, F.col("text")).alias("line"),
        (F.col("text") == F.col("header_line")).alias("repeats_header"),
    )
    return repartition_fixed(lines, "file_id", "line_no")


def _find_cell_errors(layout: DatasetLayout) -> Column:
    aliases, columns, _ = zip(*_get_header_aliases(layout))
    is_required = F.lit([column in layout.required for column in columns])

    def validate_cell(cell: Column, index: Column) -> Column:
        error_type = F.when(
            present_cell(cell).isNull(), F.when(is_required[index], MISSING_KEY)
        )
        for parser in (coerce_integer, coerce_numeric):
            uses_parser = F.lit(
                [layout.readers[column] is parser for column in columns]
            )
            error_type = error_type.when(
                uses_parser[index] & parser(cell).isNull(), UNREADABLE
            )
        return make_error_struct(F.lit(list(aliases))[index], error_type, cell)

    used_cells = F.transform("slots", lambda header_index: F.get("cells", header_index))
    return F.filter(
        F.transform(used_cells, validate_cell),
        lambda error: error["problem"].isNotNull(),
    )
