"""Detect CSV records and cells that do not match their schema.

In PERMISSIVE mode, Spark reads unparseable cells as null and pads or truncates records of the wrong length, but can
keep the raw text in a corrupt record column. Only those records are split again to identify the invalid cells.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from formcast.functions.csv_text import present_cell, split_cells
from formcast.operators.lookup import Lookup
from formcast.packing import quoted
from formcast.session import checkpoint_to_parquet

CELL_COUNT = "cell_count"
UNREADABLE = "unreadable"
ERRORS_COL = "_csv_faults"

_RECORD, _PLACE = "_csv_record", "_csv_place"
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RECORD}


def make_error_struct(
    column_name: Column, error_type: Column, raw_text: Column
) -> Column:
    """Build a parse error struct. Record-level errors use an empty column name and the full record as `raw_text`."""
    return F.struct(
        column_name.alias("column_name"),
        error_type.alias("problem"),
        raw_text.alias("raw_text"),
    )


def read_with_errors(
    reader: DataFrameReader, path: str, schema: StructType
) -> DataFrame:
    """Read CSV files with `schema`, adding an array of each row's parse errors as `ERRORS_COL`.

    That column depends on all the others, so column pruning does not affect which errors are detected.
    """
    return _add_errors_column(
        reader.options(**_PERMISSIVE_OPTIONS).csv(
            path, _add_corrupt_record_field(schema)
        ),
        schema,
    )


def parse_with_errors(
    records: DataFrame, schema: StructType, options: Mapping
) -> DataFrame:
    """Parse the output of `csv_records.split_records`, collecting errors as in `read_with_errors`."""
    cells = F.from_csv(
        "record",
        _add_corrupt_record_field(schema).toDDL(),
        {**options, **_PERMISSIVE_OPTIONS},
    )
    parsed_df = records.select(
        cells.alias("cells"), F.struct("file", "record_no").alias(_PLACE)
    )
    return _add_errors_column(parsed_df.select("cells.*", _PLACE), schema)


def locate_errors(df: DataFrame) -> DataFrame:
    """Return one row per error from `read_with_errors`: file, record_no, column_name, problem and raw_text.

    `record_no` is 1-based within each file, excluding the header and blank lines. Large files are read in parallel
    blocks, so a record's position in its block is offset by the record counts of the preceding blocks.
    """
    if _PLACE in df.columns:
        return checkpoint_to_parquet(df.select(f"{_PLACE}.*", F.inline(ERRORS_COL)))
    block_cols = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("start")
    records = checkpoint_to_parquet(
        df.select(*block_cols, F.monotonically_increasing_id().alias("id"), ERRORS_COL)
    )
    blocks = records.groupBy("file", "start").agg(
        F.count("*").alias("n_records"), F.max("id").alias("last_id")
    )
    last_record_no = F.sum("n_records").over(
        Window.partitionBy("file").orderBy("start")
    )
    offsets = Lookup(
        blocks.select(
            "file", "start", (last_record_no - F.col("last_id")).alias("shift")
        )
    )
    malformed_df = offsets.attach(
        records.filter(F.size(ERRORS_COL) > 0), ["file", "start"], spread_by=["id"]
    )
    return malformed_df.select(
        "file", (F.col("id") + F.col("shift")).alias("record_no"), F.inline(ERRORS_COL)
    )


def _add_corrupt_record_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add(_RECORD, StringType())


def _add_errors_column(df: DataFrame, schema: StructType) -> DataFrame:
    record = F.regexp_replace(_RECORD, r"\A[\r\n]+|[\r\n]+\z", "")
    cells = split_cells(record)
    is_null = F.expr(
        f"array({', '.join(f'{quoted(name)} IS NULL' for name in schema.names)})"
    )

    def detect_cell_error(cell: Column, index: Column) -> Column:
        parse_failed = is_null[index] & present_cell(cell).isNotNull()
        return F.when(
            parse_failed,
            make_error_struct(F.lit(schema.names)[index], F.lit(UNREADABLE), cell),
        )

    errors = (
        F.when(F.col(_RECORD).isNull(), F.array())
        .when(
            F.size(cells) != len(schema),
            F.array(make_error_struct(F.lit(""), F.lit(CELL_COUNT), record)),
        )
        .otherwise(F.array_compact(F.transform(cells, detect_cell_error)))
    )
    return df.withColumn(ERRORS_COL, errors)
