"""Read and write CSV tables with headers, preserving column types and exact string values."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formcast.functions.csv_text import split_cells
from formcast.packing import quoted
from formcast.session import resolve_output_dir
from formcast.sources.csv_faults import (
    ERRORS_COL,
    locate_errors,
    parse_with_errors,
    read_with_errors,
)
from formcast.sources.csv_records import count_quotes, has_large_file, split_records
from formcast.sources.folders import read_json, make_overwrite_writer, write_text

log = logging.getLogger(__name__)

ERROR_POLICIES = ("null", "drop", "fail")

# This many computed numeric values take about 0.5 GB as plain text, and a quarter of that with gzip.
MAX_UNCOMPRESSED_CELLS = 50_000_000
# Gzip files are not splittable, so each is read by a single task.
CELLS_PER_COMPRESSED_FILE = 5_000_000

_SCHEMA_FILE = "_schema.json"
_LINE_BREAK = "[\r\n]"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An explicit line separator preserves carriage returns inside quoted strings.
_WRITE_DIALECT = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Spark reads a quoted empty string as null unless `nullValue` is set to a distinct sentinel.
_NULL_SENTINEL = "\0null\0"

# Recognize other tools' null and infinity markers so that numeric columns are not inferred as strings.
_EXTERNAL_VALUE_OPTIONS = {
    "nullValue": "NA",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def write_csv_table(df: DataFrame, path: str, n_rows: int = 0) -> None:
    """Write `df` as a directory of CSV files, overwriting any existing output.

    A sidecar file stores the schema, so readers can skip inference, and whether any string contains a
    line break. Files are gzipped if `n_rows` times the column count exceeds `MAX_UNCOMPRESSED_CELLS`.
    """
    string_cols = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    observation = Observation()
    df = df.observe(
        observation,
        F.count_if(F.concat_ws("", *string_cols).rlike(_LINE_BREAK)).alias("n_broken"),
    )
    writer = make_overwrite_writer(df, path).options(**_WRITE_DIALECT)
    if n_rows * len(df.columns) > MAX_UNCOMPRESSED_CELLS:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
        writer = writer.option(
            "maxRecordsPerFile", CELLS_PER_COMPRESSED_FILE // len(df.columns)
        )
    writer.csv(path)
    has_line_breaks = observation.get.get("n_broken") or re.search(
        _LINE_BREAK, "".join(df.columns)
    )
    # Without multiline mode, a single-column row with a blank value would be skipped as a blank line.
    metadata = {
        **df.schema.jsonValue(),
        "multi_line": bool(has_line_breaks) or len(df.columns) == 1,
    }
    write_text(df.sparkSession, f"{path}/{_SCHEMA_FILE}", json.dumps(metadata))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
    on_fault: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files that share the same header. Empty cells are read as null.

    Uses `schema` if given, then the schema saved by `write_csv_table`, and otherwise infers one. Large files are
    read in parallel. If quoted cells contain line breaks, this requires a shuffle, and a stray quote prevents it.
    `multi_line` specifies whether they do; if omitted for external files, it is detected with a quick scan.

    Parse errors (see `csv_faults`) are always logged and written to `quarantine`, which defaults to a new
    path under the checkpoint directory. `on_fault` sets the error policy: 'null' (the default) keeps the rest of
    the record, 'drop' drops the record, and 'fail' raises a ValueError. A table from `write_csv_table` read without
    `schema`, `on_fault` or `quarantine` skips upfront validation; queries fail when they hit a malformed record.
    """
    if on_fault not in (None, *ERROR_POLICIES):
        raise ValueError(f"on_fault must be one of: {', '.join(ERROR_POLICIES)}")
    source = _open_csv_source(spark, path, schema, multi_line)
    if source.is_own and not (schema or on_fault or quarantine):
        return source.trusted_rows()
    df = source.rows_with_faults()
    error_message = _quarantine_errors(locate_errors(df), path, quarantine)
    if error_message and on_fault == "fail":
        raise ValueError(error_message)
    if error_message:
        log.warning(error_message)
        df = df.filter(F.size(ERRORS_COL) == 0) if on_fault == "drop" else df
    return df.selectExpr(*map(quoted, source.types.names))


def csv_faults(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Return the 'cell_count' and 'unreadable' parse errors that `read_csv_table` would encounter.

    The columns are file, record_no, column_name, problem and raw_text. Missing-value markers are not errors.
    """
    return locate_errors(
        _open_csv_source(spark, path, schema, multi_line).rows_with_faults()
    )


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, so that every missing value is written as an empty cell."""
    missing_by_dtype = {"string": "", "double": float("nan"), "float": float("nan")}
    return df.withColumns(
        {
            name: F.nullif(F.col(quoted(name)), F.lit(missing_by_dtype[dtype]))
            for name, dtype in df.dtypes
            if dtype in missing_by_dtype
        }
    )


@dataclass(frozen=True)
class _CsvSource:
    """CSV files with their reader options and schema. `records` holds pre-split records for files Spark cannot split."""

    spark: SparkSession
    path: str
    options: Mapping
    multi_line: bool
    records: DataFrame | None
    types: StructType | None = None
    is_own: bool = False

    def reader(self) -> DataFrameReader:
        return self.spark.read.options(**self.options, multiLine=self.multi_line)

    def trusted_rows(self) -> DataFrame:
        if self.records is None:
            return self.reader().csv(self.path, self.types, mode="FAILFAST")
        cells = F.from_csv(
            "record", self.types.toDDL(), {**self.options, "mode": "FAILFAST"}
        )
        return (
            self.records.filter("record_no > 0")
            .select(cells.alias("cells"))
            .select("cells.*")
        )

    def rows_with_faults(self) -> DataFrame:
        if self.records is None:
            return read_with_errors(self.reader(), self.path, self.types)
        return parse_with_errors(
            self.records.filter("record_no > 0"), self.types, self.options
        )

    def inferred_types(self) -> StructType:
        if self.records is None:
            return _cast_empty_columns_to_numeric(
                self.reader().csv(self.path, inferSchema=True)
            ).schema
        column_names = self.reader().csv(self.path).columns
        # Spark infers the column count from the first record. Only the JVM reader accepts a Dataset of CSV strings.
        placeholder_df = self.spark.range(1, numPartitions=1).select(
            F.lit(",".join(["NA"] * len(column_names))).alias("record")
        )
        records_df = placeholder_df.unionByName(
            self.records.filter("record_no > 0").select("record")
        )
        java_dataset = getattr(records_df._jdf, "as")(
            self.spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        reader = self.spark.read.options(
            **{**self.options, "header": False, "inferSchema": True}
        )
        return _cast_empty_columns_to_numeric(
            DataFrame(reader._jreader.csv(java_dataset), self.spark).toDF(*column_names)
        ).schema


def _open_csv_source(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    multi_line: bool | None,
) -> _CsvSource:
    metadata = read_json(spark, f"{path}/{_SCHEMA_FILE}")
    if multi_line is None:
        multi_line = (
            metadata["multi_line"]
            if "multi_line" in metadata
            else _has_unclosed_quotes(spark, path)
        )
    records = (
        split_records(spark, path, not metadata)
        if multi_line and has_large_file(spark, path)
        else None
    )
    explicit_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if metadata:
        options = {**_WRITE_DIALECT, "nullValue": _NULL_SENTINEL}
        return _CsvSource(
            spark,
            path,
            options,
            multi_line,
            records,
            explicit_schema or StructType.fromJson(metadata),
            is_own=True,
        )
    if explicit_schema:
        if records is not None:
            _require_header(records, explicit_schema.names)
        return _CsvSource(
            spark,
            path,
            {**_DIALECT, "enforceSchema": False},
            multi_line,
            records,
            explicit_schema,
        )
    source = _CsvSource(
        spark, path, {**_DIALECT, **_EXTERNAL_VALUE_OPTIONS}, multi_line, records
    )
    return replace(source, types=source.inferred_types())


def _require_header(records: DataFrame, expected_cols: Sequence[str]) -> None:
    is_mismatch = split_cells(F.lower("record")) != F.lit(
        [name.lower() for name in expected_cols]
    )
    if invalid_header := records.filter(
        (F.col("record_no") == 0) & is_mismatch
    ).first():
        raise ValueError(
            f"the header of {invalid_header.file} does not name the columns {', '.join(expected_cols)}"
        )


def _quarantine_errors(
    errors_df: DataFrame, path: str, folder: str | None
) -> str | None:
    """Quarantine errors and return a summary, or None if there are none. An explicit `folder` is always written."""
    n_errors, first_error = errors_df.agg(
        F.count("*"), F.min(F.struct("file", "record_no", "problem", "column_name"))
    ).first()
    if n_errors or folder:
        folder = resolve_output_dir(errors_df.sparkSession, "csv_faults", folder)
        make_overwrite_writer(errors_df, folder).parquet(folder)
    if not n_errors:
        return None
    example = (
        f"{first_error.problem} {first_error.column_name}".rstrip()
        + f" in record {first_error.record_no} of {first_error.file}"
    )
    return f"{path} has {n_errors} faults, such as {example}; see {folder}"


def _has_unclosed_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes, indicating a quoted cell that spans lines."""
    return (
        not spark.read.text(path)
        .filter(count_quotes(F.col("value")) % 2 == 1)
        .isEmpty()
    )


def _cast_empty_columns_to_numeric(df: DataFrame) -> DataFrame:
    """Cast all-null columns to double. Spark infers them as strings, which would drop untracked metrics."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_cols:
        return df
    non_null_counts = df.select(
        *[F.count(quoted(name)) for name in string_cols]
    ).first()
    return df.withColumns(
        {
            name: F.lit(None).cast("double")
            for name, count in zip(string_cols, non_null_counts)
            if count == 0
        }
    )
