"""Read and write Parquet tables: inputs, ingested raw tables and rejected-row reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.session import tune_session
from formcast.sources.csv_tables import read_csv_table
from formcast.sources.folders import exists, hash_file_listing, make_overwrite_writer

log = logging.getLogger(__name__)

_MAX_LOGGED_NAMES = 4


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    """Return the path of a table in the data folder, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.{extension}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder, falling back to `<name>.csv` if there is no Parquet table.

    Every job calls this first, so it also tunes the session.
    """
    tune_session(spark)
    parquet_path = table_path(data_dir, name)
    csv_path = table_path(data_dir, name, "csv")
    if not exists(spark, parquet_path) and exists(spark, csv_path):
        return read_csv_table(spark, csv_path)
    return spark.read.parquet(parquet_path)


def table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes whenever a file in any of the named tables is added, removed or rewritten."""
    paths = [
        table_path(data_dir, name, extension)
        for name in names
        for extension in ("parquet", "csv")
    ]
    return " ".join(
        hash_file_listing(spark, path) for path in paths if exists(spark, path)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows as Parquet, overwriting any previous output, and return the written table."""
    make_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_seasons(source: DataFrame, seasons: Sequence[int], dest: str) -> DataFrame:
    """Write the selected seasons unchanged, partitioned by season, and return the written table."""
    return write_table(
        source.where(F.col("season").isin(list(seasons))), dest, partition_by=["season"]
    )


def write_report(
    rows: DataFrame, path: str, description: str, example_column: str | None = None
) -> int:
    """Write the rows that a job rejected, then log and return the row count.

    `example_column` names an array column from which one value is logged as an example.
    """
    example_expr = F.max(
        F.array_join(F.slice(example_column, 1, _MAX_LOGGED_NAMES), ", ")
        if example_column
        else F.lit("")
    )
    n_rows, example = write_table(rows, path).agg(F.count("*"), example_expr).first()
    detail = f" ({example_column} such as {example})" if example else ""
    log.log(
        logging.WARNING if n_rows else logging.INFO,
        "%d %s%s; see %s",
        n_rows,
        description,
        detail,
        path,
    )
    return n_rows


def create_summary_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of model statistics with the given DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
