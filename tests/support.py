"""Helpers for comparing results and for running the SQL definitions."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from formcast.plans.definitions import build_definition_sql
from formcast.sources.tables import create_summary_table

TOLERANCE = 1e-9


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_definition(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run the named SQL definition against a data directory and return its column names and rows."""
    return run_sql(build_definition_sql(name), data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a directory's Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from literal rows."""
    return create_summary_table(spark, list(rows), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples of plain Python values."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After the DataFrame is collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that pass through any shuffle in the plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"\) Exchange\s+Input (.*)", output.getvalue())),
        )
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = TOLERANCE,
):
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within the tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            row, expected_row, tolerance
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the columns and rows returned by the named SQL definition."""
    columns, rows = run_definition(name, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def _row_sort_key(row: Sequence) -> tuple:
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    floats = [f"{value + 0.0:.6f}" for value in row if isinstance(value, float)]
    return [
        str(value)
        for value, original in zip(normalized, row)
        if not isinstance(original, float | list)
    ], floats


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
