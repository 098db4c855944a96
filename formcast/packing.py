"""Hundreds of named doubles in one array column.

A plan over 282 separate columns is slow to analyse and too wide for whole-stage code generation.
Features therefore travel as one `array<double>` whose column metadata lists their names, much as
MLlib describes its vectors. The names survive joins, filters, checkpoints and Parquet, and `unpack`
turns them into ordinary columns at any point.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES_COL = "features"

_NAMES_METADATA_KEY = "packed_names"


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def double_array(items: Iterable[str]) -> Column:
    """An array of doubles from SQL expressions, built with one call to the JVM however long it is."""
    return F.expr(
        f"cast(array({', '.join(f'cast({item} as double)' for item in items)}) as array<double>)"
    )


def constant_array(values: Iterable[float]) -> Column:
    """A literal array of doubles."""
    return double_array(f"'{float(value)!r}'" for value in values)


def alias_packed(values: Column, column: str, names: Sequence[str]) -> Column:
    """Name an array column and each of its elements."""
    return values.alias(column, metadata={_NAMES_METADATA_KEY: list(names)})


def get_packed_names(rows: DataFrame, column: str = FEATURES_COL) -> list[str]:
    """The names of a packed column's elements."""
    metadata = rows.schema[column].metadata
    if _NAMES_METADATA_KEY not in metadata:
        raise ValueError(f"column {column} does not name its elements")
    return list(metadata[_NAMES_METADATA_KEY])


def is_packed(rows: DataFrame, column: str) -> bool:
    """Whether the column is an array of named elements."""
    return _NAMES_METADATA_KEY in rows.schema[column].metadata


def with_packed_column(
    rows: DataFrame, column: str, values: Column, names: Sequence[str]
) -> DataFrame:
    """Add a packed column, or replace the column of that name."""
    return rows.withColumn(column, values).withMetadata(
        column, {_NAMES_METADATA_KEY: list(names)}
    )


def pack_columns(
    rows: DataFrame,
    columns: Sequence[str],
    into: str = FEATURES_COL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join numeric and packed columns into one packed column, in order, and drop all but those to `keep`."""
    names, parts, scalars = [], [], []
    for column in columns:
        if is_packed(rows, column):
            parts += [double_array(scalars), F.col(quoted(column))]
            names += get_packed_names(rows, column)
            scalars = []
        else:
            scalars.append(quoted(column))
            names.append(column)
    kept = [
        quoted(name) for name in rows.columns if name not in columns or name in keep
    ]
    return rows.select(
        *kept, alias_packed(F.concat(*parts, double_array(scalars)), into, names)
    )


def unpack(rows: DataFrame) -> DataFrame:
    """Replace every packed column, in place, with one column per element."""
    columns = []
    for column in rows.columns:
        if is_packed(rows, column):
            names = get_packed_names(rows, column)
            columns += [
                f"{quoted(column)}[{slot}] as {quoted(name)}"
                for slot, name in enumerate(names)
            ]
        else:
            columns.append(quoted(column))
    return rows.selectExpr(*columns)


def get_packed_element(rows: DataFrame, column: str, name: str) -> Column:
    """One named element of a packed column."""
    return F.col(column)[get_packed_names(rows, column).index(name)]


def reindex_packed(
    rows: DataFrame, names: Sequence[str], column: str = FEATURES_COL, absent: str = "0"
) -> DataFrame:
    """Make a packed column hold exactly `names`, in order. A name that it lacks gets the SQL value `absent`."""
    present = get_packed_names(rows, column)
    if present == list(names):
        return rows
    items = {name: f"{quoted(column)}[{slot}]" for slot, name in enumerate(present)}
    return with_packed_column(
        rows, column, double_array(items.get(name, absent) for name in names), names
    )


def name_at_index(names: Sequence[str], slot: Column) -> Column:
    """The name at a place of the list, counted from 0."""
    return F.lit(list(names)).cast("array<string>")[slot]
