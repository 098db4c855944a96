"""Column expressions for parsing CSV text whose schema is only known from its header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN")

_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def all_lines(body: Column) -> Column:
    """Split file contents into lines, keeping empty lines and stripping any leading byte-order mark."""
    return F.split(F.regexp_replace(body, r"\A\x{FEFF}", ""), r"\r?\n")


def split_lines(body: Column) -> Column:
    """Return the non-empty lines from `all_lines`."""
    return F.array_remove(all_lines(body), "")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells. Quoted cells may contain commas and escaped (doubled) quotes."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def present_cell(cell: Column) -> Column:
    """Return the cell's text, or null if it is one of the `NULL_MARKERS`."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.rlike(rf"\A{_QUOTED}\z"), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
