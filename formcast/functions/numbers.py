"""Column expressions for parsing numbers and handling null, NaN and infinite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Computed values are compared at this precision, so that summation order never breaks a tie.
COMPARISON_DECIMALS = 9


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def is_present(value: Column) -> Column:
    """Return whether the value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value).otherwise(0.0)


def coerce_numeric(value: Column) -> Column:
    """Parse a finite ASCII decimal as a double, returning null for anything else.

    A plain cast is too lenient: it also accepts 'NaN', 'inf', '1d' and hexadecimal floats.
    """
    text = value.cast("string")
    return F.when(
        matches_pattern(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def coerce_integer(text: Column) -> Column:
    """Parse a 32-bit integer, returning null for anything else."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def round_for_comparison(value: Column) -> Column:
    """Round the value to the precision used for ranking and detecting ties."""
    return F.round(value, COMPARISON_DECIMALS)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))
