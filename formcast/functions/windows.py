"""Lagged window means over a team's previous games.

Window frames count rows, not weeks, so bye weeks do not count toward the frame size. Nulls do count
toward it but are excluded from the mean. A frame with no non-null values has a null mean.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def lagged_rolling_mean(
    value: Column, window: WindowSpec, n: int, lag: int = 1
) -> Column:
    """Return the mean of up to `n` rows, ending `lag` rows before the current row."""
    return F.avg(value).over(window.rowsBetween(1 - n - lag, -lag))


def lagged_expanding_mean(value: Column, window: WindowSpec, lag: int = 1) -> Column:
    """Return the mean from the start of the partition to `lag` rows before the current row."""
    return F.avg(value).over(window.rowsBetween(Window.unboundedPreceding, -lag))
