"""UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_monday(instant: Column) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    day = utc_date(instant)
    return F.date_sub(day, F.weekday(day))
