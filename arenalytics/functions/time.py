"""Epoch-second text to timestamps and UTC days.

The session time zone must be UTC (see ``arenalytics.session``): Spark renders
``timestamp_seconds`` in the session zone when a date is taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_TEXT = r"^[+-]?[0-9]+$"

#: The first and last second of the years that dates and timestamps can hold (1 to 9999).
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds held as text. Text that is no integer, or lies outside the
    years 1 to 9999 (such as an epoch in microseconds), gives NULL."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    seconds = F.when(text.rlike(_EPOCH_TEXT), text.try_cast("bigint"))
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def epoch_ts(seconds: Column) -> Column:
    """Whole epoch seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def epoch_day(seconds: Column) -> Column:
    """Whole epoch seconds to their UTC calendar day, by arithmetic, so the
    result does not depend on the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
