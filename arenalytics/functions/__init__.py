"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from arenalytics.functions.text import (
    MISSING_NAME_TOKENS,
    is_missing_name,
    strip_ws,
)
from arenalytics.functions.numbers import int_text, lenient_number, bool_text
from arenalytics.functions.time import epoch_seconds, epoch_ts, epoch_day
