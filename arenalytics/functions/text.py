"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the CSV loader treats as missing: the empty cell and these tokens.
MISSING_NAME_TOKENS = ("N/A", "NA", "None", "null")

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# property plus the ASCII separators U+001C to U+001F.
_WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_OUTER_WS = rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _OUTER_WS, "")


def is_missing_name(c: Column | str) -> Column:
    """True for NULL, empty text or one of the loader's missing-value tokens.

    Such names match nothing in joins and are not counted as users.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == "") | c.isin(*MISSING_NAME_TOKENS)


def usable_name(c: Column | str) -> Column:
    """The negation of :func:`is_missing_name`, NULL-safe."""
    return ~is_missing_name(c)
