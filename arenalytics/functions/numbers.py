"""Lenient number and boolean parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_NUMBER_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str, dtype: str = "int") -> Column:
    """Digits with an optional sign and outer white space become a number;
    anything else, such as a stray header cell, becomes NULL (never an error)."""
    digits = F.regexp_extract(_col(c), _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast(dtype))


def lenient_number(c: Column | str, dtype: str = "double") -> Column:
    """Read text as a number when it is one (ranks, scores); else NULL."""
    text = F.regexp_extract(_col(c), _NUMBER_TEXT, 1)
    return F.when(text != "", text.try_cast("double").try_cast(dtype) if dtype != "double"
                  else text.try_cast("double"))


def bool_text(c: Column | str) -> Column:
    """True, true, 1 are true; False, false, 0 are false; anything else NULL."""
    c = _col(c)
    return (F.when(c.isin("True", "true", "1"), F.lit(True))
             .when(c.isin("False", "false", "0"), F.lit(False))
             .otherwise(F.lit(None).cast("boolean")))
