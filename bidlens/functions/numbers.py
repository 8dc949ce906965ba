"""Strict number parsing for raw text fields.

Ingest never produces NULL: text that is not a number becomes 0, and so does
an int outside the 32-bit range.  Ints take an optional sign and ASCII digits
only.  Doubles follow Java's ``Double.parseDouble``: surrounding control
characters and spaces are ignored, an exponent and a trailing ``d``/``f`` type
suffix are allowed, and ``NaN`` / ``Infinity`` are spelled exactly so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_SHAPE = r"^[+-]?[0-9]+\z"
_EDGE = r"[\x00-\x20]*"
_DOUBLE_SHAPE = (
    "^" + _EDGE + r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)" + _EDGE + r"\z"
)


def int_or_null(c: Column) -> Column:
    """32-bit int of the text, or NULL when it is not an optionally signed run of digits or overflows."""
    return F.when(c.rlike(_INT_SHAPE), c.try_cast("int"))


def double_or_null(c: Column) -> Column:
    """Double of the text in Java's grammar, or NULL."""
    cleaned = F.regexp_replace(F.regexp_replace(c, "^" + _EDGE + "|" + _EDGE + r"\z", ""), r"[fFdD]\z", "")
    return F.when(c.rlike(_DOUBLE_SHAPE), cleaned.try_cast("double"))


def strict_int(c: Column) -> Column:
    """:func:`int_or_null` with 0 for text that is no number."""
    return F.coalesce(int_or_null(c), F.lit(0))


def strict_double(c: Column) -> Column:
    """:func:`double_or_null` with 0.0 for text that is no number."""
    return F.coalesce(double_or_null(c), F.lit(0.0))
