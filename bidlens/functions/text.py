"""Text predicates and splitting with the log's conventions.

*Empty* means NULL or ``''``.  *Blank* means empty or made only of Java
whitespace (``Character.isWhitespace``: ASCII space and controls, U+3000 and
the other Unicode space separators except the no-break spaces).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any character that is not Java whitespace.
_NON_WHITESPACE = r"\P{javaWhitespace}"


def not_blank(c: Column) -> Column:
    """True when ``c`` holds at least one non-whitespace character; NULL is blank."""
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def is_blank(c: Column) -> Column:
    return ~not_blank(c)


def not_empty(c: Column) -> Column:
    """True unless ``c`` is NULL or ``''``; whitespace counts as content."""
    return F.coalesce(c != F.lit(""), F.lit(False))


def or_empty(c: Column) -> Column:
    """NULL text reads as ``''``."""
    return F.coalesce(c, F.lit(""))


def split_keep_trailing(c: Column, pattern: str) -> Column:
    """Split on a regex, keeping trailing empty pieces (``''`` gives ``['']``)."""
    return F.split(c, pattern, -1)


def split_drop_trailing(c: Column, separator: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty pieces.

    Inner empty pieces stay; a value made only of separators, or ``''``,
    gives an empty array.
    """
    escaped = "\\" + separator
    stripped = F.regexp_replace(c, escaped + r"+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, escaped, -1)
    )
