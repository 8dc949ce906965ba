"""Device keys of a log row.

A key is ``PREFIX: value`` for a non-blank device id; values are neither
trimmed nor case-folded, and a raw id never matches its digest.  The first
non-blank id in priority order is the row's primary key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.schema import DEVICE_ID_PREFIXES, KEY_SEPARATOR
from bidlens.functions.text import not_blank


def _keys_in_order() -> list[Column]:
    return [
        F.when(not_blank(F.col(c)), F.concat(F.lit(prefix + KEY_SEPARATOR), F.col(c)))
        for c, prefix in DEVICE_ID_PREFIXES
    ]


def primary_user_key() -> Column:
    """The first non-blank id as ``PREFIX: value``, or NULL when the row has none."""
    return F.coalesce(*_keys_in_order())


def all_user_keys() -> Column:
    """All non-blank ids as keys, in priority order; the first is the primary key."""
    return F.filter(F.array(*_keys_in_order()), lambda k: k.isNotNull())


def any_id_present() -> Column:
    """Cheap pre-filter that Parquet can evaluate: some id column is not ``''``.

    It keeps every row that has a key (and some whitespace-only ones, which
    the blank test removes afterwards).
    """
    return reduce(lambda a, b: a | b, [F.col(c) != F.lit("") for c, _ in DEVICE_ID_PREFIXES])
