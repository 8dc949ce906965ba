"""Side inputs of the tag jobs: the app dictionary and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def app_dictionary(lines: DataFrame, min_fields: int = 5, order_col: str = "line_no") -> DataFrame:
    """``(appid, appname)`` from tab-separated dictionary lines, one row per appid.

    Lines are split on every tab keeping trailing empty fields; lines with
    fewer than ``min_fields`` fields are ignored.  Field 4 (zero-based) is the
    app id and field 1 the name, both copied exactly.  When an id repeats, the
    line with the greatest ``order_col`` (file position) wins.

    ``max_by`` picks the winner inside a partial aggregate, so no per-key sort
    or window is needed however often one id repeats.
    """
    fields = F.split(F.col("line"), "\t", -1)
    parsed = lines.select(
        F.col(order_col).alias("_pos"), fields.alias("_f")
    ).where(F.size("_f") >= min_fields)
    return parsed.groupBy(F.col("_f")[4].alias("appid")).agg(
        F.max_by(F.col("_f")[1], F.col("_pos")).alias("appname")
    )


def stop_words(lines: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words, exactly as stored: untrimmed and case-sensitive; an empty line is ``''``."""
    return lines.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()

