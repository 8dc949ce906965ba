"""Raw log lines to the typed ad log.

A raw line holds the 85 fields comma-separated, with no header and no
quoting: every comma separates fields, quotes and tabs are ordinary text.
Lines with at least 85 fields are kept (extra fields are ignored); shorter
lines are rejected and can be kept as a quarantine table.  Numbers are parsed
strictly and never become NULL (see :mod:`bidlens.functions.numbers`).

The text is split with ``split(line, ',', -1)``; Spark's CSV reader is not
used because it turns empty fields into NULL and treats quotes specially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.numbers import double_or_null, int_or_null, strict_double, strict_int
from bidlens.schema import AD_LOG_FIELDS, AD_LOG_WIDTH


def _fields(line: str = "line"):
    return F.split(F.col(line), ",", -1)


def field_count(line: str = "line"):
    """Number of commas plus one: an empty line has one field."""
    return F.size(_fields(line)).cast("int")


def _complete_lines(lines: DataFrame, line: str, keep: Sequence[str] = ()) -> DataFrame:
    """``_f``, the fields of each line that has at least 85 of them."""
    return lines.select(*keep, _fields(line).alias("_f")).where(F.size("_f") >= AD_LOG_WIDTH)


def parse_log_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Typed ad log (85 columns) from the lines that have at least 85 fields.

    Columns named in ``keep`` (such as a line id) are carried in front.
    """
    fields = _complete_lines(lines, line, keep)
    typed = []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        raw = F.col("_f")[i]
        if kind == "int":
            typed.append(strict_int(raw).alias(name))
        elif kind == "double":
            typed.append(strict_double(raw).alias(name))
        else:
            typed.append(raw.alias(name))
    return fields.select(*keep, *typed)


def number_defaults(lines: DataFrame, line: str = "line") -> DataFrame:
    """How often each numeric column of the loaded lines held no number and became 0.

    One row per column: ``loaded`` lines, those with an ``empty`` field, and those
    ``defaulted`` because other text stood there.  All columns are counted in one pass.
    """
    numeric = [(i, name, kind) for i, (name, kind) in enumerate(AD_LOG_FIELDS) if kind != "string"]
    counts = [F.count(F.lit(1)).alias("loaded")]
    for i, name, kind in numeric:
        raw = F.col("_f")[i]
        number = int_or_null(raw) if kind == "int" else double_or_null(raw)
        counts.append(F.count_if(raw == "").alias(f"{name}_empty"))
        counts.append(F.count_if((raw != "") & number.isNull()).alias(f"{name}_defaulted"))
    per_column = [
        F.struct(F.lit(name).alias("column_name"), "loaded", F.col(f"{name}_empty").alias("empty"),
                 F.col(f"{name}_defaulted").alias("defaulted"))
        for _, name, _ in numeric
    ]
    return _complete_lines(lines, line).agg(*counts).select(F.inline(F.array(*per_column)))


def rejected_lines(lines: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """``(line_id, field_count)`` of the lines ingest drops for having fewer than 85 fields."""
    counted = lines.select(F.col(line_id).alias("line_id"), field_count(line).alias("field_count"))
    return counted.where(F.col("field_count") < AD_LOG_WIDTH)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files as ``(line_id, line)``; ids are unique but not consecutive."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def write_ad_log(log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the typed log as Snappy Parquet; by default fails when ``path`` exists."""
    log.write.mode(mode).option("compression", "snappy").parquet(path)
