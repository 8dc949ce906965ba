"""Ingest jobs: raw lines to the typed log, rejected lines, and the side-input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bidlens.plans.inputs import dictionary, stop_word_table, store_path, table
from bidlens.plans.profiling import publish_dictionary
from bidlens.sinks.files import replace_table
from bidlens.schema import AD_LOG_FIELDS
from bidlens.sources.ingest import number_defaults, parse_log_lines, rejected_lines, write_ad_log
from bidlens.workspace import materialize
from bidlens.plans import sql_text as _s


def ingest_bid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 85-column log (with the source ``line_id`` in front) from the raw lines with at least
    85 fields, written as Snappy Parquet."""
    typed = parse_log_lines(table(spark, data_dir, "bid_log_lines"), keep=["line_id"])
    out = store_path(spark, data_dir, "ingested_bid_log")
    replace_table(typed, out)
    return spark.read.parquet(out)


def log_load_audit(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw lines into a new typed Parquet log and count the values that became 0, per numeric column.

    The log is written to ``target``, which must not exist yet: otherwise the job
    fails and leaves it as it is.  Without a target each run loads into a folder of its own.
    """
    lines = table(spark, data_dir, "bid_log_lines")
    write_ad_log(parse_log_lines(lines), target or store_path(spark, data_dir, f"loaded_logs/{uuid.uuid4().hex}"))
    return number_defaults(lines)


def bid_log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, field_count)`` of lines with fewer than 85 fields, kept as a quarantine table."""
    rejects = materialize(spark, rejected_lines(table(spark, data_dir, "bid_log_lines")), "rejects")
    replace_table(rejects, store_path(spark, data_dir, "ingest_rejects"))
    return rejects


def app_dictionary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One app name per app id from the dictionary lines, the last line winning."""
    return dictionary(spark, data_dir)


def app_dictionary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dictionary into the published lookup table; returns the table after the run."""
    return publish_dictionary(spark, data_dir)


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop words exactly as stored."""
    return stop_word_table(spark, data_dir)


# ---- expected-result SQL (DuckDB) ---------------------------------------------------------------

LINE_REJECTS_SQL = """
SELECT line_id, CAST(len(string_split(line, ',')) AS INTEGER) AS field_count
FROM bid_log_lines WHERE len(string_split(line, ',')) < 85
"""

# The shapes of text that counts as a number, by column type.
_NUMBER_SQL = {
    "int": "regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS INTEGER) IS NOT NULL",
    "double": "regexp_full_match({0}, '[\\x00-\\x20]*[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)"
              "[\\x00-\\x20]*')",
}

LOAD_AUDIT_SQL = "WITH l AS (SELECT string_split(line, ',') AS f FROM bid_log_lines WHERE len(string_split(line, ',')) >= 85)" + (
    " UNION ALL ".join(
        f" SELECT '{name}' AS column_name, count(*) AS loaded, count(*) FILTER (f[{i}] = '') AS empty,"
        f" count(*) FILTER (f[{i}] <> '' AND NOT ({_NUMBER_SQL[kind].format(f'f[{i}]')})) AS defaulted FROM l"
        for i, (name, kind) in enumerate(AD_LOG_FIELDS, 1) if kind != "string"
    )
)

APP_DICTIONARY_SQL = _s.dictionary_sql()

STOP_WORD_SET_SQL = _s.STOP_WORDS
