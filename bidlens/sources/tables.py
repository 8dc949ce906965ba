"""Locating and reading the input tables.

Every job reads its inputs from a data folder holding one Parquet dataset per
table (``<data_dir>/<table>.parquet``): the typed log ``bid_log``, the raw
lines ``bid_log_lines``, the app dictionary lines ``app_dict_lines``, the stop
words ``stop_word_lines``, the business-area cache ``area_cache``, saved
geocoder replies ``geo_replies`` and the stored ``profile_history``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed ad log.  Older writers call the longitude column ``long_fix``; it reads as ``long``."""
    df = spark.read.parquet(path)
    if "long_fix" in df.columns and "long" not in df.columns:
        df = df.withColumnRenamed("long_fix", "long")
    return df


def bid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ad_log(spark, table_path(data_dir, "bid_log"))
