"""Shared inputs of the jobs, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.sources.dictionary import app_dictionary, stop_words
from bidlens.sources.tables import bid_log, read_table
from bidlens.workspace import materialize, store_dir

__all__ = ["bid_log", "dictionary", "stop_word_table", "table", "store_path"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(appid, appname)`` parsed from the dictionary lines, the last line of an id winning.

    The result is stored: joins then know its size, and split a hot app id if it is too large to broadcast.
    """
    return materialize(spark, app_dictionary(read_table(spark, data_dir, "app_dict_lines")), "app-dictionary")


def stop_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_words(read_table(spark, data_dir, "stop_word_lines"))


def store_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the named store (report table, export, profile store) for jobs over ``data_dir``."""
    return f"{store_dir(spark, data_dir)}/{name}"
