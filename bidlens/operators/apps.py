"""Resolving app names against the app dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import not_blank, not_empty, or_empty

DICT_NAME = "_dict_appname"
DICT_HIT = "_dict_hit"

# Fallback names for a missing app name that the dictionary cannot fill.
MEDIA_FALLBACK = "未知设备"
STRICT_FALLBACK = "unknow"


def attach_dictionary(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left-join the dictionary name of each row's ``appid`` (NULL appid reads as ``''``).

    Adds ``_dict_appname`` and ``_dict_hit``; the row count is unchanged
    because the dictionary is unique on ``appid``.  Give a stored dictionary: its
    size then decides whether it is broadcast, and if not, a hot app id is split.
    """
    side = dictionary.select(
        F.col("appid").alias("_dict_appid"),
        F.col("appname").alias(DICT_NAME),
        F.lit(True).alias(DICT_HIT),
    )
    joined = log.join(side, or_empty(log["appid"]) == side["_dict_appid"], "left")
    return joined.drop("_dict_appid").withColumn(DICT_HIT, F.coalesce(F.col(DICT_HIT), F.lit(False)))


def media_app_name() -> Column:
    """Logged name unless empty (``' '`` is kept), else the dictionary name, else ``未知设备``."""
    name = F.col("appname")
    return F.when(not_empty(name), name).when(F.col(DICT_HIT), or_empty(F.col(DICT_NAME))).otherwise(
        F.lit(MEDIA_FALLBACK)
    )


def strict_app_name() -> Column:
    """Logged name unless blank, else the dictionary name, else ``unknow``."""
    name = F.col("appname")
    return F.when(not_blank(name), name).when(F.col(DICT_HIT), or_empty(F.col(DICT_NAME))).otherwise(
        F.lit(STRICT_FALLBACK)
    )


def resolve_app_name(
    log: DataFrame, dictionary: DataFrame, policy: str = "media", output: str = "appname"
) -> DataFrame:
    """Replace (or add as ``output``) the app name resolved under ``policy`` (``media`` or ``strict``)."""
    pick = {"media": media_app_name, "strict": strict_app_name}[policy]
    joined = attach_dictionary(log, dictionary)
    return joined.withColumn(output, pick()).drop(DICT_NAME, DICT_HIT)
