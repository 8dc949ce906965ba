"""Log rows made up for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from bidlens.schema import AD_LOG_FIELDS, AD_LOG_SCHEMA

BLANK = {name: {"string": "", "int": 0, "double": 0.0}[kind] for name, kind in AD_LOG_FIELDS}


def log_rows(spark: SparkSession, *changes: dict) -> DataFrame:
    """Rows with one device id, empty texts and zeros, but for the given values."""
    return spark.createDataFrame([Row(**(BLANK | {"imei": "1"} | c)) for c in changes], AD_LOG_SCHEMA)
