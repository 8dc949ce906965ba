"""Plain file sinks: Parquet report tables, text and JSON exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet report table (created on first use)."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole table at ``path``, replacing an earlier run's folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(df: DataFrame, parquet_path: str, json_path: str | None, keys: Sequence[str]) -> None:
    """Partitioned Parquet (and optionally JSON) folders, one file per partition value.

    Rows are first hash-partitioned on ``keys`` so that each output partition
    folder is written by a single task.  An empty key is written as Hive's
    default partition and reads back as NULL.
    """
    grouped = df.repartition(*keys)
    grouped.write.mode("overwrite").partitionBy(*keys).parquet(parquet_path)
    if json_path is not None:
        grouped.write.mode("overwrite").partitionBy(*keys).json(json_path)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a single string column as text lines, replacing an earlier run's output."""
    lines.write.mode("overwrite").text(path)
