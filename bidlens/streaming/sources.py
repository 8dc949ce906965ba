"""Streaming reads of the typed log."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from bidlens.schema import AD_LOG_SCHEMA


def log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema=AD_LOG_SCHEMA,
) -> DataFrame:
    """The ad log as a stream of Parquet files.

    ``path`` is a landing folder, or a single Parquet file (its folder is
    watched with a file-name filter).  Each micro-batch takes at most
    ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not path.endswith("/"):
        folder, name = posixpath.split(path)
        fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
