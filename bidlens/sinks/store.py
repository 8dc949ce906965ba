"""Upserting stores on plain Parquet.

Two layouts are used:

* **Snapshot tables** (area cache, published app dictionary): small keyed
  tables rewritten whole.  Each write goes to a new ``v=<n>`` folder; a
  version counts once Spark's job commit has written its ``_SUCCESS`` marker,
  and readers take the newest committed version.  A run stopped midway leaves
  the previous version current, so a restart gives the same table.
* **Day-partitioned profile stores** ``(row_key, day, tags)``: an upsert
  writes each day it touches as a whole, new rows replacing the stored value of
  the same key, into the next ``v=<n>/day=<day>`` folders.  Readers take each
  day from the newest committed version that holds it.  A run stopped midway
  therefore changes nothing, and other days are never rewritten.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.workspace import materialize

_VERSION = re.compile(r"^v=(\d+)$")

PROFILE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            versions.append(int(m.group(1)))
    return sorted(versions)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version of the snapshot table at ``root``, or None."""
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v={versions[-1]}" if versions else None


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    path = latest_snapshot(spark, root)
    return spark.read.schema(schema).parquet(path) if path else None


def write_snapshot(spark: SparkSession, df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its folder."""
    fs, p = _fs(spark, root)
    existing = []
    if fs.exists(p):
        existing = [int(m.group(1)) for s in fs.listStatus(p) if (m := _VERSION.match(s.getPath().getName()))]
    path = f"{root.rstrip('/')}/v={max(existing, default=0) + 1}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def upsert_snapshot(
    spark: SparkSession, updates: DataFrame, root: str, key: str, schema: T.StructType
) -> DataFrame:
    """Upsert ``updates`` into the snapshot table by ``key`` and return the table afterwards.

    Keys in ``updates`` take the new value; keys only in the stored table keep
    theirs.  Writing the same updates again gives the same table.
    """
    current = read_snapshot(spark, root, schema)
    merged = updates if current is None else current.join(updates.select(key), key, "left_anti").unionByName(updates)
    path = write_snapshot(spark, merged, root)
    return spark.read.schema(schema).parquet(path)


def _day_folders(spark: SparkSession, root: str) -> list[str]:
    """The newest committed folder of each day."""
    newest = {}
    for version in committed_versions(spark, root):
        folder = f"{root.rstrip('/')}/v={version}"
        fs, p = _fs(spark, folder)
        for status in fs.listStatus(p):
            if (name := status.getPath().getName()).startswith("day="):
                newest[name] = f"{folder}/{name}"
    return [newest[name] for name in sorted(newest)]


def read_profile_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored profiles with ``day`` as text, or None before the first committed write."""
    folders = _day_folders(spark, path)
    if not folders:
        return None
    stored = spark.read.schema(PROFILE_STORE_SCHEMA).option("basePath", path).parquet(*folders)
    return stored.select("row_key", "tags", "day")


def upsert_profile_days(spark: SparkSession, new_rows: DataFrame, path: str) -> None:
    """Upsert ``(row_key, day, tags)`` rows into the day-partitioned store at ``path``.

    Creates the store when absent.  For each day present in ``new_rows`` the
    partition becomes the new rows plus the stored rows of keys not written;
    other days are not touched.
    """
    rows = new_rows.select("row_key", "tags", "day")
    stored = read_profile_store(spark, path)
    if stored is not None:
        rows = materialize(spark, rows, "profile-upsert")
        same_days = stored.join(rows.select("day").distinct(), "day", "left_semi")
        kept = same_days.join(rows.select("row_key", "day"), ["row_key", "day"], "left_anti")
        rows = kept.unionByName(rows)
    write_snapshot(spark, rows, path, ("day",))
