"""Streaming user profiles.

Tag occurrences of each micro-batch (the app dictionary and stop words are
static side tables) feed a stateful sum per (user_key, tag).  In update mode
each batch emits the changed weights, and only those are written, as a version
numbered by the batch: a batch replayed after a restart rewrites its own version
and no occurrence counts twice.  Readers take the newest weight of each tag.
Every :data:`BATCHES_PER_BASE` batches the current weights are written out as a
base, so that readers never face a long row of versions.

The state holds one entry per (user_key, tag) seen so far; profiles are
cumulative, so it has no watermark to expire it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlens.operators.tags import ALL_FAMILIES, tag_occurrences
from bidlens.sinks.store import committed_versions

PROFILE_COLUMNS = "user_key string, tag string, weight long"
BATCHES_PER_BASE = 16


def streaming_profiles(log_stream: DataFrame, dictionary: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Running code-vocabulary weight per (user_key, tag)."""
    occ = tag_occurrences(log_stream, ALL_FAMILIES, "codes", dictionary=dictionary, stop_words=stop_words)
    return occ.groupBy("user_key", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def read_streaming_profiles(spark: SparkSession, output: str, upto: int | None = None) -> DataFrame:
    """``(user_key, tag, weight)`` as of the newest batch, or as of version ``upto``."""
    wanted = lambda versions: [v for v in versions if upto is None or v <= upto]
    base = max(wanted(committed_versions(spark, f"{output}/base")), default=0)
    changes = [v for v in wanted(committed_versions(spark, f"{output}/changes")) if v > base]
    parts = [(base, f"{output}/base/v={base}")] * (base > 0) + [(v, f"{output}/changes/v={v}") for v in changes]
    rows = spark.createDataFrame([], f"{PROFILE_COLUMNS}, version int")
    for version, path in parts:
        rows = rows.unionByName(spark.read.schema(PROFILE_COLUMNS).parquet(path).withColumn("version", F.lit(version)))
    return rows.groupBy("user_key", "tag").agg(F.max_by("weight", "version").alias("weight"))


def _write_changes(spark: SparkSession, output: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changed.select("user_key", "tag", "weight").write.mode("overwrite").parquet(f"{output}/changes/v={version}")
        if version % BATCHES_PER_BASE == 0 and version not in committed_versions(spark, f"{output}/base"):
            read_streaming_profiles(spark, output, version).write.mode("overwrite").parquet(f"{output}/base/v={version}")

    return write


def start_streaming_profiles(
    spark: SparkSession,
    log_stream: DataFrame,
    dictionary: DataFrame,
    stop_words: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        streaming_profiles(log_stream, dictionary, stop_words)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(spark, output.rstrip("/")))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
