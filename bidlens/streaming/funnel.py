"""Streaming funnels.

* :func:`start_region_funnel` keeps the (province, city) funnel in
  checkpointed aggregation state and publishes the full current result after
  every micro-batch as a new committed snapshot version (a replayed batch
  rewrites its own version, so nothing is counted twice after a restart).
* :func:`start_hourly_windows` aggregates hourly event-time windows per
  province behind a watermark; windows are appended once the watermark
  passes their end, and rows later than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlens.functions.times import request_time
from bidlens.operators.funnel import MEASURES, funnel
from bidlens.sinks.store import latest_snapshot


def _publish_snapshots(output: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/v={batch_id + 1}")

    return publish


def start_region_funnel(
    log_stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming (province, city) funnel; the current result is published under ``output``."""
    report = funnel(log_stream, ["provincename", "cityname"])
    writer = (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_snapshots(output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_windows(log_stream: DataFrame, watermark: str = "2 hours", window: str = "1 hour") -> DataFrame:
    """Funnel per (hourly event-time window, province) behind a watermark on the request time."""
    timed = log_stream.withColumn("event_time", request_time(F.col("requestdate"))).where(
        F.col("event_time").isNotNull()
    )
    agg = funnel(
        timed.withWatermark("event_time", watermark),
        [F.window("event_time", window).alias("window"), "provincename"],
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "provincename",
        *MEASURES,
    )


def start_hourly_windows(
    log_stream: DataFrame, output: str, checkpoint: str, watermark: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Append closed hourly windows to a Parquet folder (exactly once through the file sink's log)."""
    writer = (
        hourly_windows(log_stream, watermark).writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_published(spark: SparkSession, output: str) -> DataFrame | None:
    path = latest_snapshot(spark, output)
    return spark.read.parquet(path) if path else None
