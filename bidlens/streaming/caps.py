"""Devices that see more ads within a span of time than a cap allows, while the log streams in.

Log rows may arrive days late and still count, so every distinct impression is
kept, in folders by day.  A batch reads only the days around its own
impressions, counts again what they change, and publishes the alerts that are new
or whose count has grown.  Impressions and alerts are versions numbered by the
batch.  A batch that is replayed after a stop sees the versions before its own
and writes the same rows again, so no alert is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlens.functions.ids import primary_user_key
from bidlens.operators.attribution import ad_events
from bidlens.sinks.store import committed_versions
from bidlens.workspace import discard, materialize

IMPRESSION_COLUMNS = "user_key string, sessionid string, time timestamp, day date"
ALERT_COLUMNS = "user_key string, impression_time timestamp, impressions long"
DAY_SECONDS = 86_400


def impressions(log: DataFrame) -> DataFrame:
    """``(user_key, sessionid, time)`` of effective impressions with a device key and a valid time."""
    events = ad_events(log, "sessionid", primary_user_key().alias("user_key")).where(~F.col("clicked"))
    return events.where(F.col("time").isNotNull() & F.col("user_key").isNotNull()).select("user_key", "sessionid", "time")


def changed_alerts(earlier: DataFrame, new: DataFrame, cap: int, span_seconds: int) -> DataFrame:
    """``(user_key, impression_time, impressions)`` above the cap that ``new`` impressions add or raise.

    Both inputs hold distinct ``(user_key, sessionid, time)`` and share no row.
    Impressions are summed per second before they are put in order, so a key
    shared by many devices has a bounded number of rows in its window.
    """
    rows = earlier.select("user_key", "time", F.lit(0).alias("new")).unionByName(new.select("user_key", "time", F.lit(1).alias("new")))
    moments = rows.groupBy("user_key", "time").agg(F.count(F.lit(1)).alias("count"), F.sum("new").alias("new"))
    span = Window.partitionBy("user_key").orderBy(F.unix_timestamp("time")).rangeBetween(1 - span_seconds, 0)
    counted = moments.select(
        "user_key", F.col("time").alias("impression_time"), F.sum("count").over(span).alias("impressions"),
        F.sum("new").over(span).alias("raised"),
    )
    return counted.where((F.col("impressions") > cap) & (F.col("raised") > 0)).drop("raised")


def _stored(spark: SparkSession, output: str, before: int, days: list) -> DataFrame:
    """Impressions of versions below ``before`` on the given days."""
    paths = [f"{output}/impressions/v={v}" for v in committed_versions(spark, f"{output}/impressions") if v < before]
    if not paths:
        return spark.createDataFrame([], IMPRESSION_COLUMNS)
    stored = spark.read.schema(IMPRESSION_COLUMNS).option("basePath", f"{output}/impressions").parquet(*paths)
    return stored.where(F.col("day").isin(days))


def _count_batch(output: str, cap: int, span_seconds: int):
    def count(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        arrived = materialize(spark, batch.distinct().withColumn("day", F.to_date("time")), "impressions")
        reach = -(-span_seconds // DAY_SECONDS)
        around = F.explode(F.sequence(F.date_sub("day", reach), F.date_add("day", reach)))
        days = [r["day"] for r in arrived.select(around.alias("day")).distinct().collect()]
        stored = _stored(spark, output, version, days)
        keys = arrived.select("user_key").distinct()
        earlier = materialize(spark, stored.join(keys, "user_key", "left_semi"), "earlier-impressions")
        new = materialize(spark, arrived.join(earlier, ["user_key", "sessionid", "time"], "left_anti"), "new-impressions")
        # Alerts first: once the impressions are there, the batch counts as done for those that follow.
        changed_alerts(earlier, new, cap, span_seconds).write.mode("overwrite").parquet(f"{output}/alerts/v={version}")
        new.write.mode("overwrite").partitionBy("day").parquet(f"{output}/impressions/v={version}")
        for finished in (arrived, earlier, new):
            discard(spark, finished)

    return count


def start_cap_alerts(
    log_stream: DataFrame, output: str, checkpoint: str, cap: int = 3, span_hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Start counting; alerts are published under ``output`` after every batch."""
    writer = impressions(log_stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _count_batch(output.rstrip("/"), cap, span_hours * 3600)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_cap_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The current alerts.  Counts only grow as rows arrive, so the greatest is the newest."""
    paths = [f"{output}/alerts/v={v}" for v in committed_versions(spark, f"{output}/alerts")]
    if not paths:
        return spark.createDataFrame([], ALERT_COLUMNS)
    found = spark.read.schema(ALERT_COLUMNS).parquet(*paths)
    return found.groupBy("user_key", "impression_time").agg(F.max("impressions").alias("impressions"))
