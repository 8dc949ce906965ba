"""Devices whose logged places lie too far apart for the time between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.geo import NARROW_BOX, decimal_value, great_circle_km, inside_box
from bidlens.functions.ids import primary_user_key
from bidlens.functions.times import request_time

JUMP_KM = 100
JUMP_KM_PER_HOUR = 1000


def sightings(log: DataFrame) -> DataFrame:
    """``(user_key, seen)`` of placed rows with a key and a valid time; ``seen`` is ``(time, long, lat)``, the place in degrees."""
    long_v, lat_v = decimal_value(F.col("long")), decimal_value(F.col("lat"))
    seen = F.struct(request_time(F.col("requestdate")).alias("time"), long_v.alias("long"), lat_v.alias("lat"))
    found = log.where(inside_box(long_v, lat_v, NARROW_BOX)).select(primary_user_key().alias("user_key"), seen.alias("seen"))
    return found.where(F.col("user_key").isNotNull() & F.col("seen.time").isNotNull())


def _jump(before: Column, after: Column) -> Column:
    """Length of the step in km if it is a jump, else null."""
    km = great_circle_km(before["long"], before["lat"], after["long"], after["lat"])
    seconds = F.unix_timestamp(after["time"]) - F.unix_timestamp(before["time"])
    return F.when((km > JUMP_KM) & (km * 3600 > seconds * JUMP_KM_PER_HOUR), km)


def jumps(seen: DataFrame) -> DataFrame:
    """``(user_key, sightings, jumps, max_km)`` of the devices with a jump between two successive sightings.

    Steps within a minute are found first, then those from one minute to the
    next, so the sightings of a key shared by many devices are spread over many tasks.
    """
    key = ["user_key", F.date_trunc("minute", "seen.time").alias("minute")]
    within = Window.partitionBy("user_key", "minute").orderBy("seen")
    steps = seen.select(*key, "seen").distinct().withColumn("km", _jump(F.lag("seen").over(within), F.col("seen")))
    minutes = steps.groupBy("user_key", "minute").agg(
        F.count(F.lit(1)).alias("sightings"), F.count("km").alias("jumps"), F.max("km").alias("km"),
        F.min("seen").alias("first"), F.max("seen").alias("last"),
    )
    into = _jump(F.lag("last").over(Window.partitionBy("user_key").orderBy("minute")), F.col("first"))
    return minutes.withColumn("into", into).groupBy("user_key").agg(
        F.sum("sightings").alias("sightings"), (F.sum("jumps") + F.count("into")).alias("jumps"),
        F.max(F.greatest("km", "into")).alias("max_km"),
    ).where(F.col("jumps") > 0)
