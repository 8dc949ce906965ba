"""Which impression led to each click, while the log streams in.

Impressions and clicks are two streams over the same log, joined on the session
and a time bound.  Watermarks on both sides let Spark drop impressions that no
click can reach any more, so the state is bounded by the traffic of the bound
and the allowed delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlens.operators.attribution import ad_events


def credited_click_stream(log_stream: DataFrame, within: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """``(sessionid, click_time, impression_time, adorderid)``: one row per session and moment with a click.

    The latest impression at or before the click and ``within`` the bound gets
    the credit, of several at that time the one with the greatest ad order.
    Without one the last two are null.  Rows that arrive later than ``delay``
    after newer ones may be dropped; a click's row follows once newer clicks and
    impressions show that none can change it.
    """
    events = ad_events(log_stream, "sessionid", "adorderid").where(F.col("time").isNotNull())
    clicks = events.where("clicked").select("sessionid", F.col("time").alias("click_time")).withWatermark("click_time", delay)
    shown = events.where(~F.col("clicked")).select(
        F.col("sessionid").alias("shown_to"), F.col("time").alias("impression_time"), "adorderid"
    ).withWatermark("impression_time", delay)
    reached = (
        (F.col("sessionid") == F.col("shown_to"))
        & (F.col("impression_time") <= F.col("click_time"))
        & (F.col("click_time") <= F.col("impression_time") + F.expr(f"INTERVAL {within}"))
    )
    last = F.max(F.struct("impression_time", "adorderid")).alias("shown")
    credited = clicks.join(shown, reached, "left").groupBy("sessionid", "click_time").agg(last)
    return credited.select("sessionid", "click_time", "shown.impression_time", "shown.adorderid")


def start_click_join(
    log_stream: DataFrame, output: str, checkpoint: str, within: str = "1 hour", delay: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Append credited clicks to a Parquet folder, exactly once through the file sink's log."""
    writer = (
        credited_click_stream(log_stream, within, delay).writeStream.outputMode("append")
        .format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
