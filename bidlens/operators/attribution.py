"""Which impressions led to clicks: the last one before each click, and what each ad platform adds to a path.

Log times have whole seconds, so a session or device has at most as many
distinct moments as the log has seconds.  Events are summed per moment before
anything is put in order, which keeps a session id or device key that carries a
third of all rows from becoming one task's work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.times import request_time
from bidlens.workspace import materialize

IMPRESSION, CLICK = 2, 3


def ad_events(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Effective impressions and clicks: ``clicked``, ``time`` (null when invalid) and the given columns."""
    effective = log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(IMPRESSION, CLICK))
    return effective.select((F.col("requestmode") == CLICK).alias("clicked"), request_time(F.col("requestdate")).alias("time"), *columns)


def credit_clicks(log: DataFrame) -> DataFrame:
    """One row per click: ``sessionid``, ``click_time``, and ``impression_time`` and ``adorderid`` of its impression.

    That is the latest impression of the session at or before the click; of
    several at that time the one with the greatest ad order.
    """
    events = ad_events(log, "sessionid", "adorderid")
    moments = events.where(F.col("time").isNotNull()).groupBy("sessionid", "time").agg(
        F.max(F.when(~F.col("clicked"), F.struct("adorderid"))).alias("shown"), F.count_if("clicked").alias("clicks")
    )
    shown = F.when(F.col("shown").isNotNull(), F.struct(F.col("time").alias("impression_time"), "shown.adorderid"))
    upto = Window.partitionBy("sessionid").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = moments.withColumn("shown", F.last(shown, ignorenulls=True).over(upto)).where(F.col("clicks") > 0)
    repeated = credited.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "clicks")))
    # Clicks without a time are never put in order, however many share a session.
    untimed = events.where(F.col("clicked") & F.col("time").isNull()).select(
        "sessionid", F.col("time").alias("click_time"), F.col("time").alias("impression_time"),
        F.lit(None).cast("int").alias("adorderid"),
    )
    return repeated.select("sessionid", F.col("time").alias("click_time"), "shown.impression_time", "shown.adorderid").unionByName(untimed)


def impression_paths(events: DataFrame) -> DataFrame:
    """``(user_key, path, platform, steps)``: the events that paths are made of, numbered by path within a device.

    ``events`` has ``user_key``, ``time``, ``clicked`` and ``platform``.  A path
    is a run of impressions up to the next click or the end of the log.
    ``steps`` are the transitions that an event completes, as ``(source, target)``;
    their states are platforms, ``start``, ``clicked`` and ``unclicked``.
    """
    order = Window.partitionBy("user_key").orderBy("time", "clicked", "platform")
    before = F.lag(F.struct("clicked", "platform")).over(order)
    placed = events.distinct().select(
        "user_key", "clicked", F.col("platform").cast("string").alias("platform"), before.alias("before"),
        F.lead("clicked").over(order).isNull().alias("last"),
        F.coalesce(F.count_if("clicked").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("path"),
    )
    follows = F.coalesce(~F.col("before.clicked"), F.lit(False))
    source = F.when(follows, F.col("before.platform").cast("string")).otherwise("start")
    step = lambda a, b: F.struct(a.alias("source"), b.alias("target"))
    shown = F.array_compact(F.array(
        step(source, F.col("platform")), F.when(F.col("last"), step(F.col("platform"), F.lit("unclicked")))
    ))
    return placed.where(~F.col("clicked") | follows).select(
        "user_key", "path", F.when(~F.col("clicked"), F.col("platform")).alias("platform"),
        F.when(F.col("clicked"), F.array(step(source, F.lit("clicked")))).otherwise(shown).alias("steps"),
    )


def removal_effects(steps: dict[tuple[str, str], int], platforms: list[str]) -> list[float]:
    """Per platform, the share of the chance of a click that is lost when the chain may not enter it.

    With ``visits`` to state j from i expected on the way, a path ever reaches j
    with chance ``visits[start, j] / visits[j, j]``; what follows from there is lost.
    """
    states = {name: place for place, name in enumerate(["start", *platforms])}
    moves, clicked = np.zeros((len(states), len(states))), np.zeros(len(states))
    out = np.zeros(len(states))
    for (source, target), count in steps.items():
        out[states[source]] += count
        if target in states:
            moves[states[source], states[target]] += count
        elif target == "clicked":
            clicked[states[source]] += count
    visits = np.linalg.inv(np.eye(len(states)) - moves / out[:, None])
    chance = visits @ (clicked / out)
    if not chance[0]:
        return [0.0] * len(platforms)
    return [float(v) for v in (visits[0] / np.diag(visits) * chance / chance[0])[1:]]


def platform_attribution(spark: SparkSession, events: DataFrame) -> DataFrame:
    """``(platform, paths, removal_effect, credited_clicks)`` for every ad platform with an impression.

    Paths form a first-order Markov chain.  Clicked paths are divided among the
    platforms by their removal effects.  The driver sees one row per pair of platforms.
    """
    placed = materialize(spark, impression_paths(events), "impression-paths")
    on_paths = placed.where(F.col("platform").isNotNull()).select("user_key", "path", "platform").distinct()
    paths = {r["platform"]: r["count"] for r in on_paths.groupBy("platform").count().collect()}
    counted = placed.select(F.inline("steps")).groupBy("source", "target").count().collect()
    steps = {(r["source"], r["target"]): r["count"] for r in counted}
    platforms = sorted(paths, key=int)
    effects = removal_effects(steps, platforms) if platforms else []
    clicked = sum(count for (_, target), count in steps.items() if target == "clicked")
    total = sum(effects) or 1.0
    rows = [(int(p), paths[p], effect, clicked * effect / total) for p, effect in zip(platforms, effects)]
    return spark.createDataFrame(rows, "platform int, paths long, removal_effect double, credited_clicks double")
