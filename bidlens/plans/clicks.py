"""Click jobs: what earned a click, which tags click more than average, and who resembles the clickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.ids import primary_user_key
from bidlens.operators.attribution import CLICK, ad_events, credit_clicks, platform_attribution
from bidlens.plans import profiling
from bidlens.plans import sql_text as _s
from bidlens.plans.inputs import bid_log
from bidlens.workspace import materialize


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the latest impression at or before it in its session, that ad order and the delay."""
    credited = credit_clicks(bid_log(spark, data_dir))
    delay = F.unix_timestamp("click_time") - F.unix_timestamp("impression_time")
    return credited.select("sessionid", "click_time", "impression_time", "adorderid", delay.alias("delay_seconds"))


def path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clicks each ad platform adds along the devices' paths of impressions."""
    events = ad_events(
        bid_log(spark, data_dir), primary_user_key().alias("user_key"), F.col("adplatformproviderid").alias("platform")
    ).where(F.col("user_key").isNotNull() & F.col("time").isNotNull() & F.col("platform").isNotNull())
    return platform_attribution(spark, events).withColumnRenamed("platform", "adplatformproviderid")


def _clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``clicker``: each device key that is the primary key of an effective click."""
    clicks = (F.col("iseffective") == 1) & (F.col("requestmode") == CLICK)
    keys = bid_log(spark, data_dir).where(clicks).select(primary_user_key().alias("clicker"))
    return keys.where(F.col("clicker").isNotNull()).distinct()


def click_lift(spark: SparkSession, tags: DataFrame, clickers: DataFrame) -> DataFrame:
    """Per tag of ``tags`` (distinct ``user_key``, ``tag``): its devices, the clickers among them, and the lift.

    ``clickers`` holds distinct keys in ``clicker``; those without tags do not count.
    """
    marked = materialize(
        spark,
        tags.join(clickers, F.col("user_key") == F.col("clicker"), "left").select(
            "user_key", "tag", F.col("clicker").isNotNull().cast("int").alias("clicked")
        ),
        "tag-clickers",
    )
    everyone = marked.groupBy("user_key").agg(F.max("clicked").alias("clicked"))
    average = everyone.agg(F.avg("clicked")).first()[0]
    share = F.avg("clicked") / F.lit(average) if average else F.lit(None).cast("double")
    return marked.groupBy("tag").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("clicked").alias("clickers"), share.alias("lift")
    )


def audience_click_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile tag: devices, clickers among them, and how their click share compares with everyone's."""
    tags = profiling.profiles_from_published_dictionary(spark, data_dir).select("user_key", "tag")
    return click_lift(spark, tags, _clickers(spark, data_dir))


def lookalikes(spark: SparkSession, profiles: DataFrame, seed: DataFrame) -> DataFrame:
    """``(user_key, score)``: how closely each profile outside the seed resembles the seed's summed profile.

    ``profiles`` holds ``(user_key, tag, weight)``, ``seed`` distinct keys in ``clicker``.  The score
    is the cosine of both weight vectors, 0 where they share no tag or the seed is empty.
    """
    marked = materialize(
        spark,
        profiles.join(seed, F.col("user_key") == F.col("clicker"), "left").select(
            "user_key", "tag", F.col("weight").cast("double").alias("weight"), F.col("clicker").isNotNull().alias("seed")
        ),
        "seed-profiles",
    )
    wanted = materialize(
        spark, marked.where("seed").groupBy(F.col("tag").alias("seed_tag")).agg(F.sum("weight").alias("wanted")), "seed-tags"
    )
    length = wanted.agg(F.sqrt(F.sum(F.col("wanted") * F.col("wanted")))).scalar()
    others = marked.where(~F.col("seed")).join(wanted, F.col("tag") == F.col("seed_tag"), "left")
    sums = others.groupBy("user_key").agg(
        F.sum(F.col("weight") * F.col("wanted")).alias("shared"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("own")
    )
    # Rounding can lift the cosine of equal directions just above 1.
    cosine = F.least(F.try_divide(F.col("shared"), F.col("own") * length), F.lit(1.0))
    return sums.select("user_key", F.when(F.col("shared").isNull(), 0.0).otherwise(cosine).alias("score"))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that never clicked, scored by how closely their tags resemble those of the devices that did."""
    return lookalikes(spark, profiling.profiles_from_published_dictionary(spark, data_dir), _clickers(spark, data_dir))


# ---- expected-result SQL (DuckDB) ---------------------------------------------------------------

CLICK_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT sessionid, requestmode, {_s.request_time('requestdate')} AS t, adorderid, row_number() OVER () AS n
           FROM bid_log WHERE iseffective = 1 AND requestmode IN (2, 3)),
i AS (SELECT c.n, i.t, i.adorderid, row_number() OVER (PARTITION BY c.n ORDER BY i.t DESC, i.adorderid DESC) AS place
      FROM e c JOIN e i ON i.sessionid = c.sessionid AND i.t <= c.t AND i.requestmode = 2 WHERE c.requestmode = 3)
SELECT c.sessionid, c.t AS click_time, i.t AS impression_time, i.adorderid,
       CAST(epoch(c.t) - epoch(i.t) AS BIGINT) AS delay_seconds
FROM e c LEFT JOIN i ON i.n = c.n AND i.place = 1 WHERE c.requestmode = 3
"""

CLICK_LIFT_SQL = f"""
WITH p AS ({profiling.CODE_PROFILES_SQL}),
c AS (SELECT DISTINCT {_s.PRIMARY_KEY} AS k FROM bid_log WHERE requestmode = 3 AND iseffective = 1),
m AS (SELECT p.user_key, p.tag, CASE WHEN c.k IS NULL THEN 0 ELSE 1 END AS hit FROM p LEFT JOIN c ON c.k = p.user_key),
a AS (SELECT avg(hit) AS mean FROM (SELECT DISTINCT user_key, hit FROM m))
SELECT tag, count(*) AS devices, CAST(sum(hit) AS BIGINT) AS clickers, avg(hit) / nullif(any_value(mean), 0) AS lift
FROM m, a GROUP BY tag
"""

LOOKALIKE_SQL = f"""
WITH p AS ({profiling.CODE_PROFILES_SQL}),
c AS (SELECT DISTINCT {_s.PRIMARY_KEY} AS k FROM bid_log WHERE requestmode = 3 AND iseffective = 1),
s AS (SELECT tag, CAST(sum(weight) AS DOUBLE) AS w FROM p WHERE user_key IN (SELECT k FROM c WHERE k IS NOT NULL) GROUP BY tag)
SELECT user_key, coalesce(sum(p.weight * s.w) / (sqrt(sum(CAST(p.weight AS DOUBLE) * p.weight))
       * (SELECT sqrt(sum(w * w)) FROM s)), 0.0) AS score
FROM p LEFT JOIN s USING (tag) WHERE user_key NOT IN (SELECT k FROM c WHERE k IS NOT NULL) GROUP BY user_key
"""
