"""Funnel and count reports over the typed ad log.

Every funnel report is one grouped pass with the nine conditional
aggregates; Spark reads only the key and measure columns of the log and
aggregates partially before the single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.ids import any_id_present, primary_user_key
from bidlens.functions.text import or_empty
from bidlens.functions.times import request_time
from bidlens.operators.apps import attach_dictionary, media_app_name, resolve_app_name
from bidlens.operators.approx import distinct_estimate, quantiles
from bidlens.operators.funnel import FUNNEL_INPUT_COLUMNS, MEASURES, funnel, text_lines, with_rates
from bidlens.plans.inputs import bid_log, dictionary, store_path
from bidlens.sinks.files import append_table, write_partitioned, write_text
from bidlens.sinks.jdbc import append_jdbc_batched
from bidlens.workspace import materialize
from bidlens.plans import sql_text as _s

# Session setting naming a JDBC URL for report tables written through JDBC.
JDBC_URL_SETTING = "bidlens.jdbc.url"

DEVICE_CLASSES = {1: "手机", 2: "平板"}  # phone, tablet
DEVICE_OTHER = "其他"  # other
OS_NAMES = {1: "android", 2: "ios", 3: "wp"}
OS_OTHER = "未知"  # unknown


def _decode(col, mapping: dict, default: str):
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr.otherwise(F.lit(default))


def device_class():
    return _decode(F.col("devicetype"), DEVICE_CLASSES, DEVICE_OTHER)


def os_name():
    return _decode(F.col("client"), OS_NAMES, OS_OTHER)


def _report(spark: SparkSession, data_dir: str, report: DataFrame, table: str) -> DataFrame:
    """Materialise a report once, append it to its report table and return it."""
    done = materialize(spark, report, table)
    append_table(done, store_path(spark, data_dir, table))
    return done


def region_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-measure funnel per (province, city), inclusive rules; appended to the region report table."""
    report = funnel(bid_log(spark, data_dir), ["provincename", "cityname"])
    return _report(spark, data_dir, report, "region_report")


def region_funnel_strict_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city funnel under strict rules, exported as ``(province,city),m1,...,m9`` lines."""
    report = materialize(spark, funnel(bid_log(spark, data_dir), ["provincename", "cityname"], rules="strict"),
                         "region_strict")
    key = F.format_string("(%s,%s)", F.col("provincename"), F.col("cityname"))
    write_text(text_lines(report, key), store_path(spark, data_dir, "region_strict_text"))
    return report


def media_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per resolved app name (logged name, else dictionary name, else a fallback)."""
    log = resolve_app_name(bid_log(spark, data_dir), dictionary(spark, data_dir), "media")
    return _report(spark, data_dir, funnel(log, ["appname"]), "media_report")


def app_funnel_strict_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict-rule funnel per app name (blank names looked up), exported as ``app,m1,...,m9`` lines."""
    log = resolve_app_name(bid_log(spark, data_dir), dictionary(spark, data_dir), "strict")
    report = materialize(spark, funnel(log, ["appname"], rules="strict"), "app_strict")
    write_text(text_lines(report, F.col("appname")), store_path(spark, data_dir, "app_strict_text"))
    return report


def carrier_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, funnel(bid_log(spark, data_dir), ["ispname"]), "carrier_report")


def network_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, funnel(bid_log(spark, data_dir), ["networkmannername"]), "network_report")


def device_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    log = bid_log(spark, data_dir).withColumn("device_class", device_class())
    return _report(spark, data_dir, funnel(log, ["device_class"]), "device_report")


def os_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per decoded OS.

    When the session names a JDBC URL (``bidlens.jdbc.url``) the rows are
    inserted in batches with one transaction per partition, and an insert
    error fails the job; otherwise they are appended to a Parquet report table.
    """
    log = bid_log(spark, data_dir).withColumn("os", os_name())
    report = materialize(spark, funnel(log, ["os"]), "os_report")
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url:
        append_jdbc_batched(report, url, "os_report")
    else:
        append_table(report, store_path(spark, data_dir, "os_report"))
    return report


def region_counts(log: DataFrame) -> DataFrame:
    keys = [or_empty(F.col("provincename")).alias("provincename"), or_empty(F.col("cityname")).alias("cityname")]
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias("ct"))


def region_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (province, city), repeats included; appended to the region count table."""
    return _report(spark, data_dir, region_counts(bid_log(spark, data_dir)), "region_counts")


def region_counts_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region counts written as Parquet and JSON folders partitioned by province then city."""
    counts = materialize(spark, region_counts(bid_log(spark, data_dir)), "region_counts_partitioned")
    write_partitioned(
        counts,
        store_path(spark, data_dir, "region_counts_by_place"),
        store_path(spark, data_dir, "region_counts_by_place_json"),
        ["provincename", "cityname"],
    )
    return counts


def funnel_overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the nine inclusive measures over the whole log."""
    return funnel(bid_log(spark, data_dir))


def funnel_rates_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per appid with click-through rate and win rate (NULL when the divisor is 0)."""
    return with_rates(funnel(bid_log(spark, data_dir), ["appid"]))


def funnel_multi_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province, app, carrier, network, device and OS funnels as ``(dimension, value)`` rows, one scan.

    Each row is expanded to its six (dimension, value) pairs and aggregated
    once; the partial aggregate collapses the expansion before the shuffle.
    """
    log = attach_dictionary(bid_log(spark, data_dir), dictionary(spark, data_dir))
    dims = [
        ("province", or_empty(F.col("provincename"))),
        ("app", media_app_name()),
        ("carrier", or_empty(F.col("ispname"))),
        ("network", or_empty(F.col("networkmannername"))),
        ("device", device_class()),
        ("os", os_name()),
    ]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dims])
    expanded = log.select(*FUNNEL_INPUT_COLUMNS, F.inline(pairs))
    return funnel(expanded, ["dimension", "value"])


def hourly_funnel_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per (hour of a valid request time, province); rows without a valid time group under NULL."""
    log = bid_log(spark, data_dir).withColumn("hour", F.date_trunc("hour", request_time(F.col("requestdate"))))
    return funnel(log, [F.col("hour"), "provincename"]).select("hour", "provincename", *MEASURES)


def daily_funnel_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per (calendar day of a valid request time, appid)."""
    log = bid_log(spark, data_dir).withColumn("day", F.to_date(request_time(F.col("requestdate"))))
    return funnel(log, [F.col("day"), "appid"]).select("day", "appid", *MEASURES)


def _keyed(log: DataFrame) -> DataFrame:
    return log.where(any_id_present()).withColumn("user_key", primary_user_key()).where(
        F.col("user_key").isNotNull()
    )


def primary_key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per primary device key with its first and last valid request time."""
    keyed = _keyed(bid_log(spark, data_dir)).withColumn("_t", request_time(F.col("requestdate")))
    return keyed.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_t").alias("first_request"), F.max("_t").alias("last_request")
    )


def approx_distinct_devices_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed rows and an HLL estimate of distinct primary keys per province."""
    return distinct_estimate(_keyed(bid_log(spark, data_dir)), "provincename", "user_key")


def approx_win_price_quantiles_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win count and approximate p50 / p90 / p99 of the winning price per appid."""
    log = bid_log(spark, data_dir)
    won = log.where(
        (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    ).withColumn("price", F.col("winprice") / F.lit(1000.0))
    q = quantiles(won, "appid", "price")
    return q.select("appid", F.col("n").alias("wins"), "p50", "p90", "p99")


def coordinates_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """``long`` and ``lat`` of every log row as stored (NULL as ``''``); appended to the coordinates table."""
    coords = bid_log(spark, data_dir).select(
        or_empty(F.col("long")).alias("long"), or_empty(F.col("lat")).alias("lat")
    )
    return _report(spark, data_dir, coords, "coordinates")


# Example statement for the ad-hoc SQL job: top cities by ad spend with their billable share.
EXAMPLE_LOG_SQL = """
SELECT provincename, cityname,
       count(*) AS rows,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice ELSE 0 END) / 1000 AS win_cost
FROM ad_log
GROUP BY provincename, cityname
"""


def run_log_sql(spark: SparkSession, log: DataFrame, statement: str, view: str = "ad_log") -> DataFrame:
    """Register the log as a temporary view and run a caller's SQL statement over it."""
    log.createOrReplaceTempView(view)
    return spark.sql(statement)


def ad_hoc_log_sql(spark: SparkSession, data_dir: str, statement: str = EXAMPLE_LOG_SQL) -> DataFrame:
    return run_log_sql(spark, bid_log(spark, data_dir), statement)


# ---- expected-result SQL (DuckDB) stating what the report jobs return ---------------------------

REGION_FUNNEL_SQL = f"""
SELECT {_s.or_empty('provincename')} AS provincename, {_s.or_empty('cityname')} AS cityname,
       {_s.measures()}
FROM bid_log GROUP BY 1, 2
"""

REGION_FUNNEL_STRICT_SQL = f"""
SELECT {_s.or_empty('provincename')} AS provincename, {_s.or_empty('cityname')} AS cityname,
       {_s.measures('strict')}
FROM bid_log GROUP BY 1, 2
"""

MEDIA_FUNNEL_SQL = f"""
WITH d AS ({_s.dictionary_sql()})
SELECT CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname
            WHEN d.appid IS NOT NULL THEN coalesce(d.appname, '')
            ELSE '未知设备' END AS appname,
       {_s.measures()}
FROM bid_log l LEFT JOIN d ON coalesce(l.appid, '') = d.appid GROUP BY 1
"""

APP_FUNNEL_STRICT_SQL = f"""
WITH d AS ({_s.dictionary_sql()})
SELECT CASE WHEN {_s.not_blank('l.appname')} THEN l.appname
            WHEN d.appid IS NOT NULL THEN coalesce(d.appname, '')
            ELSE 'unknow' END AS appname,
       {_s.measures('strict')}
FROM bid_log l LEFT JOIN d ON coalesce(l.appid, '') = d.appid GROUP BY 1
"""

CARRIER_FUNNEL_SQL = f"SELECT {_s.or_empty('ispname')} AS ispname, {_s.measures()} FROM bid_log GROUP BY 1"

NETWORK_FUNNEL_SQL = (
    f"SELECT {_s.or_empty('networkmannername')} AS networkmannername, {_s.measures()} FROM bid_log GROUP BY 1"
)

DEVICE_CLASS_SQL = "CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END"
OS_NAME_SQL = "CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '未知' END"

DEVICE_FUNNEL_SQL = f"SELECT {DEVICE_CLASS_SQL} AS device_class, {_s.measures()} FROM bid_log GROUP BY 1"

OS_FUNNEL_SQL = f"SELECT {OS_NAME_SQL} AS os, {_s.measures()} FROM bid_log GROUP BY 1"

REGION_COUNTS_SQL = f"""
SELECT {_s.or_empty('provincename')} AS provincename, {_s.or_empty('cityname')} AS cityname,
       CAST(count(*) AS BIGINT) AS ct
FROM bid_log GROUP BY 1, 2
"""

OVERALL_TOTALS_SQL = f"SELECT {_s.measures()} FROM bid_log"

RATES_BY_APP_SQL = f"""
SELECT *, CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr,
          CASE WHEN bids = 0 THEN NULL ELSE wins / bids END AS win_rate
FROM (SELECT {_s.or_empty('appid')} AS appid, {_s.measures()} FROM bid_log GROUP BY 1)
"""

MULTI_DIMENSION_SQL = f"""
WITH d AS ({_s.dictionary_sql()}),
l AS (
  SELECT b.*, CASE WHEN coalesce(b.appname, '') <> '' THEN b.appname
                   WHEN d.appid IS NOT NULL THEN coalesce(d.appname, '')
                   ELSE '未知设备' END AS app_value
  FROM bid_log b LEFT JOIN d ON coalesce(b.appid, '') = d.appid),
x AS (
  SELECT 'province' AS dimension, {_s.or_empty('provincename')} AS value, * FROM l
  UNION ALL SELECT 'app', app_value, * FROM l
  UNION ALL SELECT 'carrier', {_s.or_empty('ispname')}, * FROM l
  UNION ALL SELECT 'network', {_s.or_empty('networkmannername')}, * FROM l
  UNION ALL SELECT 'device', {DEVICE_CLASS_SQL}, * FROM l
  UNION ALL SELECT 'os', {OS_NAME_SQL}, * FROM l)
SELECT dimension, value, {_s.measures()} FROM x GROUP BY 1, 2
"""

HOURLY_FUNNEL_SQL = f"""
SELECT date_trunc('hour', {_s.request_time('requestdate')}) AS hour,
       {_s.or_empty('provincename')} AS provincename, {_s.measures()}
FROM bid_log GROUP BY 1, 2
"""

DAILY_FUNNEL_SQL = f"""
SELECT CAST({_s.request_time('requestdate')} AS DATE) AS day,
       {_s.or_empty('appid')} AS appid, {_s.measures()}
FROM bid_log GROUP BY 1, 2
"""

PRIMARY_KEY_ACTIVITY_SQL = f"""
SELECT user_key, CAST(count(*) AS BIGINT) AS rows, min(t) AS first_request, max(t) AS last_request
FROM (SELECT {_s.PRIMARY_KEY} AS user_key, {_s.request_time('requestdate')} AS t FROM bid_log)
WHERE user_key IS NOT NULL GROUP BY 1
"""

COORDINATES_SQL = f"SELECT {_s.or_empty('long')} AS long, {_s.or_empty('lat')} AS lat FROM bid_log"
