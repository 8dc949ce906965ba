"""Streaming jobs over a data folder: run until all present log files are processed, then return
the published result.  Running a job again resumes from its checkpoint and counts nothing twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators.funnel import MEASURES
from bidlens.plans.inputs import dictionary, stop_word_table, store_path
from bidlens.sinks.store import latest_snapshot, path_exists
from bidlens.sources.tables import table_path
from bidlens.streaming.caps import read_cap_alerts, start_cap_alerts
from bidlens.streaming.clicks import start_click_join
from bidlens.streaming.funnel import start_hourly_windows, start_region_funnel
from bidlens.streaming.profiles import read_streaming_profiles, start_streaming_profiles
from bidlens.streaming.sources import log_stream


def _published(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(path)


def streaming_region_funnel(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Province and city funnel maintained by a streaming query over the log files."""
    root = store_path(spark, data_dir, "streaming_region_funnel")
    stream = log_stream(spark, table_path(data_dir, "bid_log"), max_files_per_trigger)
    start_region_funnel(stream, f"{root}/published", f"{root}/checkpoint").awaitTermination()
    schema = "provincename string, cityname string, " + ", ".join(
        f"{m} {'double' if m in ('win_cost', 'ad_payment') else 'bigint'}" for m in MEASURES
    )
    return _published(spark, f"{root}/published", schema)


def streaming_hourly_funnel_windows(spark: SparkSession, data_dir: str, watermark: str = "2 hours") -> DataFrame:
    """Closed hourly event-time windows per province, appended behind a watermark."""
    root = store_path(spark, data_dir, "streaming_hourly_windows")
    stream = log_stream(spark, table_path(data_dir, "bid_log"))
    start_hourly_windows(stream, f"{root}/windows", f"{root}/checkpoint", watermark).awaitTermination()
    if not path_exists(spark, f"{root}/windows"):
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, provincename string, "
            + ", ".join(f"{m} {'double' if m in ('win_cost', 'ad_payment') else 'bigint'}" for m in MEASURES)
        )
    return spark.read.parquet(f"{root}/windows")


def streaming_user_profiles(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Code-vocabulary profiles maintained incrementally; returns the current profile table."""
    root = store_path(spark, data_dir, "streaming_profiles")
    stream = log_stream(spark, table_path(data_dir, "bid_log"), max_files_per_trigger)
    start_streaming_profiles(
        spark, stream, dictionary(spark, data_dir), stop_word_table(spark, data_dir),
        f"{root}/profiles", f"{root}/checkpoint",
    ).awaitTermination()
    return read_streaming_profiles(spark, f"{root}/profiles")


def frequency_cap_alerts(
    spark: SparkSession, data_dir: str, cap: int = 3, span_hours: int = 24, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Devices with more than ``cap`` impressions within ``span_hours``, per time at which the cap is exceeded."""
    root = store_path(spark, data_dir, "frequency_cap_alerts")
    stream = log_stream(spark, table_path(data_dir, "bid_log"), max_files_per_trigger)
    start_cap_alerts(stream, f"{root}/published", f"{root}/checkpoint", cap, span_hours).awaitTermination()
    return read_cap_alerts(spark, f"{root}/published")


def stream_click_join(spark: SparkSession, data_dir: str, within: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Clicks that no late row can change any more, each with the impression that led to it."""
    root = store_path(spark, data_dir, "stream_click_join")
    stream = log_stream(spark, table_path(data_dir, "bid_log"))
    start_click_join(stream, f"{root}/clicks", f"{root}/checkpoint", within, delay).awaitTermination()
    if not path_exists(spark, f"{root}/clicks"):
        return spark.createDataFrame([], "sessionid string, click_time timestamp, impression_time timestamp, adorderid int")
    return spark.read.parquet(f"{root}/clicks")
