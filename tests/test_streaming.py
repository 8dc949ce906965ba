"""Streaming jobs: results after all files arrive equal the batch jobs, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from bidlens.operators.funnel import funnel
from bidlens.operators.profiles import sum_profiles
from bidlens.operators.tags import ALL_FAMILIES, tag_occurrences
from bidlens.plans.inputs import dictionary, stop_word_table
from bidlens.sources.tables import bid_log
from bidlens.streaming.funnel import latest_published, start_hourly_windows, start_region_funnel
from bidlens.streaming.profiles import read_streaming_profiles, start_streaming_profiles
from bidlens.streaming.sources import log_stream
from tests.compare import normalise
from tests.rows import log_rows


def _split_log(spark, data_dir, parts):
    """Write the log as ``parts`` Parquet files in two landing folders (first half, all)."""
    root = tempfile.mkdtemp(prefix="bidlens-landing-")
    log = bid_log(spark, data_dir)
    chunks = log.randomSplit([1.0] * parts, seed=3)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(root, f"part{i}"))
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return root, landing, log


def _land(root, landing, i):
    src = os.path.join(root, f"part{i}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(landing, f"p{i}-{name}"))


def test_region_funnel_resumes_without_double_counting(spark, odd):
    root, landing, log = _split_log(spark, odd, 4)
    out, ck = os.path.join(root, "published"), os.path.join(root, "ck")
    _land(root, landing, 0)
    _land(root, landing, 1)
    start_region_funnel(log_stream(spark, landing, 1), out, ck).awaitTermination()
    _land(root, landing, 2)
    _land(root, landing, 3)
    start_region_funnel(log_stream(spark, landing, 1), out, ck).awaitTermination()
    start_region_funnel(log_stream(spark, landing, 1), out, ck).awaitTermination()
    got = latest_published(spark, out)
    want = funnel(log, ["provincename", "cityname"])
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_streaming_profiles_equal_batch_profiles(spark, odd):
    root, landing, log = _split_log(spark, odd, 3)
    out, ck = os.path.join(root, "profiles"), os.path.join(root, "ck")
    d, s = dictionary(spark, odd), stop_word_table(spark, odd)
    _land(root, landing, 0)
    start_streaming_profiles(spark, log_stream(spark, landing, 1), d, s, out, ck).awaitTermination()
    _land(root, landing, 1)
    _land(root, landing, 2)
    start_streaming_profiles(spark, log_stream(spark, landing, 1), d, s, out, ck).awaitTermination()
    got = read_streaming_profiles(spark, out)
    changed = spark.read.parquet(f"{out}/changes/v=3")
    assert changed.count() < got.count(), "a batch writes only what it changed"
    want = sum_profiles(tag_occurrences(log, ALL_FAMILIES, "codes", dictionary=d, stop_words=s))
    assert normalise(got.select("user_key", "tag", "weight").collect()) == normalise(want.collect())


def test_hourly_windows_close_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="bidlens-windows-")
    landing, out, ck = (os.path.join(root, name) for name in ("landing", "windows", "ck"))
    request = {"requestmode": 1, "processnode": 3, "provincename": "P"}
    arrivals = [
        [("2026-03-02 10:05:00", 1), ("2026-03-02 10:59:59", 1), ("2026-03-02 10:30:00", 2), ("", 1)],
        [("2026-03-02 13:10:00", 1)],
        [("2026-03-02 10:10:00", 1), ("2026-03-02 13:20:00", 1)],  # the first one is three hours late
        [("2026-03-02 18:00:00", 1)],
    ]
    for rows in arrivals:
        made = log_rows(spark, *(request | {"requestdate": t, "requestmode": m, "iseffective": 1} for t, m in rows))
        made.coalesce(1).write.mode("append").parquet(landing)
        start_hourly_windows(log_stream(spark, landing), out, ck, "2 hours").awaitTermination()
    found = spark.read.parquet(out).orderBy("window_start").collect()
    assert [(str(r.window_start), str(r.window_end), r.provincename) for r in found] == [
        ("2026-03-02 10:00:00", "2026-03-02 11:00:00", "P"), ("2026-03-02 13:00:00", "2026-03-02 14:00:00", "P")]
    assert [(r.raw_requests, r.ad_requests, r.impressions, r.clicks) for r in found] == [(2, 2, 1, 0), (2, 2, 0, 0)]
