"""Cap alerts and the click join, fed in batches and stopped in between, against plain counts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from bidlens.functions.ids import primary_user_key
from bidlens.operators.attribution import ad_events
from bidlens.sources.tables import bid_log
from bidlens.streaming import jobs
from bidlens.streaming.caps import read_cap_alerts, start_cap_alerts
from bidlens.streaming.clicks import start_click_join
from bidlens.streaming.sources import log_stream
from tests.rows import log_rows


def plain_alerts(rows, cap=3, span=timedelta(hours=24)):
    """``(key, time, count)`` above the cap for ``(key, session, time)`` impressions, repeats counted once."""
    times = defaultdict(list)
    for key, _, time in set(rows):
        times[key].append(time)
    found = set()
    for key, seen in times.items():
        for t in set(seen):
            n = sum(t - span < s <= t for s in seen)
            if n > cap:
                found.add((key, t, n))
    return found


def test_cap_alerts_match_plain_counts(spark, sf001):
    events = ad_events(bid_log(spark, sf001), primary_user_key().alias("k"), "sessionid").where(~F.col("clicked"))
    rows = [(r.k, r.sessionid, r.time) for r in events.where("k is not null and time is not null").collect()]
    for _ in range(2):  # running again adds nothing
        assert {tuple(r) for r in jobs.frequency_cap_alerts(spark, sf001).collect()} == plain_alerts(rows)


def test_cap_alerts_with_late_rows_and_restarts(spark, tmp_path):
    rng, start = random.Random(4), datetime(2026, 3, 1)
    rows = [(rng.choice("ab"), f"s{rng.randrange(9)}", start + timedelta(hours=rng.randrange(120), seconds=rng.randrange(2)))
            for _ in range(60)]
    landing, out, ck = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    for part in range(4):  # in no order of time, some rows again
        made = log_rows(spark, *({"imei": k, "sessionid": s, "requestdate": str(t), "requestmode": 2, "iseffective": 1}
                                 for k, s, t in rows[part * 15 : part * 15 + 20]))
        made.coalesce(1).write.mode("append").parquet(landing)
        start_cap_alerts(log_stream(spark, landing), out, ck).awaitTermination()
        want = {(f"IM: {k}", t, n) for k, t, n in plain_alerts(rows[: part * 15 + 20])}
        assert {tuple(r) for r in read_cap_alerts(spark, out).collect()} == want
        published = spark.read.parquet(f"{out}/alerts/v={part + 1}")
        assert published.count() <= len(want)
    last_change = {tuple(r) for r in published.collect()}
    assert last_change < want, "a batch publishes only what it changed"


def test_click_join_follows_the_stream(spark, tmp_path):
    row = lambda time, mode, order=0, session="s": {
        "requestdate": f"2026-03-02 {time}", "requestmode": mode, "iseffective": 1, "adorderid": order, "sessionid": session}
    arrivals = [
        [row("10:00:00", 2, 5), row("10:20:00", 2, 8), row("10:20:00", 2, 9), row("10:30:00", 3), row("10:30:00", 3)],
        [row("10:10:00", 3), row("10:25:00", 2, 7), row("12:00:00", 3), row("10:40:00", 3, session="none")],  # late, but in time
        [row("20:00:00", 2), row("20:00:00", 3)], [row("21:00:00", 2), row("21:00:00", 3)],
    ]
    landing, out, ck = (str(tmp_path / name) for name in ("landing", "clicks", "checkpoint"))
    for rows in arrivals:
        log_rows(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        start_click_join(log_stream(spark, landing), out, ck).awaitTermination()
    found = {(r.sessionid, str(r.click_time)[11:], str(r.impression_time)[11:], r.adorderid) for r in spark.read.parquet(out).collect()}
    assert found == {("s", "10:30:00", "10:25:00", 7), ("s", "10:10:00", "10:00:00", 5), ("s", "12:00:00", "", None),
                     ("none", "10:40:00", "", None)}


def test_click_join_of_the_whole_log(spark, sf001):
    found = jobs.stream_click_join(spark, sf001)
    events = ad_events(bid_log(spark, sf001), "sessionid", "adorderid").where("time is not null").collect()
    shown = defaultdict(list)
    for e in events:
        if not e.clicked:
            shown[e.sessionid].append((e.time, e.adorderid))
    newest = max(e.time for e in events if e.clicked)
    rows = {(r.sessionid, r.click_time): (r.impression_time, r.adorderid) for r in found.collect()}
    assert rows and found.count() == len(rows)
    for (session, time), credit in rows.items():
        near = [s for s in shown[session] if time - timedelta(hours=1) <= s[0] <= time]
        assert credit == max(near, default=(None, None))
    closed = {(e.sessionid, e.time) for e in events if e.clicked and e.time < newest - timedelta(hours=4)}
    assert closed <= set(rows)
