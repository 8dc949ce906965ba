"""Click credit by hand, and platform paths against a walk over the same events in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidlens.functions.ids import primary_user_key
from bidlens.operators.attribution import ad_events, credit_clicks, platform_attribution
from bidlens.plans import clicks
from bidlens.sources.tables import bid_log
from tests.rows import log_rows


def shown(time, order, session="s", **more):
    return {"requestmode": 2, "iseffective": 1, "requestdate": time, "adorderid": order, "sessionid": session} | more


def clicked(time, session="s", **more):
    return {"requestmode": 3, "iseffective": 1, "requestdate": time, "sessionid": session} | more


def test_click_credit_by_hand(spark):
    day = "2026-03-02 "
    log = log_rows(
        spark,
        shown(day + "10:00:00", 5), shown(day + "10:00:00", 9), shown("", 99), shown(day + "10:00:30", 1),
        clicked(day + "10:00:00"), clicked(day + "10:00:00"), clicked(day + "10:00:29"), clicked(day + "10:00:30"),
        clicked(""), clicked("0000-00-00 00:00:00"), clicked(day + "09:59:59"),
        shown(day + "10:00:00", 7, ""), clicked("2026-03-05 00:00:00", ""), clicked(day + "11:00:00", "alone"),
        shown(day + "10:59:59", 3, "alone", iseffective=0), clicked(day + "10:00:40", iseffective=0),
    )
    found = Counter((r.sessionid, str(r.click_time)[11:], str(r.impression_time)[11:], r.adorderid) for r in credit_clicks(log).collect())
    assert found == {
        ("s", "10:00:00", "10:00:00", 9): 2, ("s", "10:00:29", "10:00:00", 9): 1, ("s", "10:00:30", "10:00:30", 1): 1,
        ("s", "", "", None): 2, ("s", "09:59:59", "", None): 1, ("", "00:00:00", "10:00:00", 7): 1,
        ("alone", "11:00:00", "", None): 1,
    }


def plain_attribution(events):
    """Paths, removal effect and credited clicks per platform, by solving the chain anew without each platform."""
    steps, on_path, by_key = Counter(), Counter(), {}
    for key, time, click, platform in set(events):
        by_key.setdefault(key, []).append((time, click, platform))
    for rows in by_key.values():
        path = []
        for _, click, platform in [*sorted(rows), (None, None, None)]:
            if click is False:
                path.append(platform)
            elif path:
                steps.update(zip(["start", *path], [*path, "clicked" if click else "unclicked"]))
                on_path.update(set(path))
                path = []
    total = Counter()
    for (source, _), n in steps.items():
        total[source] += n

    def chance(without=None):
        reach = Counter(clicked=1.0)
        for _ in range(3000):
            new = Counter(clicked=1.0)
            for (source, target), n in steps.items():
                new[source] += n / total[source] * (0.0 if target == without else reach[target])
            reach = new
        return reach["start"]

    whole, clicks_ = chance(), sum(n for (_, t), n in steps.items() if t == "clicked")
    effect = {p: 1 - chance(p) / whole if whole else 0.0 for p in on_path}
    share = sum(effect.values()) or 1.0
    return {p: (on_path[p], effect[p], clicks_ * effect[p] / share) for p in on_path}


def assert_attribution(found, want):
    got = {r[0]: tuple(r)[1:] for r in found}
    assert got.keys() == want.keys()
    for platform, values in want.items():
        assert got[platform] == pytest.approx(values, abs=1e-9)


def test_paths_match_plain_walk(spark, sf001):
    events = ad_events(bid_log(spark, sf001), primary_user_key().alias("k"), "adplatformproviderid")
    rows = [(r.k, r.time, r.clicked, r.adplatformproviderid) for r in events.where("k is not null and time is not null").collect()]
    assert_attribution(clicks.path_attribution(spark, sf001).collect(), plain_attribution(rows))


def test_paths_of_made_up_events(spark):
    rng = random.Random(5)
    rows = [(f"d{rng.randrange(30)}", rng.randrange(60), rng.random() < 0.2, rng.randrange(4)) for _ in range(600)]
    schema = "user_key string, time long, clicked boolean, platform int"
    events = spark.createDataFrame(rows + rows[:50], schema)
    assert_attribution(platform_attribution(spark, events).collect(), plain_attribution(rows))
    never = events.where(~F.col("clicked"))
    assert {(r.removal_effect, r.credited_clicks) for r in platform_attribution(spark, never).collect()} == {(0.0, 0.0)}
    assert platform_attribution(spark, events.where("clicked")).collect() == []


def test_click_lift_by_hand(spark):
    tags = spark.createDataFrame([(k, t) for k, ts in {"a": "xyz", "b": "xy", "c": "xw", "d": "x"}.items() for t in ts],
                                 "user_key string, tag string")
    clickers = spark.createDataFrame([("a",), ("c",), ("untagged",)], "clicker string")
    found = {r.tag: (r.devices, r.clickers, r.lift) for r in clicks.click_lift(spark, tags, clickers).collect()}
    assert found == {"x": (4, 2, 1.0), "y": (2, 1, 1.0), "z": (1, 1, 2.0), "w": (1, 1, 2.0)}
    found = {r.tag: (r.clickers, r.lift) for r in clicks.click_lift(spark, tags, clickers.where("clicker = 'c'")).collect()}
    assert found == {"x": (1, 1.0), "y": (0, 0.0), "z": (0, 0.0), "w": (1, 4.0)}
    assert {r.lift for r in clicks.click_lift(spark, tags, clickers.limit(0)).collect()} == {None}
