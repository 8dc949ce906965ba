"""Laws and hand-worked cases that have no single SQL statement."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row
from pyspark.sql import functions as F

from bidlens.functions.geo import with_geohash
from bidlens.functions.numbers import strict_double, strict_int
from bidlens.operators.funnel import MEASURES, funnel
from bidlens.plans import clicks, ingest, profiling, reports
from bidlens.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA
from bidlens.operators.identity import large_star, small_star
from bidlens.operators.profiles import unpack_profiles
from bidlens.operators.tags import row_tag_lists
from bidlens.sinks.store import read_profile_store, upsert_profile_days
from bidlens.sources.tables import bid_log
from bidlens.workspace import materialize
from tests.rows import log_rows

# (requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid) -> inclusive, strict
FUNNEL_CASES = [
    ((1, 3, 1, 1, 1, 1, 7), (1, 1, 1, 1, 1, 0, 0, 2, 3), (1, 1, 1, 1, 1, 0, 0, 2, 3)),
    ((1, 4, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 1, 1, 1, 0, 1, 7), (1, 0, 0, 0, 1, 0, 0, 2, 3), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 2, 1, 1, 1, 1, 0), (1, 1, 0, 1, 0, 0, 0, 2, 3), (1, 1, 0, 1, 0, 0, 0, 0, 0)),
    ((2, 3, 1, 0, 1, 1, 7), (0, 0, 0, 0, 0, 1, 0, 0, 0), (0, 0, 0, 0, 0, 1, 0, 0, 0)),
    ((3, 0, 1, 1, 1, 0, 7), (0, 0, 0, 1, 0, 0, 1, 0, 0), (0, 0, 0, 1, 0, 0, 1, 0, 0)),
    ((3, 3, 0, 1, 1, 1, 7), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
]


def test_funnel_rule_cases(spark):
    schema = "case int, requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, " \
             "adorderid int, winprice double, adpayment double"
    rows = [(i, *flags, 2000.0, 3000.0) for i, (flags, _, _) in enumerate(FUNNEL_CASES)]
    df = spark.createDataFrame(rows, schema)
    for rules, pos in (("inclusive", 1), ("strict", 2)):
        got = {r["case"]: tuple(r[m] for m in MEASURES) for r in funnel(df, ["case"], rules, text_keys=False).collect()}
        for i, case in enumerate(FUNNEL_CASES):
            assert got[i] == tuple(float(x) if k >= 7 else x for k, x in enumerate(case[pos])), (rules, i)


def test_group_totals_equal_overall_totals(spark, odd):
    total = reports.funnel_overall_totals(spark, odd).first()
    for job in (reports.region_funnel_report, reports.carrier_funnel_report, reports.os_funnel_report):
        sums = job(spark, odd).agg(*[F.sum(m).alias(m) for m in MEASURES]).first()
        for m in MEASURES:
            assert math.isclose(sums[m], total[m], rel_tol=1e-12), (job.__name__, m)
    multi = reports.funnel_multi_dimension(spark, odd)
    per_dim = multi.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in MEASURES]).collect()
    assert len(per_dim) == 6
    for r in per_dim:
        for m in MEASURES:
            assert math.isclose(r[m], total[m], rel_tol=1e-12)


def test_strict_never_exceeds_inclusive(spark, odd):
    inc = {(r.provincename, r.cityname): r for r in reports.region_funnel_report(spark, odd).collect()}
    for r in reports.region_funnel_strict_text(spark, odd).collect():
        for m in MEASURES:
            assert r[m] <= inc[(r.provincename, r.cityname)][m] + 1e-9


def test_partitioned_counts_read_back(spark, odd):
    from bidlens.plans.inputs import store_path

    counts = {(r.provincename, r.cityname): r.ct for r in reports.region_counts_partitioned(spark, odd).collect()}
    back = spark.read.schema("ct bigint, provincename string, cityname string").parquet(
        store_path(spark, odd, "region_counts_by_place")
    )
    got = {((r.provincename or ""), (r.cityname or "")): r.ct for r in back.collect()}
    assert got == counts
    assert sum(counts.values()) == bid_log(spark, odd).count()


def test_load_writes_a_new_log_once(spark, odd, tmp_path):
    target = str(tmp_path / "log")
    ingest.log_load_audit(spark, odd, target)
    log = spark.read.parquet(target)
    assert log.columns == AD_LOG_COLUMNS
    assert log.where(" OR ".join(f"`{c}` IS NULL" for c in AD_LOG_COLUMNS)).count() == 0
    rows = log.count()
    with pytest.raises(AnalysisException):
        ingest.log_load_audit(spark, odd, target)
    assert spark.read.parquet(target).count() == rows > 0


def test_lookalikes_by_hand(spark):
    profiles = spark.createDataFrame(
        [("s1", "a", 1), ("s1", "b", 2), ("s2", "a", 2), ("same", "a", 30), ("same", "b", 20), ("half", "a", 5), ("none", "c", 4)],
        "user_key string, tag string, weight bigint")
    for seed, expected in ((["s1", "s2", "no profile"], {"same": 1.0, "half": 3 / 13 ** 0.5, "none": 0.0}),
                           ([], dict.fromkeys(["s1", "s2", "same", "half", "none"], 0.0))):
        rows = clicks.lookalikes(spark, profiles, spark.createDataFrame([(k,) for k in seed], "clicker string")).collect()
        assert {r.user_key: round(r.score, 9) for r in rows} == {k: round(v, 9) for k, v in expected.items()}


def test_geohash_vectors(spark):
    pts = [(57.64911, 10.40744, "u4pruydq"), (54.0, 135.0, "z1850n2h"), (3.0, 73.0, "t8ecj4hu"),
           (0.0, 0.0, "s0000000"), (90.0, 180.0, "zzzzzzzz")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lat double, lon double")
    got = [r.g for r in with_geohash(df, F.col("lat"), F.col("lon"), "g").collect()]
    assert got == [h for _, _, h in pts]


def test_strict_number_parsing(spark):
    values = ["12", "+7", "-3", "", "abc", "1.5", "1e3", " 12", "2147483648", "１２", "12\r", "3\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ints = [r[0] for r in df.select(strict_int(F.col("v"))).collect()]
    assert ints == [12, 7, -3, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    doubles = [r[0] for r in df.select(strict_double(F.col("v"))).collect()]
    assert doubles[:9] == [12.0, 7.0, -3.0, 0.0, 0.0, 1.5, 1000.0, 12.0, 2147483648.0]


def test_ingest_keeps_or_rejects_every_line(spark, odd):
    lines = spark.read.parquet(f"{odd}/bid_log_lines.parquet")
    kept = ingest.ingest_bid_log(spark, odd)
    rejected = ingest.bid_log_line_rejects(spark, odd)
    kept_ids = {r.line_id for r in kept.select("line_id").collect()}
    rejected_ids = {r.line_id for r in rejected.collect()}
    assert not kept_ids & rejected_ids
    assert kept_ids | rejected_ids == {r.line_id for r in lines.select("line_id").collect()}
    assert kept.columns[1:] == AD_LOG_COLUMNS
    assert [f.dataType for f in kept.schema.fields[1:]] == [f.dataType for f in AD_LOG_SCHEMA.fields]


def test_ingest_round_trip_of_typed_rows(spark, sf0001):
    from bidlens.sources.ingest import parse_log_lines

    log = bid_log(spark, sf0001)
    no_commas = " AND ".join(f"coalesce(instr({c}, ','), 0) = 0" for c, t in
                             zip(AD_LOG_COLUMNS, AD_LOG_SCHEMA.fields) if t.dataType.simpleString() == "string")
    clean = log.where(no_commas).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if f.dataType.simpleString() == "string" else F.col(c)
          for c, f in zip(AD_LOG_COLUMNS, AD_LOG_SCHEMA.fields)]
    )
    lines = clean.select(F.monotonically_increasing_id().alias("line_id"), F.concat_ws(",", *[
        F.col(c).cast("string") for c in AD_LOG_COLUMNS]).alias("line"))
    parsed = parse_log_lines(lines).collect()
    original = clean.collect()
    assert len(parsed) == len(original) > 0
    assert sorted(map(tuple, parsed), key=repr) == sorted(map(tuple, original), key=repr)


JSON_EXAMPLE = (
    '{"status": "1", "regeocode": {"addressComponent": {"businessAreas": [{"name": "North"}, [], {"name": "Quay"}]},'
    ' "pois": [{"businessarea": "North", "type": "food;cafe"}, {"businessarea": "North", "type": "food;"},'
    ' {"businessarea": [], "type": "shop"}]}}'
)


def test_area_cache_refresh_picks_earliest_reply(spark):
    import datetime as dt

    # Made-up log rows and replies: two replies cover the same cell.
    row = {c: None for c in AD_LOG_COLUMNS}
    row.update({"long": "116.397128", "lat": "39.916527", "imei": "x"})
    log = spark.createDataFrame([Row(**row)], AD_LOG_SCHEMA)
    cache = spark.createDataFrame([("wx4g0bm6", "A")], "geohash string, areas string")
    body = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"%s"}]}}}'
    replies = spark.createDataFrame(
        [(1, "116.397128,39.916527", dt.datetime(2026, 3, 2), body % "Late"),
         (2, "116.397130,39.916530", dt.datetime(2026, 3, 1), body % "Early")],
        "reply_id bigint, location string, fetched_at timestamp, body string",
    )
    from bidlens.operators.geo import refresh_area_cache

    out = {r.geohash: r.areas for r in refresh_area_cache(log, cache, replies).collect()}
    cell = [k for k in out if k != "wx4g0bm6"]
    assert len(cell) == 1 and out[cell[0]] == "Early" and out["wx4g0bm6"] == "A"


def test_profile_day_upsert_laws(spark, odd):
    history = {(r.row_key, r.day): r.tags for r in spark.read.parquet(f"{odd}/profile_history.parquet").collect()}
    merged = profiling.profile_day_upsert(spark, odd)
    rows = {(r.row_key, r.day): r.tags for r in merged.collect()}
    assert len(rows) == merged.count()
    for (key, day), tags in history.items():
        if day != profiling.DEFAULT_HISTORY_DAY:
            assert rows[(key, day)] == tags
    again = {(r.row_key, r.day): r.tags for r in profiling.profile_day_upsert(spark, odd).collect()}
    assert again == rows


def test_dictionary_publish_is_idempotent(spark, odd):
    a = sorted(tuple(r) for r in ingest.app_dictionary_publish(spark, odd).collect())
    b = sorted(tuple(r) for r in ingest.app_dictionary_publish(spark, odd).collect())
    assert a == b == sorted(tuple(r) for r in ingest.app_dictionary_table(spark, odd).collect())


def test_approximate_distinct_devices(spark, sf001):
    from bidlens.functions.ids import primary_user_key

    log = bid_log(spark, sf001)
    exact = {
        r.p: (r.rows, r.d)
        for r in log.select(F.coalesce("provincename", F.lit("")).alias("p"), primary_user_key().alias("k"))
        .where("k IS NOT NULL").groupBy("p").agg(F.count("*").alias("rows"), F.countDistinct("k").alias("d")).collect()
    }
    got = {r.provincename: (r.rows, r.devices_estimate) for r in reports.approx_distinct_devices_by_region(spark, sf001).collect()}
    assert set(got) == set(exact)
    for p, (rows, est) in got.items():
        rows_exact, d = exact[p]
        assert rows == rows_exact
        assert est == d if d < 100 else abs(est - d) <= 0.05 * d


def test_win_price_quantile_ranks(spark, sf001):
    won = (bid_log(spark, sf001).where("iseffective = 1 AND isbilling = 1 AND iswin = 1")
           .select(F.coalesce("appid", F.lit("")).alias("appid"), (F.col("winprice") / 1000).alias("p")).collect())
    prices = {}
    for r in won:
        prices.setdefault(r.appid, []).append(r.p)
    for r in reports.approx_win_price_quantiles_by_app(spark, sf001).collect():
        values = sorted(prices[r.appid])
        n = len(values)
        assert r.wins == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_packed_profiles_unpack_in_linear_time(spark):
    text = ",".join(f"t{i},1" for i in range(32_000))
    rows = [("k", "d", text), ("odd", "d", "a,3\n,b,-2,c,x,b,5,last")]
    found = unpack_profiles(spark.createDataFrame(rows, "row_key string, day string, tags string"))
    assert found.where("row_key = 'k'").count() == 32_000
    assert [(r.tag, r.weight) for r in found.where("row_key = 'odd'").collect()] == [("b", 3)]


def test_profile_store_survives_interrupted_writes(spark, tmp_path):
    root = str(tmp_path / "store")
    columns = "row_key string, day string, tags string"
    # What a stopped first run leaves behind: files, but no commit marker.
    half = spark.createDataFrame([("x", "01", "half,1")], columns)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("day").parquet(f"{root}/v=1")
    assert read_profile_store(spark, root) is None
    upsert_profile_days(spark, spark.createDataFrame([("a", "01", "t,1"), ("b", "02", "t,1")], columns), root)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("day").parquet(f"{root}/v=3")
    upsert_profile_days(spark, spark.createDataFrame([("c", "01", "t,2"), ("a", "01", "t,3")], columns), root)
    found = {(r.row_key, r.day, r.tags) for r in read_profile_store(spark, root).collect()}
    assert found == {("a", "01", "t,3"), ("c", "01", "t,2"), ("b", "02", "t,1")}


def test_label_tags_by_hand(spark):
    clients = [(1, "1 Android D00010001", 1), (2, "2 IOS D00010002", 2), (3, "3 WinPhone", 1), (9, "_其他 D00010004", 1)]
    networks = [("wifi", "WIFI D00020001"), ("4G", "4G D0020002"), ("3G", "3G D0020003"), ("2G", "2G D00020003"),
                ("Wifi", "_ D00020005")]
    cases = [({"client": c, "networkmannername": n, "ispname": "移动"}, [(ct, w), (nt, 1), ("移动", 1)])
             for c, ct, w in clients for n, nt in networks]
    for values, expected in cases:
        values["title"] = str(expected)
    found = row_tag_lists(log_rows(spark, *(v for v, _ in cases)), ["device"], "labels").collect()
    assert sorted([tuple(t) for t in r.tags] for r in found) == sorted(e for _, e in cases)


def test_ad_slot_and_keyword_tags_by_hand(spark):
    log = log_rows(spark, {"adspacetype": 3, "adspacetypename": "banner", "keywords": "abc|stop|ab|abc|123456789||ABC"},
                    {"adspacetype": 123, "adspacetypename": " ", "keywords": "stop"}, {"imei": " "})
    stop = spark.createDataFrame([("stop",), ("stop",)], "word string")
    tags = row_tag_lists(log, ["ad_slot", "keyword"], "codes", stop_words=stop)
    assert sorted([t.tag for t in r.tags] for r in tags.collect()) == [
        ["LC03", "LNbanner", "Kabc", "Kabc", "KABC"], ["LC123"]]
    assert "hashpartitioning" not in tags._jdf.queryExecution().executedPlan().toString().split("Subquery")[0]


def test_hot_key_is_split_in_both_star_steps(spark):
    names = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        ids = spark.range(60_000, numPartitions=8)
        for step, hot, least in ((large_star, "b", "b"), (small_star, "a", "a")):
            other = "a" if hot == "b" else "b"
            key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id"))
            edges = materialize(spark, ids.select(key.alias(hot), F.xxhash64("id", F.lit(1)).alias(other)), "edges")
            near = materialize(spark, edges.groupBy(F.col(least).alias("u")).agg(F.min(other).alias("m")), "near")
            joined = step(edges, near)
            joined.collect()
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
