"""What jobs write is read back: report tables, text lines, folders, rejected lines and merged profiles."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bidlens.operators.tags import row_tag_lists, tag, tag_list_text
from bidlens.plans import identity, ingest, reports
from bidlens.plans import sql_text
from bidlens.plans.inputs import store_path
from bidlens.sinks import store
from bidlens.sinks.store import read_profile_store
from bidlens.schema import AD_LOG_WIDTH
from bidlens.sources.ingest import parse_log_lines, read_log_text, write_ad_log
from tests.compare import duck_rows
from tests.rows import log_rows


def _lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_funnel_text_lines_keep_their_measure_order(spark, odd):
    order = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins", "win_cost", "ad_payment"]
    for job, name, key in ((reports.region_funnel_strict_text, "region_strict_text", lambda r: f"({r[0]},{r[1]})"),
                           (reports.app_funnel_strict_text, "app_strict_text", lambda r: r[0])):
        rows = job(spark, odd).collect()
        lines = _lines(spark, store_path(spark, odd, name))
        numbers = {line.rsplit(",", 9)[0]: [float(x) for x in line.rsplit(",", 9)[1:]] for line in lines}
        assert numbers == {key(r): [float(r[m]) for m in order] for r in rows}
        assert len(lines) == len(rows) and all(x.endswith(".0") for x in lines[0].rsplit(",", 9)[1:8])


def test_report_tables_are_appended(spark, odd):
    path = store_path(spark, odd, "region_counts")
    once = Counter(map(tuple, reports.region_counts_report(spark, odd).collect()))
    before = Counter(map(tuple, spark.read.parquet(path).collect()))
    reports.region_counts_report(spark, odd)
    assert Counter(map(tuple, spark.read.parquet(path).collect())) == before + once


def test_region_counts_as_json(spark, odd):
    counts = {(r.provincename, r.cityname): r.ct for r in reports.region_counts_partitioned(spark, odd).collect()}
    stored = spark.read.schema("ct bigint, provincename string, cityname string").json(
        store_path(spark, odd, "region_counts_by_place_json"))
    assert {(r.provincename or "", r.cityname or ""): r.ct for r in stored.collect()} == counts


def test_rejected_lines_are_kept(spark, odd):
    rejected = sorted(map(tuple, ingest.bid_log_line_rejects(spark, odd).collect()))
    assert sorted(map(tuple, spark.read.parquet(store_path(spark, odd, "ingest_rejects")).collect())) == rejected != []


def test_text_files_become_a_typed_log(spark, tmp_path):
    source, target = tmp_path / "raw.log", str(tmp_path / "log")
    fields = [""] * AD_LOG_WIDTH
    fields[0], fields[1], fields[9], fields[80] = "s", "7", "1.5", 'a "quoted" title'
    source.write_text("\n".join([",".join(fields), "too,short", ",".join([*fields, "extra"])]) + "\n")
    write_ad_log(parse_log_lines(read_log_text(spark, str(source))), target)
    rows = spark.read.parquet(target).collect()
    assert [(r.sessionid, r.advertisersid, r.adprice, r.keywords) for r in rows] == [("s", 7, 1.5, 'a "quoted" title')] * 2


def test_tag_lines_hold_each_row_with_its_tags(spark):
    log = log_rows(spark, {"adspacetype": 2, "adspacetypename": "top"}, {"imei": "2"})
    lists = row_tag_lists(log, ["ad_slot"])
    lines = lists.select(tag_list_text(F.col("user_key"), F.col("tags")).alias("value")).collect()
    assert sorted(r.value for r in lines) == ["(IM: 1,List((LC02,1), (LNtop,1)))", "(IM: 2,List())"]


def test_code_tags_by_hand(spark):
    apps = spark.createDataFrame([("A1", "Maps"), ("A2", None)], "appid string, appname string")
    names = [("Own", "A1", "APPOwn"), (" ", "A1", "APPMaps"), ("", "A2", "APP"), ("", "A9", "APPA9"), ("", " ", None)]
    log = log_rows(spark, *({"imei": str(i), "appname": name, "appid": app} for i, (name, app, _) in enumerate(names)))
    found = {r.user_key: [t.tag for t in r.tags] for r in row_tag_lists(log, ["app"], "codes", dictionary=apps).collect()}
    assert found == {f"IM: {i}": [expected] if expected else [] for i, (_, _, expected) in enumerate(names)}

    devices = [(1, "Wifi", "移动", "D00010001 D00020001 D00030001"), (2, "4G", "联通", "D00010002 D00020002 D00030002"),
               (3, "3G", "电信", "D00010003 D00020003 D00030003"), (0, "2G", "", "D00010004 D00020004 D00030004"),
               (1, "wifi", "x", "D00010001 D00020005 D00030004")]
    log = log_rows(spark, *({"imei": str(i), "client": c, "networkmannername": n, "ispname": isp, "provincename": " ",
                             "cityname": "C", "adplatformproviderid": 100016} for i, (c, n, isp, _) in enumerate(devices)))
    found = {r.user_key: [(t.tag, t.weight) for t in r.tags] for r in row_tag_lists(log, ["device", "region", "channel"]).collect()}
    assert found == {f"IM: {i}": [(t, 1) for t in (*codes.split(), "ZCC", "CN100016")] for i, (*_, codes) in enumerate(devices)}


def test_label_profiles_of_people_sum_those_of_their_devices(spark, odd):
    people = {r.user_key: r.component for r in identity.device_id_components(spark, odd).collect()}
    expected = Counter({(person, key): 0 for key, person in people.items()})
    families = [*sql_text.CODE_FAMILIES, "business_area_wide"]
    for key, name, weight in duck_rows(odd, sql_text.profiles(families, "labels"))[1]:
        expected[people[key], name] += weight
    rows = identity.unified_profiles_labels_store(spark, odd, day="20260309").collect()
    assert {(r.component, r.tag): r.weight for r in rows} == dict(expected)
    assert len(rows) == len(expected)
    stored = read_profile_store(spark, store_path(spark, odd, "merged_profiles_labels")).where("day = '20260309'")
    assert {r.row_key for r in stored.collect()} == set(people.values())


def test_first_profiles_are_written_without_a_copy(spark, tmp_path, monkeypatch):
    copies, copy = [], store.materialize
    monkeypatch.setattr(store, "materialize", lambda *args: copies.append(args) or copy(*args))
    path = str(tmp_path / "profiles")
    for tags, made in (("a,1", 0), ("b,2", 1)):
        rows = spark.createDataFrame([("k", "20260308", tags)], "row_key string, day string, tags string")
        store.upsert_profile_days(spark, rows, path)
        assert [r.tags for r in read_profile_store(spark, path).collect()] == [tags]
        assert len(copies) == made
