"""Url verdicts: rules against plain Python, and what the trees learn from made-up urls."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidlens.llm import queries
from bidlens.llm.urls import UrlRule, entropy, judge_urls


def plain_verdict(url, rules):
    """Host, path, and site and verdict of the longest rule that fits."""
    _, known, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if known else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if known else ""
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in rules if (host == (name := r.site.partition("/")[0]) or host.endswith("." + name))
               and path.startswith(r.site[len(name):])]
    best = max(fitting, key=lambda r: len(r.site), default=None)
    return host, path, best and best.site, best and best.verdict


def test_rules_match_plain_version(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    found = queries.url_verdicts(spark, sf001).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path, site, verdict = plain_verdict(urls[r.page_id], queries.URL_RULES)
        assert (r.host, r.path, r.rule) == (host, path, site)
        assert r.verdict == verdict or (site is None and r.verdict in ("allow", "block"))


def test_entropy(spark):
    texts = ["", "a", "aab", "abcd", "ééa b//", "z" * 5000 + "y"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", entropy(F.col("t")).alias("e")).collect()
    for r in found:
        shares = [n / len(r.t) for n in Counter(r.t).values()]
        assert r.e == pytest.approx(-sum(s * math.log2(s) for s in shares), abs=1e-9)


def test_trees_learn_how_blocked_urls_are_written(spark):
    # Made-up urls: those to block are long, deep and full of digits and parameters.
    rng = random.Random(1)
    plain = lambda host: f"https://{host}/{rng.choice(['news', 'about', 'guide'])}/{rng.choice(['first', 'second'])}-page"
    spam = lambda host: f"https://{host}/" + "/".join(str(rng.getrandbits(40)) for _ in range(5)) + "?a=1&b=2&c=3"
    rows = [(i, make(f"{rng.choice(['a', 'b', 'c'])}{i % 40}.{known}"))
            for i in range(1200) for make, known in [(spam, "bad.org") if i % 2 else (plain, "good.org")]]
    rows += [(10_000 + i, (spam if i % 2 else plain)(f"site{i}.org")) for i in range(200)]
    rules = [UrlRule("block", "bad.org/"), UrlRule("allow", "good.org/")]
    found = judge_urls(spark, spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert all((r.verdict == "block") == bool(r.page_id % 2) for r in found if r.rule)
    right = [(r.verdict == "block") == bool(r.page_id % 2) for r in found if not r.rule]
    assert len(right) == 200 and sum(right) >= 195


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "no scheme", 0), (4, "http://", 0), (5, "http://A.com?x=/", 0), (6, "http://a.com/", 0),
            (6, "http://a.com/", 0), (None, "x://b.net/es/1#a://b", 0), (7, "http://b.org/" + "é9" * 50_000, 0), (8, "a\n://com/", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host int")
    found = {(r.page_id, r.host, r.path[:4], r.rule) for r in judge_urls(spark, pages, queries.URL_RULES).collect()}
    assert found == {(1, "", "", None), (2, "", "", None), (3, "", "", None), (4, "", "", None), (5, "a.com", "", None),
                     (6, "a.com", "/", "com/"), (None, "b.net", "/es/", "net/es/"), (7, "b.org", "/é9é", None), (8, "com", "/", "com/")}
    assert judge_urls(spark, pages.limit(0), queries.URL_RULES).collect() == []
    assert {r.verdict for r in judge_urls(spark, pages, [UrlRule("block", "net/")]).collect()} == {"block"}
    assert {r.verdict for r in judge_urls(spark, pages, []).collect()} == {"allow"}
