"""Importance resampling against a plain Python version over the same rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from bidlens.llm import queries
from bidlens.llm.resampling import feature_buckets, last_drawn, resample

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_sample(docs, target, buckets=10_000):
    """``(doc_id, n_features, weight, score, rank)`` of ``(doc_id, text)`` rows with filled, unique ids."""
    place = lambda w: zlib.crc32(w.encode()) % buckets
    source = Counter(place(w) for _, text in docs for w in words(text))
    wanted = Counter(place(w) for text in target for w in words(text))
    s, t = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(buckets)]
    rows, eligible = {}, []
    for doc_id, text in docs:
        found = [gain[place(w)] for w in words(text)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(found), weight, score, None]
        if len(found) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: 10 * len(eligible) // 100], 1):
        rows[doc_id][4] = rank
    return {tuple(r) for r in rows.values()}


def test_sample_matches_plain_version(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    assert {tuple(r) for r in queries.benchmark_like_documents(spark, sf001).collect()} == plain_sample(docs, target)


def test_runs_of_words(spark):
    row = spark.createDataFrame([(["a", "b", "c"],), ([],), (["a"],)], "words array<string>").select(
        feature_buckets(F.col("words"), 2, 1 << 20).alias("b")).collect()
    place = lambda *runs: [zlib.crc32(r.encode()) % (1 << 20) for r in runs]
    assert [r.b for r in row] == [place("a", "b", "c", "a b", "b c"), [], place("a")]


def test_last_drawn_among_many_copies(spark):
    scores = [5] * 400 + list(range(600))
    rows = spark.createDataFrame([(i % 3 if s == 5 else i, s) for i, s in enumerate(scores)], "doc_id long, score long")
    keys = sorted((-r.score, r.doc_id) for r in rows.collect())
    for count in (1, 300, 595, 800, 1000):
        key = last_drawn(rows, count, seed=1)
        assert tuple(rows.limit(1).select(key.alias("k")).first().k) == keys[count - 1]


def test_odd_rows(spark):
    text = "some words here " * 10
    rows = [(1, None, 1), (2, "", 1), (None, text, 1), (3, text, 1), (3, text, 1), (4, "x" * 100_000, 1), (5, "w " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    target = spark.createDataFrame([("words here",), (None,)], "text string")
    found = resample(spark, docs, target, percent=50).collect()
    assert len(found) == len(rows)
    assert sorted(r.rank for r in found if r["rank"]) == [1, 2]  # of the four with enough words
    assert {(r.weight, r["rank"]) for r in found if r.doc_id in (1, 2)} == {(0, None)}
    assert len({(r.weight, r.score) for r in found if r.doc_id == 3}) == 1
    assert len(resample(spark, docs, target, percent=100).where("rank is not null").collect()) == 4
    assert resample(spark, docs.limit(0), target).count() == 0
    assert resample(spark, docs, target.limit(0)).count() == len(rows)
