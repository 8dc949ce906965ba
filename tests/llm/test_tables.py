"""Mixtures, token counts, archives, nearest vectors and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidlens.llm import queries
from bidlens.llm.mixing import leaf_budgets, mix_sources
from bidlens.llm.neighbours import nearest_neighbours
from bidlens.llm.tokens import LONG_WORD_BLOCK, TRIE_WORD_CHARS, TokenTrie, count_tokens
from bidlens.llm.warc import archive_round_trip, record_summary


def budgets(spark, leaves, weights, budget, epochs=1):
    rows = spark.createDataFrame([(list(p), s) for p, s in leaves.items()], "path array<string>, supply long")
    return {tuple(r.path): r.budget for r in leaf_budgets(spark, rows, 2, weights, budget, epochs).collect()}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100, ("b", "y"): 100}
    assert budgets(spark, leaves, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 25, ("b", "y"): 25}
    # All of a is not enough for its half: b makes up for it.
    assert budgets(spark, leaves, {("a",): 3}, 240) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 65, ("b", "y"): 65}
    assert budgets(spark, leaves, {("a",): 0}, 1000, 2) == {("b", "x"): 200, ("b", "y"): 200}
    # What an excluded leaf holds is no supply: b makes up for it.
    leaves = {("a", "x"): 900, ("a", "y"): 100, ("b", "z"): 1000}
    assert budgets(spark, leaves, {("a", "x"): 0}, 1000) == {("a", "y"): 100, ("b", "z"): 900}


def plain_budgets(supply, weights, given, epochs, above=()):
    """Budgets by path: siblings share by weight, those that run out first leave their part to the others."""
    depth, budgets = len(above), {}
    most = Counter()
    for path, tokens in supply.items():
        if path[:depth] == above and all(weights.get(path[:i], 1) > 0 for i in range(1, len(path) + 1)):
            most[path[: depth + 1]] += tokens * epochs
    most = {node: limit for node, limit in most.items() if limit}
    open_nodes = sorted(most, key=lambda node: most[node] / weights.get(node, 1))
    while open_nodes:
        node, total = open_nodes[0], sum(weights.get(n, 1) for n in open_nodes)
        part = min(most[node], given * weights.get(node, 1) / total)
        given -= part
        open_nodes.pop(0)
        if node in supply:
            budgets[node] = int(part + 1e-6)
        else:
            budgets |= plain_budgets(supply, weights, part, epochs, node)
    return budgets


def test_mixture_matches_plain_version(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang", "source", *(
        F.xxhash64(F.lit(17), F.lit(epoch), "doc_id").alias(f"order{epoch}") for epoch in range(3))).collect()
    leaves = defaultdict(list)
    for d in docs:
        form = "note" if len(d.text or "") < 500 else "article" if len(d.text) < 10_000 else "book"
        leaves[form, d.lang or "", d.source or ""].append((d, -(-len((d.text or "").encode()) // 4)))
    supply = {path: sum(n for _, n in rows) for path, rows in leaves.items()}
    budgets = plain_budgets(supply, queries.MIXTURE, sum(supply.values()) * queries.MIXTURE_SHARE, queries.MIXTURE_EPOCHS)
    want = set()
    for path, budget in budgets.items():
        whole, rest = divmod(budget, supply[path])
        want |= {(d.doc_id, *path, epoch, n) for d, n in leaves[path] for epoch in range(whole)}
        for d, n in sorted(leaves[path], key=lambda row: row[0][f"order{whole}"]):
            rest -= n
            if rest < 0:
                break
            want.add((d.doc_id, *path, whole, n))
    assert {tuple(r) for r in queries.source_mixture(spark, sf0001).collect()} == want


def test_mixture_fills_leaves_in_seeded_order(spark):
    docs = spark.createDataFrame([(i, "abcd" * (1 + i % 7), "big" if i % 3 else "small", "x") for i in range(3000)],
                                 "doc_id long, text string, source string, budget string")
    take = lambda: mix_sources(spark, docs, [F.col("source")], {("small",): 3.0}, 0.5, max_epochs=3)
    rows = take().collect()
    supply = {s: sum(1 + i % 7 for i in range(3000) if (s == "big") == bool(i % 3)) for s in ("big", "small")}
    used = Counter()
    for r in rows:
        used[r.source] += r.mix_tokens
    total = sum(supply.values())
    assert total * 0.375 - 7 <= used["small"] <= total * 0.375
    assert total * 0.125 - 7 <= used["big"] <= total * 0.125
    epochs = Counter((r.doc_id, r.mix_epoch) for r in rows)
    assert max(epochs.values()) == 1
    first = {r.doc_id for r in rows if r.source == "small" and r.mix_epoch == 0}
    assert first == set(range(0, 3000, 3))  # the first epoch is whole before a second begins
    assert sorted(epochs) == sorted((r.doc_id, r.mix_epoch) for r in take().collect())


def test_mixture_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "text here", None), (None, "more text", "a"), (4, "same", "a"), (4, "same", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string").withColumn("_Plan", F.lit(1))
    mixed = mix_sources(spark, docs, [F.col("path")], {}, 1.0)
    assert {r.text for r in mixed.collect()} >= {"text here", "more text", "same"}
    assert mix_sources(spark, docs.limit(0), [F.col("path")], {}, 1.0).count() == 0


def test_trie_counts_match_plain_search():
    pieces = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -3.0, "▁ab": -4.6, "abab": -5.5, "a": -3.5, "ba": -2.2}
    trie = TokenTrie(pieces)

    def plain(word):
        word = "▁" + word
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + trie.unknown * size, -best[end - 1][1] - size)]
            ways += [(best[s][0] + pieces[word[s:end]], -best[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            score, count = max(ways)
            best.append((score, -count))
        return best[-1][1]

    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abé"), n)) for n in rng.integers(1, 12, 500)] + ["ab" * TRIE_WORD_CHARS]
    assert [trie[w] for w in words] == [plain(w) for w in words]


def test_long_words_are_counted_as_one():
    trie = TokenTrie({"▁": -3.0, "a": -3.0, "b": -3.0, "abc": -2.0, "c": -3.0, "cab": -2.5})
    assert trie["abc" * LONG_WORD_BLOCK] == 1 + LONG_WORD_BLOCK


def test_no_piece_is_looked_up_where_none_can_begin():
    class Counted(dict):
        asked = 0

        def get(self, *key):
            Counted.asked += 1
            return super().get(*key)

    trie = TokenTrie({"▁": -3.0, "a": -3.0, "b": -3.0, "a long piece": -9.0})
    trie.endings = Counted(trie.endings)
    assert trie["ab" * 15] == 31
    assert Counted.asked <= 2 * 31


def test_token_counts_of_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \t", 0), (None, "the", 0), (4, "x" * 300_000, 0), (4, "the the", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = {(r.doc_id, r.n_words): r.n_tokens for r in count_tokens(docs).collect()}
    assert found[1, 0] == found[2, 0] == found[3, 0] == 0
    assert found[4, 2] == 2 * found[None, 1] == 2
    assert found[4, 1] > 1000
    assert count_tokens(docs.limit(0)).count() == 0


def plain_records(pages):
    payloads = [(r.page_id, (r.html or "").encode()) for r in pages]
    first = {}
    for page_id, payload in payloads:
        first[payload] = min(page_id, first.get(payload, page_id))
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = first[payload] != page_id
        yield page_id, len(payload), digest, "revisit" if again else "response", first[payload] if again else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archived_pages_round_trip(spark, folder, request):
    data = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{data}/pages.parquet").collect()
    found = [tuple(r)[:5] for r in queries.page_archive(spark, data).collect()]
    assert sorted(found, key=str) == sorted(plain_records(pages), key=str)


def test_large_payloads_travel_in_chunks(spark):
    long = "aé😀\r\n\r\nWARC/1.1\r\n" * 5000
    rows = [(3, "u\r\nX: y", long, 1), (1, None, "", 1), (2, "u", None, 1), (5, "u", long, 1), (None, "u", "z", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, data int")
    chunks = archive_round_trip(spark, pages, chunk_bytes=1000)
    parts = defaultdict(dict)
    for r in chunks.collect():
        assert len(r.data) <= 1000
        parts[r.page_id][r.chunk_no] = r.data
    assert b"".join(parts[3][i] for i in range(len(parts[3]))).decode() == long
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in record_summary(chunks).collect()}
    size = len(long.encode())
    assert found == {3: ("response", None, size), 5: ("revisit", 3, size), 1: ("response", None, 0),
                     2: ("revisit", 1, 0), None: ("response", None, 1)}
    apart = record_summary(archive_round_trip(spark, pages, min_revisit_bytes=1)).where("page_id = 2").first()
    assert apart.record_type == "response"
    assert archive_round_trip(spark, pages.limit(0)).count() == 0


def test_nearest_vectors_recall_and_scores(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows}
    found = defaultdict(list)
    for r in queries.nearest_vectors(spark, sf001).orderBy("query_id", "rank").collect():
        assert abs(r.score - np.sqrt(((vectors[r.query_id] - vectors[r.vec_id]) ** 2).sum())) < 1e-12
        found[r.query_id].append(r.vec_id)
    hits = []
    for query in (i for i in vectors if i % 100 == 0):
        others = sorted((float(np.sqrt(((vectors[query] - v) ** 2).sum())), i) for i, v in vectors.items() if i != query)
        assert len(found[query]) == 10
        hits.append(len({i for _, i in others[:10]} & set(found[query])) / 10)
    assert np.mean(hits) >= 0.9


def test_large_partitions_are_cut_again(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(200, 8)) * 5
    vectors = centres[rng.integers(0, 200, 12_000)] + rng.normal(size=(12_000, 8)) * 0.3
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest_neighbours(spark, rows, F.col("vec_id") % 50 == 0, part_vectors=40, sample_vectors=4096).collect():
        found[r.query_id].add(r.vec_id)
    hits = []
    for query in range(0, 12_000, 50):
        distance = ((vectors - vectors[query]) ** 2).sum(1)
        distance[query] = np.inf
        hits.append(len(set(np.argsort(distance)[:10].tolist()) & found[query]) / 10)
    assert np.mean(hits) >= 0.9


def test_nearest_vectors_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 0.0], 0) for i in range(1, 30)]
    rows = [*same, (100, [1.0, 0.0], 0), (100, [1.0, 0.0], 0), (200, [3.0, 0.0], 0), (300, None, 0), (301, [0.0, 0.0], 0),
            (302, [nan, 1.0], 0), (303, [inf, 1.0], 0), (304, [None, 1.0], 0), (305, [1.0], 0), (400, [4.0], 0), (None, [1.0, 1.0], 0), (306, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = nearest_neighbours(spark, vectors, F.col("vec_id") % 100 == 0, k=10).collect()
    for query, distance in ((100, 0.0), (200, 2.0)):
        near = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert near == [(i, i, distance) for i in range(1, 11)]
    assert [(r.rank, r.vec_id, r.score) for r in found if r.query_id == 400] == [(1, 305, 3.0)]
    assert {r.query_id for r in found} == {100, 200, 400}
    assert nearest_neighbours(spark, vectors.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_what_it_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        before, after = docs.count(), kept.count()
        assert after == before if number == 3 else 0 < after < before
        if number == 0:
            left = sum(labels.get(r.doc_id) or 0 for r in kept.select("doc_id").collect())
            assert left <= 0.1 * sum(toxic or 0 for toxic in labels.values())
        docs = kept
    mixed = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) < set(mixed.columns)
    assert mixed.count() > 0


def test_pipeline_judges_rows_with_missing_and_repeated_ids(spark, sf001, tmp_path):
    def table(*rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")

    def kept(stage, docs, folder=""):
        return sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, folder).collect())

    passage, other, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    docs = table((None, passage), (None, passage), (5, passage), (5, other), (3, other), (7, third), (7, third), (None, "x y z"))
    assert kept(corpus_pipeline.drop_near_duplicates, docs) == [(0, "x y z"), (3, other), (5, passage), (7, third)]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table((None, passage), (5, passage), (5, other), (None, third))
    assert kept(corpus_pipeline.drop_contaminated, docs, str(tmp_path)) == [(0, third), (5, other)]

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    both = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    left = corpus_pipeline.drop_toxic(spark, both, sf001).groupBy(F.col("doc_id").isNull()).count().collect()
    assert len({r["count"] for r in left}) == 1 and left[0]["count"] < docs.count()


@pytest.mark.parametrize("rows", [0, None])
def test_pipeline_stages_take_odd_rows(spark, odd, rows):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("spans", F.lit("x"))
    docs = docs.limit(0) if rows == 0 else docs
    for _, stage in corpus_pipeline.STAGES:
        assert (stage(spark, docs, odd).count() > 0) == (rows is None)
