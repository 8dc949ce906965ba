"""Quality, toxicity and page-text models: held-out accuracy on the tables, and odd rows."""

from __future__ import annotations

import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.llm import queries
from bidlens.llm.html import ContentModel, extract_main_text, fit_content_model, main_text
from bidlens.llm.quality import fit_labelled, fit_ranking, quality_scores, text_measures
from bidlens.llm.samples import labelled_sample
from bidlens.llm.toxicity import (
    BLOCK_TEXTS,
    WORD,
    Potentials,
    Tagger,
    chain_marginals,
    distinct_contexts,
    fit_tagger,
    toxic_spans,
    toxicity,
)

DOCS = "doc_id long, text string, score string, label string"
ODD_DOCS = [(1, None, "x", "x"), (2, "", "x", "x"), (3, " \n ", None, None), (None, "some words here", "x", "x"),
            (4, "a plain text of words.", "x", "x"), (4, "a plain text of words.", "x", "x"),
            (5, "long words " * 60_000, "x", "x")]


def held_out_accuracy(found, data_dir, spark, label):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col(label).isNotNull())
    judged = found.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col(label)).cast("int"))
    return judged.agg(F.avg(judged.columns[0])).first()[0]


def test_quality_on_held_out_rows(spark, sf001):
    assert held_out_accuracy(queries.quality_ranking(spark, sf001), sf001, spark, "quality") > 0.95


def test_toxicity_on_held_out_rows(spark, sf001):
    assert held_out_accuracy(queries.toxic_documents(spark, sf001), sf001, spark, "toxic") > 0.95


@pytest.mark.parametrize("scores, label", [(quality_scores, "quality"), (toxicity, "toxic")])
def test_scores_of_odd_rows(spark, scores, label):
    docs = spark.createDataFrame(ODD_DOCS, DOCS)
    for rows in ([], [(1, 1), (2, None), (None, 0)], [(1, 0), (4, 1), (4, 0), (9, 1)]):
        labels = spark.createDataFrame(rows, f"doc_id long, {label} int")
        found = scores(docs, labels).select("doc_id", "score").collect()
        assert len(found) == len(ODD_DOCS)
        assert all(0 <= r.score <= 1 for r in found)
        assert len({r.score for r in found if r.doc_id == 4}) == 1
    assert scores(docs.limit(0), labels).count() == 0


def test_ranking_prefers_the_better_text():
    good = [f"Sentence {i} has several different words, and ends well." for i in range(50)]
    bad = [f"word{i} " * 40 for i in range(50)]
    ranking = fit_ranking(np.array([text_measures(t) for t in good + bad]), np.arange(100) < 50)
    scores = ranking.score(np.array([text_measures(t) for t in good + bad]))
    assert scores[:50].min() > scores[50:].max()


def test_ranking_fits_the_preferences_of_all_pairs():
    """The weights learned are those of the best fit to every pair of a good and a bad text."""
    rng = np.random.default_rng(6)
    good = np.arange(60) < 25
    measures = rng.normal(size=(60, 3)) + good[:, None] * [0.8, -0.3, 0.0]
    found = fit_ranking(measures, good)
    x = (measures - measures.mean(0)) / measures.std(0)
    ahead = np.array([a - b for a in x[good] for b in x[~good]])
    weights = np.zeros(3)
    for _ in range(3000):
        slope = ahead.T @ (1 / (1 + np.exp(ahead @ weights))) / len(ahead)
        weights += 0.5 * (slope - 1e-3 * weights)
    assert np.allclose(found.weights, weights, atol=0.02)


def test_ranking_of_spread_rows_is_that_of_rows_in_memory(spark):
    rng = np.random.default_rng(8)
    measures = rng.normal(size=(6000, len(text_measures(""))))
    good = rng.random(6000) < 1 / (1 + np.exp(-measures[:, 0]))
    rows = spark.createDataFrame([(m.tolist(), bool(g)) for m, g in zip(measures, good)], "measures array<double>, good boolean")
    found, whole = fit_labelled(rows.repartition(5)), fit_ranking(measures, good)
    assert np.allclose(found.weights, whole.weights, atol=1e-6)
    assert np.isclose(found.cut, whole.cut, atol=1e-6)


def test_long_documents_teach_quality_too(spark):
    good = [(i, f"Sentence {i} has several different words, and ends well.\n" * 1000, 1) for i in range(20)]
    bad = [(i, f"word{i} " * 9000, 0) for i in range(20, 40)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(rows.select("doc_id", "text"), rows.select("doc_id", "quality")).collect()}
    assert min(scores[i] for i in range(20)) > max(scores[i] for i in range(20, 40))


def test_copies_of_a_document_never_add_up_in_a_sample(spark):
    docs = spark.range(100_000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(1, "another"), (2, "b"), (4, "c")], "doc_id long, text string"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 9)], "doc_id long, quality int")
    found = labelled_sample(docs, labels, "quality")
    assert sorted(found["text"]) == sorted(t for i, t in ((1, "another"), (2, "b"), (4, "c")) if zlib.crc32(str(i).encode()) % 5)


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    potential, moves = rng.normal(size=(1, 6)), rng.normal(size=(2, 2))
    weight, on, counts = 0.0, np.zeros(6), np.zeros((2, 2))
    for path in range(64):
        states = [(path >> t) & 1 for t in range(6)]
        score = np.exp(sum(potential[0, t] * s for t, s in enumerate(states))
                       + sum(moves[a, b] for a, b in zip(states, states[1:])))
        weight += score
        on += score * np.array(states)
        for a, b in zip(states, states[1:]):
            counts[a, b] += score
    found, moved = chain_marginals(potential, moves)
    assert np.allclose(found[0], on / weight)
    assert np.allclose(moved, counts / weight)


def test_long_texts_are_tagged_as_one_chain():
    rng = np.random.default_rng(4)
    moves = np.array([[0.0, -2.0], [-1.5, 2.5]])
    weights = {f"={chr(97 + i)}": float(w) for i, w in enumerate(rng.normal(size=26))}
    texts = [[chr(97 + i) for i in rng.integers(0, 26, n)] for n in (300, 0, 64, 5, 129)]
    tagger = Tagger(weights, -0.2, moves, np.zeros(3))
    for words, found in zip(texts, tagger.marginals(texts, Potentials(weights, -0.2))):
        whole = np.array([[*(weights[f"={w}"] - 0.2 for w in words), -30.0]])
        assert np.allclose(found, chain_marginals(whole, moves)[0][0, :-1], atol=1e-7)


def test_toxic_spans_are_offsets_of_the_offending_words():
    # Made-up insults for this test.
    rng = np.random.default_rng(0)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    clean = [" ".join(rng.choice(plain, 40)) for _ in range(200)]
    toxic = [" ".join([*rng.choice(plain, 20), "grobnik", *rng.choice(plain, 20)]) for _ in range(200)]
    tagger = fit_tagger(clean + toxic, np.arange(400) >= 200)
    text = "wab wcd, Grobnik! wef"
    found = tagger.marginals([WORD.findall(text)], Potentials(tagger.weights, tagger.bias))[0]
    assert [text[a:b] for a, b, _ in toxic_spans(text, found)] == ["Grobnik"]
    assert tagger.document_score(found) > 0.5


def test_training_texts_are_tagged_a_few_at_a_time(monkeypatch):
    # Made-up insults for this test.
    rng = np.random.default_rng(1)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    texts = [" ".join([*rng.choice(plain, 20), *["grobnik"] * (i % 2), *rng.choice(plain, 20)]) for i in range(400)]
    sizes, marginals = [], Tagger.marginals

    def tagged(self, words, potentials):
        sizes.append(len(words))
        return marginals(self, words, potentials)

    monkeypatch.setattr(Tagger, "marginals", tagged)
    fit_tagger(texts, np.arange(400) % 2 == 1)
    assert sum(sizes) == 400 and max(sizes) <= BLOCK_TEXTS


def test_contexts_are_counted_once():
    rng = np.random.default_rng(9)
    texts = [list(rng.choice(list("abcd"), n)) for n in (0, 1, 2, 30, 200)]
    plain = {c for words in texts for c in zip(["", *words], words, [*words[1:], ""])}
    assert distinct_contexts(texts) == Counter(word for _, word, _ in plain)
    assert distinct_contexts([]) == Counter()


def test_tree_marginals_match_enumeration():
    model = ContentModel({"a": 0.7, "b": -1.1, "c": 0.2}, np.array([[0.5, -0.3], [-0.9, 1.2]]))
    # The last node is a side block: independent of its parent.
    parents, features = [-1, 0, 0, 1, 1], [["a"], ["b"], ["c"], ["a", "c"], ["b", "other-word"]]
    model.weights["other-word"] = 0.4
    own = [sum(model.weights[f] for f in fs) for fs in features]
    weight, on, counts = 0.0, np.zeros(5), np.zeros((2, 2))
    for number in range(32):
        states = [(number >> n) & 1 for n in range(5)]
        score = np.exp(sum(o * s for o, s in zip(own, states))
                       + sum(model.pairs[states[parents[n]], states[n]] for n in range(1, 4)))
        weight += score
        on += score * np.array(states)
        for n in range(1, 4):
            counts[states[parents[n]], states[n]] += score
    found, pairs = model.marginals(parents, features)
    assert np.allclose(found, on / weight)
    assert np.allclose(pairs, counts / weight)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Head</h1><p>One &amp; <b>t</b>wo.<br>Three<p>Four</article>
<section id="comments"><article><p>I disagree with all of this.</p></article></section>
<form><p>Your mail</p></form><aside>Related pages</aside><script>var a="</p>";</script><footer>&copy; 2020</footer>"""


def test_main_text_leaves_out_the_rest_of_the_page():
    model = fit_content_model([PAGE] * 20)
    assert main_text(PAGE, model) == "Head One & two. Three Four"
    layout = PAGE.replace("<article><h1>", '<div class="post-content"><h1>').replace("Four</article>", "Four</div>")
    assert main_text(layout, model) == "Head One & two. Three Four"


LONG = "A long sentence with many words in it, about the weather and the people here."
# Made-up pages of several layouts, each with the main text it holds.
LAYOUTS = [
    (f"<p>{LONG}</p><div class=newsletter-signup>Sign up</div><div class=related><a href=1>More</a></div>"
     f"<div class=share>Share</div><p>End.</p>", f"Head {LONG} End."),
    (f"<p>{LONG}</p><table><tr><th>Year</th><td>1</td></tr></table><ul><li>See the <a href=1>source</a></li></ul>"
     f"<figure><figcaption>Seen here</figcaption></figure><p hidden>Draft</p>", f"Head {LONG} Year 1 See the source Seen here"),
    (f"<p>{LONG}</p><div class=commentlist><p>{LONG}</p></div><aside>{LONG}</aside>", f"Head {LONG}"),
]
FRAMES = [
    "<nav><a href=1>Home</a></nav><article><header><h1>Head</h1></header>{}</article><footer>Terms</footer>",
    "<div id=topnav><a href=1>Home</a></div><div class='content has-sidebar'><h1>Head</h1>{}</div><div class=sidebar>Side</div>",
    "<div role=banner>Site</div><h1>Head</h1>{}<div role=contentinfo>Terms</div>",
]


@pytest.mark.parametrize("frame", FRAMES)
def test_main_text_of_other_layouts(frame):
    model = fit_content_model([PAGE] * 20)
    for inside, expected in LAYOUTS:
        assert main_text(frame.format(inside), model) == expected


# Made-up pages whose side words name the topic, or whose form holds the whole page.
TOPICS = [
    (f'<article><h1>Head</h1><section id="discussion"><h2>Discussion</h2><p>{LONG}</p><p>So be it.</p></section></article>',
     f"Head Discussion {LONG} So be it."),
    (f'<article><h1>Head</h1><h2 id="search-methods">Search methods</h2><p>{LONG}</p></article>',
     f"Head Search methods {LONG}"),
    (f'<form id="form1"><nav><a href=1>Home</a></nav><article><h1>Head</h1><p>{LONG}</p></article></form>', f"Head {LONG}"),
    (f'<form id="form1"><div id=header>Site</div><h1>Head</h1><p>{LONG}</p><div class=sidebar>Side</div></form>',
     f"Head {LONG}"),
    ('<article><h1>Head</h1><section id="discussion"><h2>Discussion</h2><p>Both agree.</p></section></article>',
     "Head Discussion Both agree."),
    ('<article><section id="newsletter"><h2>Newsletter</h2><p>It began in 1990.</p></section></article>', "Newsletter It began in 1990."),
]
# Made-up pages with the class names of common site builders, highlighters and formulas.
BUILDERS = [
    (f'<div class="elementor-widget elementor-widget-text-editor"><div class="elementor-widget-container"><h1>Head</h1><p>{LONG}</p>'
     f'</div></div><div class="widget widget_recent_entries"><a href=1>Old</a></div>', f"Head {LONG}"),
    (f'<article><div class="elementor-widget elementor-widget-heading"><h1>Head</h1></div><div class="elementor-widget"><p>{LONG}</p>'
     f'</div></article>', f"Head {LONG}"),
    (f'<article class="post-12 post type-post category-search tag-cookies hentry"><h1>Head</h1><p>{LONG}</p></article>', f"Head {LONG}"),
    (f'<article><p>{LONG}</p><pre><code>x = 1 <span class="hljs-comment"># first</span> <span class="token comment"># last</span>'
     f'</code></pre></article>', f"{LONG} x = 1 # first # last"),
    (f'<article><p>{LONG} <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x=1</annotation></semantics></math>'
     f' holds.</p></article>', f"{LONG} x=1 holds."),
    (f'<article><p>{LONG}</p></article><div class="mw-footer-container">Terms</div><div class="site-footer-1">More</div>', LONG),
]


@pytest.mark.parametrize("page, expected", BUILDERS)
def test_class_names_are_judged_whole(page, expected):
    assert main_text(page, fit_content_model([PAGE] * 20)) == expected


def test_end_tags_take_constant_time():
    model = fit_content_model([PAGE] * 20)
    started = time.perf_counter()
    many = 50_000
    assert main_text(f"<article><p>{LONG}</p>" + "<span><i>" * many + "</u>" * many + "</article>", model) == LONG
    assert main_text(f"<article><u><p>{LONG}" + "<b>" * many + "</u>" * many + "</article>", model) == LONG
    assert time.perf_counter() - started < 10


@pytest.mark.parametrize("page, expected", TOPICS)
def test_text_outweighs_side_words_that_name_its_topic(page, expected):
    assert main_text(page, fit_content_model([PAGE] * 20)) == expected


@pytest.mark.parametrize("block", [
    f"<section id=discussion><h2>Discussion</h2><article><p>{LONG}</p></article></section>",
    f"<section id=comments><h2>Comments</h2><p>{LONG}</p></section>",
    "<section class=related><h2>Related</h2><ul><li><a href=1>A page about the weather</a></li></ul></section>",
    f"<section class=newsletter><h2>News</h2><p>{LONG}</p></section>",
    f"<h2 id=comments>Comments</h2><div class=commentlist><p>{LONG}</p></div>",
    f"<form id=signup><p>{LONG}</p></form>",
    f"<section id=newsletter><h2>Newsletter</h2><p>{LONG}</p><input name=mail></section>",
    "<section id=related><h2>Related</h2><ul><li><a href=1>A page about the weather</a></li></ul></section>",
])
def test_side_blocks_of_an_article_stay_out(block):
    page = f"<article><h1>Head</h1><p>{LONG}</p><p>{LONG}</p>{block}</article>"
    assert main_text(page, fit_content_model([PAGE] * 20)) == f"Head {LONG} {LONG}"


def test_malformed_markup_is_skipped():
    # Deliberately corrupted pages, made up for the test.
    model = fit_content_model([PAGE] * 20)
    for broken in ("<![x[ y>", "<![if !IE]>", "<![>", "<!- x>", "<?php x ?>", "</ x>"):
        assert main_text(f"<article><p>{LONG}{broken}</p></article>", model) == LONG
    assert main_text(f"<article><p>{LONG}</p>" + "<a " * 100_000, model) == LONG


def test_list_of_links_belongs_to_an_article_but_is_a_menu_elsewhere():
    model = fit_content_model([PAGE] * 20)
    links = "<ul><li><a href=1>Rivers</a></li><li><a href=2>Lakes</a></li></ul>"
    assert main_text(f"<article><p>{LONG}</p>{links}</article>", model) == f"{LONG} Rivers Lakes"
    assert main_text(f"{links}<article><p>{LONG}</p></article>", model) == LONG


def test_page_texts_of_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", PAGE, "x"), (3, "u", PAGE, "x"), (None, "u", "<p", "x"),
            (4, "u", "<div>" * 3000 + "deep", "x"), (5, "u", "</p></div>text without any tags &#0; &bogus;", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {(r.page_id, r.text) for r in extract_main_text(pages).collect()}
    assert {(1, ""), (2, ""), (3, "Head One & two. Three Four")} <= found
    assert extract_main_text(pages).count() == len(rows)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_page_texts_match_the_stated_article(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").where(F.length("html") > 0)
    inside = F.regexp_replace(F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1), "</?b>", "")
    plain = F.trim(F.regexp_replace(F.regexp_replace(inside, "<[^>]*>", " "), r"\s+", " "))
    expected = {r[0]: r[1] for r in pages.select("page_id", plain).collect() if "&" not in r[1]}
    found = {r.page_id: r.text for r in queries.page_texts(spark, sf001).collect()}
    assert expected and all(found[i] == text for i, text in expected.items())
