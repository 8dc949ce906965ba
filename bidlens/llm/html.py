"""Main text of web pages by a tree-structured graphical model over the DOM.

Every block element of a page is a node that is either part of the main text or
not.  A node's own potential is a weighted sum of what its tag, its class and id
words, its links and its text say; parent-child potentials make neighbours
agree.  Messages go up the tree and down again, which gives each node's exact
marginal probability.  A marked side block, such as an advert or a comment list,
says nothing about the element it stands in, so an article may hold many.
A class name is judged as a whole: ``comment-list`` names a side block,
``category-search`` and ``elementor-widget`` do not.  Headings and an article's
sections are often named after their topic, so ``<section id="discussion">`` is
a side block only if it holds links or form fields instead of text.  A form
around the page's article says nothing at all, and neither do names within code.

The model is trained on pages whose markup states where the article is.  Their
``article`` and ``main`` tags are hidden in every other page, so the remaining
features learn to do without them.  Weights are pulled towards a starting point
that states what tag names and class words usually mean; sites whose layout the
training pages lack rely on it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.workspace import spread

TRAINING_PAGES = 400
TRAINING_CHARS = 50_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(
    "head script style noscript template title textarea select option button svg iframe object canvas annotation "
    "annotation-xml".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    # Parts of formulas.
    "math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# A start tag of the key's kind ends an open element of these kinds.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
SCOPES = frozenset("ul ol dl table".split())

# What tags and words in class, id and role usually mean: the weights' starting point.
MAIN_TAGS = {"article": 4.0, "main": 3.0}
OTHER_TAGS = {"nav": -5.0, "footer": -5.0, "aside": -5.0, "form": -5.0, "header": -2.0, "menu": -5.0, "dialog": -5.0}
SIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN_WORDS = frozenset("article content entry main maincontent post story text".split())
# Inside these, or named after them, a header holds the article's title.
ARTICLE_WORDS = frozenset("article entry post story".split())
OTHER_WORDS = frozenset(
    "ad adblock ads adsense advert advertisement alert announcement banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus footer form gdpr header "
    "login masthead menu meta modal nav navbar navigation newsletter notice notices notification pagination pager popup "
    "promo promoted promotion recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget widgets".split()
)
# Names written in one word, such as commentlist, cookiebar or topnav.
OTHER_NAME = re.compile(r"(advert|comment(?!ar|at)|cookie|newsletter|sidebar|sponsor)|.*(footer|menu|nav|sidebar)$")
# Words for places and shapes, which leave a side word's meaning as it is.
SHAPE_WORDS = frozenset(
    "aligncenter alignleft alignright area article articles bar block body bottom box button buttons center column container "
    "content entry fixed global group heading holder icon icons inner item items label layout left line link links list lower "
    "main module outer page pages panel part place post posts primary region right row secondary section site slot small "
    "sticky story text thread title top unit upper view wrap wrapper zone".split()
)
# Side words that an article's section may well be about.
TOPIC_WORDS = frozenset(
    "alert alerts announcement consent cookie cookies copyright disclaimer discussion form gdpr login menu modal "
    "navigation newsletter notice notices notification notifications pagination popup recommended related respond search "
    "share sharing signup social subscribe tags toolbar widget widgets".split()
)
# A layout that has or lacks a side block is not one, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
STATED = ("tag:article", "tag:main", "within-main")
MAIN_MARKS = frozenset([*STATED, "main-word"])
# The page's frame mixes all kinds of blocks, so it says nothing about them, nor they about it.
FRAME = frozenset("page html head body".split())
# Neither the frame nor elements whose text is never shown teach the model anything.
UNTAUGHT = frozenset(f"tag:{tag}" for tag in FRAME | UNSEEN)
CONTROLS = frozenset("button form input select textarea".split())
VERBATIM = frozenset("code pre".split())
SENTENCE_END = re.compile(r"[.!?\u2026\u3002](\s|$)")
# Features of blocks that are independent of the element they stand in.
APART = frozenset(["top", "other-word", *(f"tag:{tag}" for tag in SIDE_TAGS)])


def names_side_block(name: str) -> bool:
    """Whether a class, id or role consists of a side word and words for places and shapes, as in ``site-footer-1``.

    Words of one or two letters are abbreviations of a site's own.
    """
    words = [w.lower() for w in NAME_WORD.findall(name)]
    side = [w in OTHER_WORDS or bool(OTHER_NAME.match(w)) for w in words]
    return any(side) and all(s or w in SHAPE_WORDS or len(w) < 3 for s, w in zip(side, words))


@dataclass
class Node:
    """A block element: its parent's number and its features; ``chars`` and ``linked`` count its own text.

    ``side`` says that its attributes mark a side block, ``weak`` that its
    content may make that void.  ``controls`` and ``prose`` say whether it holds
    form fields and sentences of its own.
    """

    parent: int
    tag: str
    features: list[str]
    chars: int = 0
    linked: int = 0
    in_article: bool = False
    main_word: bool = False
    side: bool = False
    weak: bool = False
    controls: bool = False
    prose: bool = False
    in_topic: bool = False


class PageTree(HTMLParser):
    """Parses a page into its nodes, parents first, and its text pieces in page order."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "page", ["tag:page"])]
        self.pieces: list[tuple[int, str]] = []  # (node, text); an empty text ends a block
        self.open: list[tuple[str, int]] = [("page", 0)]
        # Where elements of each tag stand in ``open``, so that an end tag finds its element at once.
        self.places: defaultdict[str, list[int]] = defaultdict(list, page=[0])
        self.unseen = self.links = self.verbatim = 0
        # A tag that the page's end cuts off is no text; many of them would take the parser quadratic time.
        cut_off = UNFINISHED.search(page, page.rfind(">") + 1)
        self.feed(page[: cut_off.start()] if cut_off else page)
        self.close()
        self._weigh_side_words()
        self._unwrap_forms()
        self._describe_places()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CONTROLS:
            self.nodes[self.open[-1][1]].controls = True
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append((self.open[-1][1], " "))
            return
        if tag == "body" and self.unseen:  # a head without an end tag
            self._end("head")
        if tag in ENDS_PARAGRAPH:
            self._end("p", ENDS_PARAGRAPH - {"p"})
        for other in CLOSES.get(tag, ()):
            self._end(other, SCOPES)
        names = [(k, name) for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()]
        if tag in ("html", "body"):  # page-wide class words say which widgets the page has
            names = []
        words = {w.lower() for _, name in names for w in NAME_WORD.findall(name)}
        parent = node = self.open[-1][1]
        above = self.nodes[parent]
        titled = above.in_article or tag == "article" or not words.isdisjoint(ARTICLE_WORDS)
        sides = [] if self.verbatim or tag in VERBATIM or not words.isdisjoint(LAYOUT_WORDS) else [
            (k, name) for k, name in names if names_side_block(name) and not (titled and name.lower() == "header")
        ]
        hidden = any(k == "hidden" or (k == "style" and v and HIDDEN_STYLE.search(v)) for k, v in attrs)
        if tag not in INLINE or sides or hidden:
            node = len(self.nodes)
            section = above.in_article and (tag == "section" or (tag == "div" and "section" in words))
            # An id is often the anchor of a topic; a class says what kind of block it is.
            topic = section and all(k == "id" and TOPIC_WORDS.issuperset(w.lower() for w in NAME_WORD.findall(name)
                                    if w.lower() not in SHAPE_WORDS) for k, name in sides)
            weak = bool(sides) and not hidden and (topic or tag in HEADINGS)
            # An article within such a section is a comment on the article around it.
            comment = tag == "article" and above.in_topic
            self.nodes.append(Node(
                parent, tag, [], in_article=titled, main_word=not words.isdisjoint(MAIN_WORDS),
                side=bool(sides) or hidden or comment, weak=weak and not comment,
                in_topic=above.in_topic or (section and weak),
            ))
            self.pieces.append((node, ""))
        self.places[tag].append(len(self.open))
        self.open.append((tag, node))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"
        self.verbatim += tag in VERBATIM

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, frozenset() if tag not in INLINE else ENDS_PARAGRAPH)

    def _end(self, tag: str, within: frozenset | set = frozenset()) -> None:
        """Close the innermost open ``tag`` and all inside it, unless an element of ``within`` comes first."""
        if not self.places.get(tag):
            return
        place = self.places[tag][-1]
        if any(self.places[other][-1] > place for other in within if self.places.get(other)):
            return
        for name, _ in self.open[place:]:
            self.places[name].pop()
            self.unseen -= name in UNSEEN
            self.links -= name == "a"
            self.verbatim -= name in VERBATIM
        if self.open[place][1] != self.open[place - 1][1]:
            self.pieces.append((self.open[place - 1][1], ""))
        del self.open[place:]

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            node = self.open[-1][1]
            self.pieces.append((node, data))
            size = len(data.strip())
            self.nodes[node].chars += size
            self.nodes[node].linked += size if self.links else 0
            self.nodes[node].prose |= not self.links and bool(SENTENCE_END.search(data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...>`` is a comment in HTML, whatever it holds; the inherited reader fails on unknown kinds."""
        return self.parse_bogus_comment(i, report)

    def _weigh_side_words(self) -> None:
        """Drop the side words of sections that hold text and no form, and of headings that introduce text."""
        if not any(node.weak for node in self.nodes):
            return
        controls = [n.controls for n in self.nodes]
        plain = [n.chars - n.linked for n in self.nodes]  # without the text of side blocks
        linked = [n.linked for n in self.nodes]
        # Whether blocks are text, for those between a place and the next heading.
        introduced: list[list[bool]] = [[] for _ in self.nodes]
        for number in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[number]
            after = introduced[node.parent]
            if node.weak and node.tag in HEADINGS:
                node.side = bool(after) and not any(after)
            elif node.weak:
                node.side = controls[number] or plain[number] <= linked[number]
            apart = node.side or node.tag in SIDE_TAGS
            if node.tag in HEADINGS:
                after.clear()
            elif apart or plain[number] + linked[number]:
                after.append(not apart and plain[number] >= linked[number])
            controls[node.parent] |= controls[number]
            if not apart and node.tag not in HEADINGS:
                plain[node.parent] += plain[number]
                linked[node.parent] += linked[number]

    def _unwrap_forms(self) -> None:
        """Read a form that encloses the page's article as part of the element it stands in."""
        if all(node.tag != "form" for node in self.nodes):
            return
        last, plain = list(range(len(self.nodes))), [n.chars - n.linked for n in self.nodes]
        prose = [n.prose for n in self.nodes]
        for number in range(len(self.nodes) - 1, 0, -1):
            parent = self.nodes[number].parent
            last[parent] = max(last[parent], last[number])
            plain[parent] += plain[number]
            prose[parent] = prose[parent] or prose[number]
        stated = [n for n, node in enumerate(self.nodes) if node.tag in MAIN_TAGS]
        final = stated[-1] if stated else 0
        ended = min((last[n] for n in stated), default=len(self.nodes))
        for number, node in enumerate(self.nodes):
            if node.tag == "form":
                inside = bisect_right(stated, last[number]) > bisect_right(stated, number)
                elsewhere = final > last[number] or ended < number
                if inside or (not elsewhere and prose[number] and 2 * plain[number] > plain[0]):
                    node.tag, node.side = self.nodes[node.parent].tag, False

    def _describe_places(self) -> None:
        """Features that a node has by its tag, its names and the elements around it."""
        for node in self.nodes[1:]:
            above = self.nodes[node.parent]
            within = above.tag in SIDE_TAGS or not {"other-word", "within-other"}.isdisjoint(above.features)
            features = [] if node.tag in INLINE or (node.in_article and node.tag == "header") else [f"tag:{node.tag}"]
            features += ["within-other"] if within else ["main-word"] if node.main_word else []
            features += ["other-word"] if node.side else []
            features += ["top"] if above.tag in FRAME else []
            if not within and not MAIN_MARKS.isdisjoint(above.features):
                features.append("within-main")
            node.features = features

    def described(self) -> list[list[str]]:
        """Features of every node, its text and links included."""
        chars, linked = [n.chars for n in self.nodes], [n.linked for n in self.nodes]
        for number in range(len(self.nodes) - 1, 0, -1):
            chars[self.nodes[number].parent] += chars[number]
            linked[self.nodes[number].parent] += linked[number]
        out = []
        for number, node in enumerate(self.nodes):
            share = linked[number] / max(chars[number], 1)
            own = min(int(np.log2(node.chars + 1)) // 2, 4)
            out.append([*node.features, "links:" + ("most" if share > 0.5 else "some" if share > 0.1 else "few"),
                        f"text:{own}", "any"])
        return out


def prior_weight(feature: str) -> float:
    kind, _, name = feature.partition(":")
    if kind == "tag":
        return MAIN_TAGS.get(name, OTHER_TAGS.get(name, 0.0))
    return {"main-word": 3.0, "other-word": -6.0, "within-other": -5.0, "within-main": 1.5, "links:most": -1.5, "text:3": 0.5, "text:4": 1.0,
            "any": -0.5}.get(feature, 0.0)


def _bounded_exp(value: float) -> float:
    return exp(min(max(value, -30.0), 30.0))


@dataclass
class ContentModel:
    """Feature weights and parent-child potentials (parent state, child state)."""

    weights: dict[str, float]
    pairs: np.ndarray

    def weight(self, feature: str) -> float:
        found = self.weights.get(feature)
        return prior_weight(feature) if found is None else found

    def marginals(self, parents: list[int], features: list[list[str]]) -> tuple[list[float], np.ndarray]:
        """Chance of each node to be main text, and the expected count of each parent-child pair of states.

        Messages are log odds: up from the leaves, then down from the root.  None
        pass between a side block (:data:`APART`) and its parent.
        """
        joined = [n for n in range(1, len(parents)) if APART.isdisjoint(features[n])]
        (e00, e01), (e10, e11) = np.exp(self.pairs).tolist()
        belief = [sum(map(self.weight, f)) for f in features]
        sent = [0.0] * len(parents)
        for n in reversed(joined):
            odds = _bounded_exp(belief[n])
            sent[n] = log((e10 + e11 * odds) / (e00 + e01 * odds))
            belief[parents[n]] += sent[n]
        counts = [0.0] * 4
        for n in joined:
            above, below = _bounded_exp(belief[parents[n]] - sent[n]), _bounded_exp(belief[n])
            joint = (e00, e01 * below, e10 * above, e11 * above * below)
            total = sum(joint)
            counts = [c + j / total for c, j in zip(counts, joint)]
            belief[n] += log((e01 + e11 * above) / (e00 + e10 * above))
        return [1 / (1 + _bounded_exp(-b)) for b in belief], np.array(counts).reshape(2, 2)


def stated_labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes lie in the page's ``article`` or ``main`` and in nothing unwanted; None if it has neither."""
    inside: list[bool] = []
    for node in nodes:
        unwanted = f"tag:{node.tag}" in node.features and node.tag in OTHER_TAGS
        unwanted = unwanted or not {"other-word", "within-other"}.isdisjoint(node.features)
        inside.append(not unwanted and (node.tag in MAIN_TAGS or (node.parent >= 0 and inside[node.parent])))
    return inside if any(inside) else None


def fit_content_model(pages: list[str], epochs: int = 12, rate: float = 0.1, pull: float = 0.02) -> ContentModel:
    """Fit to the pages that state their article; without any, the starting point is the model."""
    model = ContentModel({}, np.array([[1.0, -1.0], [-1.0, 1.0]]))
    start = model.pairs.copy()
    known = []
    for number, page in enumerate(pages):
        tree = PageTree(page)
        if (labels := stated_labels(tree.nodes)) is not None:
            features = tree.described()
            if number % 2:
                features = [[x for x in f if x not in STATED] for f in features]
            known.append(([n.parent for n in tree.nodes], features, labels))
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for parents, features, labels in known:
            found, counts = model.marginals(parents, features)
            for chance, label, own in zip(found, labels, features):
                error = label - chance
                if abs(error) > 0.01 and UNTAUGHT.isdisjoint(own):
                    for feature in own:
                        weight = model.weight(feature)
                        model.weights[feature] = weight + step * (error - pull * (weight - prior_weight(feature)))
            truth = np.zeros((2, 2))
            for parent, label, own in zip(parents[1:], labels[1:], features[1:]):
                if APART.isdisjoint(own):
                    truth[int(labels[parent]), int(label)] += 1
            model.pairs = model.pairs + step * ((truth - counts) / len(parents) - pull * (model.pairs - start))
    return model


def main_text(page: str | None, model: ContentModel) -> str:
    """Text of the nodes that are likelier main text than not, blocks joined by one space."""
    if not page:
        return ""
    tree = PageTree(page)
    chance, _ = model.marginals([n.parent for n in tree.nodes], tree.described())
    kept = "".join((text or " ") if chance[node] >= 0.5 else " " for node, text in tree.pieces)
    return " ".join(kept.split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The model is fitted on at most :data:`TRAINING_PAGES` pages of up to
    :data:`TRAINING_CHARS` characters; every page is read whole.  A null or
    empty page, or one without main text, gives an empty text.  Repeated rows
    are kept; other columns are ignored.
    """
    fit_on = pages.where((F.length("html") > 0) & (F.length("html") <= TRAINING_CHARS)).select("page_id", "html")
    # Choose by id first: only the chosen pages travel to the driver.
    ids = fit_on.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    sample = fit_on.join(ids, "page_id").dropDuplicates(["page_id"]).orderBy("page_id").toPandas()["html"]
    model = fit_content_model(list(sample))

    @F.pandas_udf("string")
    def text_of(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in batch], dtype=object)

    return spread(pages.select("page_id", "url", "html")).select("page_id", "url", text_of("html").alias("text"))
