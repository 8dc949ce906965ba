"""Toxic spans by a linear-chain conditional random field.

Training documents carry one label each, so their tokens are labelled first: a
word, or the stem it begins with, counts as toxic when it occurs in many
different contexts of toxic documents and hardly ever in clean ones.  Contexts
are counted, not documents, because copies of one text would otherwise make all
its words look toxic.

The field has two states per word.  A word's potential is the sum of the weights
of its spelling features; transitions let spans continue.  Forward-backward
gives each word's marginal probability.  A document's score is a logistic
function of its highest marginal and of the expected number of toxic words; the
spans are the runs of likely words, as character offsets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.samples import labelled_sample
from bidlens.workspace import spread

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (3, 4, 5, 6)
# Words per chain; a longer text is a row of chains that pass messages on.
CHAIN_WORDS = 64
# Words tagged at a time, and word potentials remembered per worker.
BLOCK_WORDS = 1 << 18
# Training texts tagged at a time.
BLOCK_TEXTS = 50
MEMO_WORDS = 1 << 18


def spelling(word: str) -> list[str]:
    """Features of one word: itself, lower-cased, and the stems it begins with."""
    word = word.lower()
    return ["=" + word, *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]


def distinct_contexts(texts: list[list[str]]) -> Counter[str]:
    """In how many different pairs of neighbours each word stands; a text's edge counts as a neighbour."""
    number = {"": 0}
    for words in texts:
        for word in words:
            number.setdefault(word, len(number))
    size = sum(map(len, texts)) + len(texts) + 1
    # Numbers instead of tuples of words: a few bytes for each word of the texts.
    line = np.fromiter((number[w] for words in texts for w in ("", *words)), np.int64, size - 1)
    line = np.append(line, 0)
    _, pair = np.unique(line[:-2] * len(number) + line[1:-1], return_inverse=True)
    _, place = np.unique(pair * len(number) + line[2:], return_index=True)
    counts = np.bincount(line[1:-1][place], minlength=len(number))
    return Counter({word: int(n) for word, n in zip(number, counts) if word})


def toxic_features(texts: list[list[str]], toxic: np.ndarray, odds: float = 30.0) -> set[str]:
    """Features whose use in toxic texts cannot be chance and is ``odds`` times rarer in clean ones.

    A feature must occur in so many contexts of toxic texts that, were it as
    common in clean ones, not one feature in twenty samples would miss them all.
    """
    used = distinct_contexts([words for words, label in zip(texts, toxic) if label])
    calm = Counter(word for words, label in zip(texts, toxic) if not label for word in words)
    seen, clean = Counter(), Counter()
    for words, features in ((used, seen), (calm, clean)):
        for word, count in words.items():
            for feature in spelling(word):
                features[feature] += count
    share = (sum(used.values()) + 1) / (sum(used.values()) + sum(calm.values()) + 2)
    least = np.log(20 * max(len(seen), 1)) / -np.log(min(share, 0.9))
    rate = share / (1 - share)
    return {f for f, n in seen.items() if n >= least and n > odds * rate * (clean[f] + 0.1)}


def chain_messages(
    potential: np.ndarray, moves: np.ndarray, enter: np.ndarray | float = 0.0, leave: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages (words x states x chains) of chains of equal length.

    ``enter`` and ``leave`` (states x chains) are what the words before and after each chain say.
    """
    chains, length = potential.shape
    ahead, back = np.zeros((length, 2, chains)), np.zeros((length, 2, chains))
    ahead[0], back[-1] = enter, leave
    ahead[0, 1] += potential[:, 0]
    for t in range(1, length):
        ahead[t, 0] = np.logaddexp(ahead[t - 1, 0] + moves[0, 0], ahead[t - 1, 1] + moves[1, 0])
        ahead[t, 1] = np.logaddexp(ahead[t - 1, 0] + moves[0, 1], ahead[t - 1, 1] + moves[1, 1]) + potential[:, t]
    for t in range(length - 2, -1, -1):
        off, on = back[t + 1, 0], back[t + 1, 1] + potential[:, t + 1]
        back[t, 0] = np.logaddexp(moves[0, 0] + off, moves[0, 1] + on)
        back[t, 1] = np.logaddexp(moves[1, 0] + off, moves[1, 1] + on)
    return ahead, back


def joined_marginals(potential: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marginals of state 1 for texts laid out as rows of chains; ``first`` marks each text's first chain.

    Chains pass their outer messages to their neighbours until none changes, so
    the result is that of whole texts.
    """
    found = np.empty_like(potential)
    enter, leave = np.zeros((2, len(potential))), np.zeros((2, len(potential)))
    todo = np.arange(len(potential))
    while len(todo):
        ahead, back = chain_messages(potential[todo], moves, enter[:, todo], leave[:, todo])
        total = np.logaddexp(ahead[-1, 0] + back[-1, 0], ahead[-1, 1] + back[-1, 1])
        found[todo] = np.exp(ahead[:, 1] + back[:, 1] - total).T
        changed = np.zeros(len(potential), bool)
        right = (todo + 1 < len(first)) & ~first[(todo + 1) % len(first)]
        left = ~first[todo]
        for said, at, to, step in ((ahead[-1], right, enter, 1), (back[0] + _own(potential[todo, 0]), left, leave, -1)):
            moved = moves if step == 1 else moves.T
            sent = np.logaddexp(said[0] + moved[0][:, None], said[1] + moved[1][:, None])
            sent, places = (sent - sent[0])[:, at], todo[at] + step
            changed[places] |= np.abs(sent - to[:, places]).max(0) > 1e-9
            to[:, places] = sent
        todo = np.flatnonzero(changed)
    return found


def _own(potential: np.ndarray) -> np.ndarray:
    return np.stack([np.zeros_like(potential), potential])


def chain_marginals(potential: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of state 1, and expected counts of the four moves, for chains of equal length.

    ``potential`` (chains x words) is the score of state 1 over state 0;
    ``moves[i, j]`` the score of going from state i to state j.
    """
    ahead, back = chain_messages(potential, moves)
    total = np.logaddexp(ahead[-1, 0], ahead[-1, 1])
    counts = np.zeros((2, 2))
    for i in (0, 1):
        for j in (0, 1):
            arrive = back[1:, j] + (potential.T[1:] if j else 0.0)
            counts[i, j] = np.exp(ahead[:-1, i] + moves[i, j] + arrive - total).sum()
    return np.exp(ahead[:, 1] + back[:, 1] - total).T, counts


class Potentials(dict):
    """Word potentials computed when first asked for and remembered, up to a bound."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = self.bias + sum(self.weights.get(f, 0.0) for f in spelling(word))
        return value


@dataclass(frozen=True)
class Tagger:
    """Feature weights, move scores and the document score's three weights."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    document: np.ndarray

    def marginals(self, texts: list[list[str]], potentials: Potentials) -> list[np.ndarray]:
        """Each word's chance to be toxic; the texts' chains are padded and tagged together."""
        lengths = [len(words) for words in texts]
        # At least one place after the last word: all texts end alike, whatever their length.
        chains = [n // CHAIN_WORDS + 1 for n in lengths]
        grid = np.full(sum(chains) * CHAIN_WORDS, -30.0)
        start = 0
        for words, rows in zip(texts, chains):
            grid[start : start + len(words)] = list(map(potentials.__getitem__, words))
            start += rows * CHAIN_WORDS
        if not len(grid):
            return [np.zeros(0) for _ in texts]
        starts = np.cumsum([0, *chains[:-1]])
        first = np.zeros(sum(chains), bool)
        first[starts] = True
        found = joined_marginals(grid.reshape(-1, CHAIN_WORDS), self.moves, first).ravel()
        return [found[s * CHAIN_WORDS : s * CHAIN_WORDS + n] for s, n in zip(starts, lengths)]

    def document_score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(evidence(found) @ self.document, -30, 30))))


def evidence(found: np.ndarray) -> np.ndarray:
    """Document features of word marginals: one, the log odds of the highest, the log of the expected count."""
    top = min(max(float(found.max(initial=0.0)), 1e-6), 1 - 1e-6)
    likely = found[found > 0.1].sum()  # thousands of unlikely words must not add up to a toxic one
    return np.array([1.0, np.log(top / (1 - top)), np.log1p(likely)])


def fit_tagger(texts: list[str], toxic: np.ndarray, steps: int = 40, chains: int = 3000, seed: int = 5) -> Tagger:
    """Label the words of ``texts``, fit the field to at most ``chains`` chains, then the document score.

    Without toxic examples nothing is toxic: all documents score near 0.
    """
    same: dict[str, str] = {}  # one string for all repeats of a word
    words = [[same.setdefault(w, w) for w in WORD.findall(t)] for t in texts]
    marks = toxic_features(words, toxic) if toxic.any() else set()
    nothing = Tagger({}, -10.0, np.zeros((2, 2)), np.array([-6.0, 0.0, 0.0]))
    if not marks:
        return nothing
    marked = {w for w in same if not marks.isdisjoint(spelling(w))}
    cut, labels = [], []
    for text, label in zip(words, toxic):
        for start in range(0, len(text), CHAIN_WORDS):
            part = text[start : start + CHAIN_WORDS]
            cut.append(part)
            labels.append([bool(label) and w in marked for w in part])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(cut))
    # As many chains with a toxic word as fit in half, the rest without.
    hit = np.array([any(x) for x in labels])
    order = np.concatenate([order[hit[order]][: chains // 2], order[~hit[order]][: chains // 2]])
    # Counted in reading order, so that equal runs fit equal weights.
    seen = Counter(f for i in order for w in cut[i] for f in dict.fromkeys(spelling(w)))
    number = {f: n + 1 for n, f in enumerate(f for f, c in seen.items() if c > 1)}
    width = 1 + len(STEM_LENGTHS)
    ids = np.zeros((len(order), CHAIN_WORDS, width), np.int32)
    truth, real = np.zeros((len(order), CHAIN_WORDS)), np.zeros((len(order), CHAIN_WORDS))
    for row, i in enumerate(order):
        for t, word in enumerate(cut[i]):
            known = [number.get(f, 0) for f in spelling(word)]
            ids[row, t, : len(known)] = known
        truth[row, : len(cut[i])], real[row, : len(cut[i])] = labels[i], 1

    weights, bias, moves = np.zeros(len(number) + 1), -3.0, np.zeros((2, 2))
    slopes, move_slopes, bias_slopes = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6), 1e-6
    flat = ids.reshape(-1, width)
    pairs = np.array([[((truth[:, :-1] == i) & (truth[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    for _ in range(steps):  # Adagrad on the log likelihood; feature 0 stands for unseen ones and stays 0
        potential = np.where(real > 0, weights[ids].sum(2) + bias, -30.0)
        found, counts = chain_marginals(potential, moves)
        error = ((truth - found) * real).ravel()
        slope = np.bincount(flat.ravel(), np.repeat(error, width), len(weights)) - 0.02 * weights
        slope[0] = 0
        slopes += slope**2
        weights += 0.5 * slope / np.sqrt(slopes)
        bias_slopes += error.sum() ** 2
        bias += 0.3 * error.sum() / np.sqrt(bias_slopes)
        moved = pairs - counts - 0.1 * moves
        moved[0, 0] = 0  # one move is the reference
        move_slopes += moved**2
        moves += 0.2 * moved / np.sqrt(move_slopes)
    kept = {f: float(weights[n]) for f, n in number.items() if abs(weights[n]) > 0.02}
    field = Tagger(kept, bias, moves, nothing.document)

    potentials = Potentials(kept, bias)
    blocks = (words[i : i + BLOCK_TEXTS] for i in range(0, len(words), BLOCK_TEXTS))
    seen_by = np.array([evidence(m) for block in blocks for m in field.marginals(block, potentials)])
    document, penalty = np.zeros(3), 0.05 * np.eye(3) / len(texts)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(seen_by @ document, -30, 30)))
        slope = seen_by.T @ (toxic - chance) / len(texts) - penalty @ document
        curve = (seen_by * (chance * (1 - chance))[:, None]).T @ seen_by / len(texts) + penalty
        document = document + np.clip(np.linalg.solve(curve + 1e-6 * np.eye(3), slope), -2, 2)
    return Tagger(kept, bias, moves, document)


def toxic_spans(text: str, found: np.ndarray, least: float = 0.5) -> list[tuple[int, int, float]]:
    """Runs of words whose marginal is ``least`` or more: start, end (exclusive), highest marginal."""
    spans: list[tuple[int, int, float]] = []
    last = -2
    for number, match in enumerate(WORD.finditer(text)):
        if found[number] >= least:
            if number == last + 1:
                start, _, top = spans.pop()
                spans.append((start, match.end(), max(top, float(found[number]))))
            else:
                spans.append((match.start(), match.end(), float(found[number])))
            last = number
    return spans


def toxicity(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, score, spans)`` and the columns ``keep`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the chance that the text is toxic; ``spans`` are the offending
    places as ``(start, end, score)`` in code points.  The field is fitted on a
    bounded sample of ``labels`` (``doc_id``, ``toxic``).  Null and empty texts
    have no spans and the score of a text without evidence; repeated rows are
    scored alike; other columns are ignored.
    """
    sample = labelled_sample(docs, labels, "toxic")
    tagger = fit_tagger(list(sample["text"]), (sample["label"] == 1).to_numpy())

    @F.pandas_udf("score double, spans array<struct<start:int,end:int,score:double>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # One iterator per task, so that word potentials are remembered across batches.
        potentials = Potentials(tagger.weights, tagger.bias)
        for texts in batches:
            scores, spans, held, waiting = [], [], 0, []

            def flush() -> None:
                for (text, _), found in zip(waiting, tagger.marginals([w for _, w in waiting], potentials)):
                    scores.append(tagger.document_score(found))
                    likely = len(found) and found.max() >= 0.5
                    spans.append([dict(zip(("start", "end", "score"), s)) for s in toxic_spans(text, found)]
                                 if likely else [])
                waiting.clear()

            for text in texts:
                words = WORD.findall(text or "")
                waiting.append((text or "", words))
                held += len(words)
                if held >= BLOCK_WORDS:
                    flush()
                    held = 0
            flush()
            yield pd.DataFrame({"score": pd.Series(scores, dtype="float64"), "spans": pd.Series(spans, dtype=object)})

    rows = spread(docs.select("doc_id", "text", *(c for c in keep if c != "text")))
    return rows.select("doc_id", tag("text").alias("tagged"), *keep).select("doc_id", "tagged.score", "tagged.spans", *keep)
