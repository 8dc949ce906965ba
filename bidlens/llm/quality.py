"""Document quality from pairwise preferences (Bradley-Terry).

Each document is described by a few measures of its whole text: repetition,
shouting, symbols, lists, line breaks.  A linear score is learned from all pairs
of one good and one bad document: the chance that the good one wins is the
logistic function of the score difference, so the loss needs only feature
differences and no intercept.  A quantile of the training scores then sets the
threshold between the two labels.

The pairs are never listed.  What a document adds to the loss depends on the
scores of its opponents only, so each step sums the documents by score, in
narrow intervals, and pairs the intervals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import add, eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.samples import training_labels
from bidlens.workspace import materialize, spread

SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
DIGITS = b"0123456789"
# Intervals of equal width that the scores of a step are summed by, over 16 standard deviations.
INTERVALS = 256
STEPS = 25
THRESHOLD = 0.3


def text_measures(text: str | None) -> list[float]:
    """Measures of one whole text; all from zero counts for null or blank texts."""
    text = text or ""
    words, raw = text.split(), text.encode("utf-8", "surrogatepass")
    lines = [line for line in text.split("\n") if line]
    n, size = max(len(words), 1), max(len(raw), 1)
    shares = [
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        (len(raw) - len(raw.translate(None, SYMBOLS))) / size,
        (len(raw) - len(raw.translate(None, DIGITS))) / size,
        raw.count(b"!") / n,
        words.count("|") / n,
        1 - len(set(lines)) / max(len(lines), 1),
        (raw.count(b".") + raw.count(b",")) / n,
    ]
    distinct = np.log1p(len(set(words))) / np.log1p(n)
    # Shares matter both as they are and by order of magnitude: junk can fill a text or a part of it.
    return [*shares, *np.log(np.array(shares) + 1e-3), distinct, np.log1p(len(words)), len(text) / n / 10]


def standard(measures: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((measures - mean) / scale, -8, 8)


@dataclass(frozen=True)
class Ranking:
    """Linear scores of measures; ``cut`` is the raw score at the threshold, ``spread`` its unit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def raw(self, measures: np.ndarray) -> np.ndarray:
        return standard(measures, self.mean, self.scale) @ self.weights

    def score(self, measures: np.ndarray) -> np.ndarray:
        """0 to 1; the cut scores :data:`THRESHOLD`."""
        edge = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip((self.raw(measures) - self.cut) / self.spread + edge, -30, 30)))


def class_moments(measures: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Number of bad and good rows, then the sums of the measures and of their squares."""
    return np.concatenate([[(~good).sum(), good.sum()], measures.sum(0), (measures**2).sum(0)])


def interval_sums(measures: np.ndarray, good: np.ndarray, ranking: Ranking, start: float, width: float) -> np.ndarray:
    """Sums of the products of one and the standard measures with each other, by class and score interval; flat."""
    x = standard(measures, ranking.mean, ranking.scale)
    place = np.clip((x @ ranking.weights - start) / width, 0, INTERVALS - 1).astype(int) + INTERVALS * good
    order = np.argsort(place, kind="stable")
    rows = np.column_stack([np.ones(len(x)), x])[order]
    found, first = np.unique(place[order], return_index=True)
    sums = np.zeros((2 * INTERVALS, rows.shape[1], rows.shape[1]))
    for i, begin, end in zip(found, first, [*first[1:], len(rows)]):
        sums[i] = rows[begin:end].T @ rows[begin:end]
    return sums.ravel()


def newton_step(sums: np.ndarray, weights: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Change of ``weights`` towards the least logistic loss over all pairs of a good and a bad row."""
    bad, good = (s[s[:, 0, 0] > 0] for s in sums)
    n_bad, n_good = bad[:, 0, 0], good[:, 0, 0]
    x_bad, x_good = bad[:, 0, 1:] / n_bad[:, None], good[:, 0, 1:] / n_good[:, None]
    lost = 1 / (1 + np.exp(np.clip((x_good @ weights)[:, None] - x_bad @ weights, -30, 30)))
    share_good, share_bad = n_good / n_good.sum(), n_bad / n_bad.sum()
    pairs = share_good[:, None] * share_bad
    slope = (pairs * lost).sum(1) @ x_good - (pairs * lost).sum(0) @ x_bad - penalty * weights
    bend = pairs * lost * (1 - lost)
    curve = np.tensordot(bend.sum(1) / n_good, good[:, 1:, 1:], 1) + np.tensordot(bend.sum(0) / n_bad, bad[:, 1:, 1:], 1)
    across = x_good.T @ bend @ x_bad
    return np.linalg.solve(curve - across - across.T + penalty * np.eye(len(weights)), slope)


def fit_summed(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray], size: int) -> Ranking:
    """Learn weights from all pairs, and put the cut where as many rows lie below as are bad.

    ``total(f)`` is the sum of ``f(measures, good)`` over blocks that together
    hold every row once, each with ``size`` measures; 0 without rows.  With one
    class only there is nothing to prefer: every text gets the score 0.5.
    """
    moments = total(class_moments) + np.zeros(2 + 2 * size)
    classes, n = moments[:2], max(moments[:2].sum(), 1)
    mean = moments[2 : 2 + size] / n
    scale = np.sqrt(np.maximum(moments[2 + size :] / n - mean**2, 0)) + 1e-9
    ranking = Ranking(mean, scale, np.zeros(size), float(np.log(THRESHOLD / (1 - THRESHOLD))), 1.0)
    if not classes.all():
        return ranking
    start, width = 0.0, 1.0
    for _ in range(STEPS):
        sums = total(partial(interval_sums, ranking=ranking, start=start, width=width))
        sums = sums.reshape(2, INTERVALS, size + 1, size + 1)
        step = newton_step(sums, ranking.weights)
        weights = ranking.weights + step
        whole = sums.sum((0, 1)) / n
        centre, deviation = whole[0, 1:] @ weights, np.sqrt(max(weights @ whole[1:, 1:] @ weights - (whole[0, 1:] @ weights) ** 2, 0))
        start, width = centre - 8 * deviation, 16 * deviation / INTERVALS + 1e-9
        ranking = Ranking(mean, scale, weights, _cut(sums, weights, classes[0]), float(deviation) / 4 + 1e-9)
        if np.abs(step).max() < 1e-3:
            break
    return ranking


def _cut(sums: np.ndarray, weights: np.ndarray, below: float) -> float:
    """The score that has ``below`` rows under it."""
    held = sums.reshape(-1, *sums.shape[2:])
    held = held[held[:, 0, 0] > 0]
    scores = held[:, 0, 1:] @ weights / held[:, 0, 0]
    order = np.argsort(scores)
    ends = np.cumsum(held[order, 0, 0])
    places = np.column_stack([ends - held[order, 0, 0], ends - 1]).ravel()
    return float(np.interp(below - 0.5, places, np.repeat(scores[order], 2)))


def fit_ranking(measures: np.ndarray, good: np.ndarray) -> Ranking:
    """:func:`fit_summed` for rows held in memory."""
    return fit_summed(lambda f: f(measures, good), measures.shape[1])


def fit_labelled(rows: DataFrame) -> Ranking:
    """:func:`fit_summed` for all ``rows`` (``measures``, ``good``); only sums leave the executors."""

    def total(f: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            blocks = (f(np.stack(b["measures"]), b["good"].to_numpy(bool)) for b in batches if len(b))
            sums = reduce(add, blocks, 0.0)
            if np.ndim(sums):
                yield pd.DataFrame({"sums": [sums.tobytes()]})

        parts = rows.mapInPandas(part, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
        return parts.treeAggregate(0.0, add, add)

    return fit_summed(total, len(text_measures(None)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: 0 to 1, higher is better.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); the model is
    fitted on all of them but the held-out ones and those without a text.  Of
    several texts with one id only one counts there, so copies never add up.
    Null and empty texts are scored like any other, repeated rows alike; other
    columns are ignored.
    """

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_measures(t) for t in texts], dtype=object)

    spark = docs.sparkSession
    filled = (F.length("text") > 0).alias("filled")
    measured = spread(docs.select("doc_id", "text")).select("doc_id", filled, measure("text").alias("measures"))
    measured = materialize(spark, measured, "text-measures")
    labelled = measured.where("filled").join(training_labels(labels, "quality"), "doc_id")
    labelled = labelled.groupBy("doc_id", "label").agg(F.min("measures").alias("measures"))
    labelled = labelled.select("measures", (F.col("label") == 1).alias("good"))
    ranking = fit_labelled(materialize(spark, labelled, "labelled-measures"))

    @F.pandas_udf("double")
    def score(measures: pd.Series) -> pd.Series:
        return pd.Series(ranking.score(np.stack(measures)) if len(measures) else [], dtype="float64")

    return measured.select("doc_id", score("measures").alias("score"))
