"""Whitening against numpy's own eigenvectors, exact sums and odd rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from bidlens.llm import queries
from bidlens.llm.whitening import Centre, eigenvalues_above, leading_eigenpairs, whiten


def with_values(values, seed=0):
    turned = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turned @ np.diag(values) @ turned.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 1, 0.5], [4, 4, 4, 1, 1, 0.1], [5, 5 - 1e-9, 2, 1, 0, 0], [1e9, 3, 2, 1, 1e-3, 1e-6], [2.0] * 5, [3, 0, 0],
])
def test_eigenpairs(values):
    matrix = with_values(np.array(values, float))
    found, vectors = leading_eigenpairs(matrix, 4)
    kept = [v for v in values if v > 1e-12 * sum(values)][:4]
    assert found == pytest.approx(kept, rel=1e-6, abs=1e-12 * sum(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(kept))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)


def test_counts_with_small_diagonal():
    swap = np.array([[0.0, 1], [1, 0]])
    assert [eigenvalues_above(swap, s) for s in (-2, -0.5, 0.5, 2)] == [2, 1, 1, 0]
    matrix = np.random.default_rng(3).normal(size=(40, 40))
    matrix += matrix.T
    own = np.linalg.eigvalsh(matrix)
    for shift in (-5, 0.0, 1.3, 7):
        assert eigenvalues_above(matrix, shift) == (own > shift).sum()


def test_deviations_are_exact_at_any_size():
    x = np.array([[1_000_003, 2**50], [999_998, 7]])
    for n in (7, 10**12):
        sums = [1_000_001 * n + 3, 12 * n + 5]
        centre = Centre(n, np.array([s // n for s in sums]), np.array([s % n for s in sums]))
        assert centre.deviations(x) == [sum((n * int(e) - s) ** 2 for e, s in zip(row, sums)) for row in x]


def plain_whitened(vectors):
    """Per vector: whitened coordinates by numpy's eigenvectors; also n, deviations and explained shares."""
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors])
    fit = np.array(sorted({tuple(r) for r in x.tolist()}))
    centred = fit - fit.mean(0)
    values, turned = np.linalg.eigh(centred.T @ centred / len(fit))
    values, turned = values[::-1][:16], turned[:, ::-1][:, :16]
    deviation = [sum((len(fit) * int(e) - int(s)) ** 2 for e, s in zip(r, fit.sum(0))) for r in x]
    return (x - fit.mean(0)) @ turned / np.sqrt(values), len(fit), deviation, values / np.trace(centred.T @ centred / len(fit))


def test_matches_plain_version(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).select("vec_id", "embedding").orderBy("vec_id").collect()
    want, n, deviation, explained = plain_whitened([r.embedding for r in stored])
    found = queries.whitened_vectors(spark, sf001).orderBy("vec_id", "component").toPandas()
    assert list(found["vec_id"]) == [r.vec_id for r in stored for _ in range(16)]
    assert set(found["n"]) == {n} and list(found["deviation"][::16]) == deviation
    got = found["whitened"].to_numpy().reshape(-1, 16)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-7
    assert found["explained"][:16].to_numpy() == pytest.approx(explained, rel=1e-9)
    assert found["identity_error"].max() < 1e-9 and found["identity_error"].nunique() == 1


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 2.0], 0), (2, [3.0, 1.0], 0), (2, [3.0, 1.0], 0), (None, [0.0, 0.0], 0), (3, None, 0), (4, [], 0),
        (5, [1.0, None], 0), (6, [float("nan"), 1.0], 0), (7, [float("inf"), 1.0], 0), (8, [1e300, 1.0], 0),
        (9, [1.0, 2.0, 3.0], 0), (10, [5.0, 2.0, 3.0], 0), (11, [7.0], 0),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int")
    found = whiten(spark, vectors).collect()
    counts = sorted((r.vec_id or 0, r.component, r.n) for r in found)
    assert counts == [(0, 1, 3), (0, 2, 3), (1, 1, 3), (1, 2, 3), (2, 1, 3), (2, 1, 3), (2, 2, 3), (2, 2, 3), (9, 1, 2), (10, 1, 2)]
    assert whiten(spark, vectors.limit(0)).collect() == []
