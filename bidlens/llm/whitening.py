"""Whitening of embeddings by their leading principal components.

Vectors are rounded to whole numbers, so counts, sums and deviations are exact
however many rows there are.  Distinct vectors alone shape the covariance, which
keeps a vector with many copies from dominating it.

The covariance matrix is small, so its leading eigenvalues are found on the
driver by slicing its spectrum: a symmetric factorisation L D L^T of the matrix
less a shift has as many positive pivots as there are eigenvalues above the
shift.  Such counts isolate each eigenvalue, Rayleigh quotient iteration then
finds it with its eigenvector, and the counts certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.workspace import materialize, spread

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# Larger entries would not be whole numbers that a double holds exactly.
LARGEST_ENTRY = 2.0**46
# Eigenvalues below this share of the total variance are rounding errors.
SMALLEST_SHARE = 1e-12
RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs of its pivots.

    Where every diagonal entry is small, a pair of rows is the pivot; it has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        first = int(diagonal.argmax())
        rows = [first]
        if diagonal[first] < 0.6 * (largest := np.abs(rest).max()):
            rows = list(np.unravel_index(np.abs(rest).argmax(), rest.shape))
        if largest == 0:
            break
        others = np.setdiff1d(np.arange(len(rest)), rows)
        pivot, side = rest[np.ix_(rows, rows)], rest[np.ix_(others, rows)]
        above += 1 if len(rows) == 2 else int(pivot[0, 0] > 0)
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(pivot, side.T)
    return above


def _eigenvector(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray], alone: bool) -> tuple[float, np.ndarray]:
    """An eigenpair near the middle of an interval, orthogonal to those ``found``.

    A few steps with the middle as shift choose the eigenvector; the Rayleigh
    quotient as shift then converges cubically.  In a cluster of equal
    eigenvalues (not ``alone``) the middle is exact already.
    """
    size = len(matrix)
    scale = np.abs(matrix).max()
    vector = np.random.default_rng(len(found)).normal(size=size)
    value = (low + high) / 2
    for step in range(40):
        shift = value if alone and step > 3 else (low + high) / 2
        try:
            after = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            after = np.linalg.solve(matrix - (shift + 1e-15 * scale) * np.eye(size), vector)
        after /= np.linalg.norm(after)
        for _ in range(2):
            for other in found:
                after = after - (after @ other) * other
        vector = after / np.linalg.norm(after)
        value = float(vector @ matrix @ vector)
        if step > 4 and np.linalg.norm(matrix @ vector - value * vector) <= 4e-15 * size * scale:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer if the others are zero but for rounding errors.
    """
    total = float(np.trace(matrix))
    if not len(matrix) or total <= 0:
        return np.empty(0), np.empty((len(matrix), 0))
    # Shifts tried so far with their counts; no eigenvalue exceeds the trace.
    known = {SMALLEST_SHARE * total: eigenvalues_above(matrix, SMALLEST_SHARE * total), total * (1 + 1e-12): 0}
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, min(count, known[SMALLEST_SHARE * total]) + 1):
        while True:
            low = max(shift for shift, above in known.items() if above >= number)
            high = min(shift for shift, above in known.items() if above < number)
            alone = known[low] - known[high] == 1
            clustered = high - low <= 1e-13 * total
            if alone or clustered:
                value, vector = _eigenvector(matrix, low, high, vectors, alone)
                if clustered or low < value <= high:
                    break
            known[(low + high) / 2] = eigenvalues_above(matrix, (low + high) / 2)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.stack(vectors, axis=1) if vectors else np.empty((len(matrix), 0))


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` whole-number vectors as whole part and remainder: ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def around(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean."""
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact ``sum((n * x - sums) ** 2)`` of each row, of any size."""
        off, rest = x - self.whole, self.rest
        most = float(np.abs(off).max(initial=0)) + 1
        if most * max(most, float(self.n)) * x.shape[1] >= 2.0**62:  # beyond 64 bits: Python's whole numbers
            off, rest = off.astype(object), rest.astype(object)
        squares, mixed, last = (off * off).sum(1), off @ rest, sum(int(r) ** 2 for r in self.rest)
        return [self.n * self.n * int(s) - 2 * self.n * int(m) + last for s, m in zip(squares, mixed)]


def whole_numbers(vector: Column) -> Column:
    """Each entry in steps of 1/64, rounded down, above an offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + OFFSET)


def _usable(vector: Column) -> Column:
    held = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    return F.coalesce(held & (F.size(vector) > 0), F.lit(False))


def centre_of(fit: DataFrame, n: int) -> Centre:
    """Exact mean of ``x``.  Equal entries are counted first, so few large sums remain."""
    counts = fit.select(F.posexplode("x").alias("place", "entry")).groupBy("place", "entry").count()
    sums = counts.groupBy("place").agg(F.sum(F.col("entry").cast("decimal(18,0)") * F.col("count")).alias("sum"))
    ordered = [int(r["sum"]) for r in sums.orderBy("place").collect()]  # one number per dimension
    return Centre(n, np.array([s // n for s in ordered]), np.array([s % n for s in ordered]))


def covariance(fit: DataFrame, centre: Centre, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the centred ``x``, projected ``onto`` the columns of a matrix if one is given."""
    size = len(centre.whole) if onto is None else onto.shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = centre.around(np.stack(batch["x"].to_numpy()))
                rows = rows if onto is None else rows @ onto
                total += rows.T @ rows
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "product": total[upper]})

    sums = fit.select("x").mapInPandas(products, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("sum"))
    found = sums.toPandas()  # one number per pair of dimensions
    matrix = np.zeros((size, size))
    matrix[found["i"], found["j"]] = matrix[found["j"], found["i"]] = found["sum"] / centre.n
    return matrix


def _whitened(rows: DataFrame, fit: DataFrame, components: int) -> DataFrame:
    """:func:`whiten` for vectors of one length."""
    centre = centre_of(fit, fit.count())
    matrix = covariance(fit, centre)
    values, vectors = leading_eigenpairs(matrix, components)
    onto = vectors / np.sqrt(values)
    error = float(np.abs(covariance(fit, centre, onto) - np.eye(len(values))).max()) if len(values) else 0.0

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        entries = np.stack(x.to_numpy())
        return pd.DataFrame({
            "deviation": [Decimal(d) for d in centre.deviations(entries)], "whitened": list(centre.around(entries) @ onto),
        })

    explained = F.array(*(F.lit(float(v / np.trace(matrix))) for v in values)).cast("array<double>")
    found = rows.select("vec_id", project("x").alias("found")).select(
        "vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")
    )
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``) and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's coordinate on the component over the component's standard deviation.
    ``deviation`` is the exact squared distance from the mean, times ``n`` squared, ``n`` being the number of distinct
    vectors that the covariance is taken over.  ``explained`` is the component's share of the variance, and
    ``identity_error`` the largest difference between the whitened vectors' covariance and the identity.

    Null and empty vectors and those with null, non-finite or huge entries (2**46 and more) are left out.  Vectors of
    different lengths are whitened apart.  Components without variance do not exist, so a single distinct vector gives
    no rows.  Repeated rows are kept, null ids too; other columns are ignored.
    """
    rows = spread(vectors.select("vec_id", "embedding")).where(_usable(F.col("embedding")))
    rows = rows.select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    fit = materialize(spark, rows.select("x").distinct(), "distinct-vectors")
    lengths = sorted(r["length"] for r in fit.select(F.size("x").alias("length")).distinct().collect())
    found = spark.createDataFrame([], RESULT)
    for length in lengths:
        found = found.unionByName(_whitened(*(df.where(F.size("x") == length) for df in (rows, fit)), components))
    return found
