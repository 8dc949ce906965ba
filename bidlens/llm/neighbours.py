"""Approximate nearest neighbours through learned partitions of a neighbour graph.

A bounded sample of the vectors is linked into a nearest-neighbour graph, and
the graph is cut into partitions of equal size that keep neighbours together.
A small classifier learns to tell a vector's partition from the vector alone.
It then places every vector of the table in its most probable partition, and
sends each query to several, where all candidates are compared exactly.

Where a partition of a large table is itself large, a classifier of its own cuts
it again, so the number of partitions grows with the table and their size does
not.  Queries travel to the partitions; candidates are moved once.

Equal vectors are searched once: a group of copies is represented by its
smallest ids, as many as one result can hold.  That is exact, because ties go
to smaller ids.  A partition that is larger than planned is cut into blocks of
bounded size, so it becomes more tasks, not larger ones.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.workspace import materialize, spread

# Vectors on the driver while the partitions are learned.
SAMPLE_VECTORS = 8192
GRAPH_NEIGHBOURS = 10
# Vectors of a partition from which on it is cut again, and vectors of a block.
PART_VECTORS = 32_768
MOST_PARTS = 256
BLOCK_VECTORS = 16_384


@dataclass(frozen=True)
class Router:
    """A one-hidden-layer classifier from a vector to its partition."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        x = np.clip((vectors - self.centre) / self.scale, -1e6, 1e6)
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def likeliest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable partitions of each vector, likeliest first."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :count]


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Row numbers of each vector's nearest others."""
    norms = (vectors**2).sum(1)
    found = []
    for start in range(0, len(vectors), 128):  # bounds the driver's memory: a block's distances to all
        block = vectors[start : start + 128]
        distance = norms[None, :] - 2 * block @ vectors.T
        distance[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
        nearest = np.argpartition(distance, min(neighbours, len(vectors) - 1) - 1, axis=1)[:, :neighbours]
        found.append(nearest.astype(np.int32))
    return np.concatenate(found)


def _halve(vectors: np.ndarray, members: np.ndarray, graph: np.ndarray, sweeps: int) -> tuple[np.ndarray, np.ndarray]:
    """Split ``members`` in two equal halves, then swap the pairs of vertices that cut fewest edges."""
    centred = vectors[members] - vectors[members].mean(0)
    axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    side = np.zeros(len(members), bool)
    side[np.argsort(centred @ axis, kind="stable")[len(members) // 2 :]] = True
    place = np.full(len(vectors), -1)
    place[members] = np.arange(len(members))
    near = place[graph[members]]
    known = near >= 0
    for _ in range(sweeps):
        across = np.where(known, side[near] != side[:, None], False).sum(1) - known.sum(1) / 2
        left, right = np.flatnonzero(~side), np.flatnonzero(side)
        left, right = left[np.argsort(-across[left], kind="stable")], right[np.argsort(-across[right], kind="stable")]
        paired = min(len(left), len(right))
        gain = across[left[:paired]] + across[right[:paired]]
        swaps = int((gain > 0).sum()) // 2
        if not swaps:
            break
        side[left[:swaps]], side[right[:swaps]] = True, False
    return members[~side], members[side]


def balanced_partitions(vectors: np.ndarray, graph: np.ndarray, depth: int, sweeps: int = 20) -> np.ndarray:
    """Partition number of each vector after ``depth`` halvings of the neighbour graph."""
    parts = [np.arange(len(vectors))]
    for _ in range(depth):
        parts = [half for part in parts for half in _halve(vectors, part, graph, sweeps)]
    label = np.empty(len(vectors), int)
    for number, part in enumerate(parts):
        label[part] = number
    return label


def train_router(vectors: np.ndarray, depth: int, hidden: int = 128, epochs: int = 40, seed: int = 7) -> Router:
    """Partition the neighbour graph of ``vectors`` and fit a classifier to the partitions of their neighbours."""
    parts = 1 << depth
    centre = vectors.mean(0)
    scale = float(np.sqrt(((vectors - centre) ** 2).mean())) or 1.0
    x = (vectors - centre) / scale
    graph = neighbour_graph(x, GRAPH_NEIGHBOURS)
    label = balanced_partitions(x, graph, depth)
    # A vector's target is where it and its neighbours lie, so that border vectors rank both sides high.
    target = np.zeros((len(x), parts))
    for column in range(graph.shape[1]):
        np.add.at(target, (np.arange(len(x)), label[graph[:, column]]), 1.0)
    np.add.at(target, (np.arange(len(x)), label), 2.0)
    target /= target.sum(1, keepdims=True)

    rng = np.random.default_rng(seed)
    weights = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), (hidden, parts)), np.zeros(parts),
    ]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            active = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            score = active @ weights[2] + weights[3]
            score = np.exp(score - score.max(1, keepdims=True))
            error = (score / score.sum(1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ weights[2].T) * (active > 0)
            step += 1
            for i, slope in enumerate((x[rows].T @ back, back.sum(0), active.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] -= 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Router(centre, scale, *weights)


def probes_needed(router: Router, vectors: np.ndarray, graph: np.ndarray, held: np.ndarray, recall: float) -> int:
    """Fewest partitions that hold a share ``recall`` of the neighbours of the ``held`` vectors."""
    parts = len(router.out_bias)
    home = router.likeliest(vectors, 1)[:, 0]
    ranked = router.likeliest(vectors[held], parts)
    place = np.argsort(ranked, axis=1)
    reached = np.bincount(np.take_along_axis(place, home[graph[held]], axis=1).ravel(), minlength=parts).cumsum()
    return int(np.searchsorted(reached, recall * reached[-1])) + 1


@dataclass(frozen=True)
class Routes:
    """A router with the number of partitions that a query enters, and routers for the partitions that are cut again."""

    router: Router | None
    probes: int = 1
    below: dict[int, Routes] = field(default_factory=dict)

    def leaves(self, vectors: np.ndarray, home: bool) -> list[list[int]]:
        """Numbers of the smallest partitions that each vector enters, likeliest first; only the first if ``home``."""
        if self.router is None:
            return [[0] for _ in vectors]
        parts = self.router.likeliest(vectors, 1 if home else self.probes)
        found: list[list[int]] = [[] for _ in vectors]
        for column in parts.T:
            inner: dict[int, list[int]] = {}
            for part in set(column.tolist()) & self.below.keys():
                rows = np.flatnonzero(column == part)
                inner |= dict(zip(rows.tolist(), self.below[part].leaves(vectors[rows], home)))
            for row, part in enumerate(column.tolist()):
                found[row] += [part + (1 + leaf) * MOST_PARTS for leaf in inner[row]] if row in inner else [part]
        return found


def learned_routes(vectors: np.ndarray, depth: int, recall: float) -> Routes:
    """Routes into up to 2**``depth`` partitions; an eighth of the vectors is held out to measure how many a query needs."""
    depth = max(0, min(depth, int(np.log2(max(1, len(vectors) // 32)))))
    if not depth:
        return Routes(None)
    held = np.arange(len(vectors)) % 8 == 0
    router = train_router(vectors[~held], depth)
    return Routes(router, probes_needed(router, vectors, neighbour_graph(vectors, GRAPH_NEIGHBOURS), held, recall))


def usable(vector: Column) -> Column:
    """Not null, not empty, every component finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """``(rep, embedding, ids)``: each distinct vector with its ``copies`` smallest ids, ``rep`` the least."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    ranked = rows.distinct().withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= copies)
    return ranked.groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.array_sort(F.collect_list("vec_id")).alias("ids")
    )


def _placed_by(routes: Routes, home: bool) -> callable:
    @F.pandas_udf("array<int>")
    def leaves(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        return pd.Series(routes.leaves(np.stack(vectors.to_numpy()).astype(float), home))

    return leaves


def _cut_again(placed: DataFrame, routes: Routes, depth: int, recall: float, part_vectors: int, sample_vectors: int) -> Routes:
    """``routes`` with routers for the partitions of ``placed`` that hold over ``part_vectors``, each learned in a task of its own."""
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}  # at most 2**depth
    large = {part: size for part, size in sizes.items() if size > part_vectors}
    if not large or routes.router is None:
        return routes
    shares = F.create_map(*(F.lit(x) for part, size in large.items() for x in (part, min(1.0, sample_vectors / size))))
    picked = placed.withColumn("share", F.try_element_at(shares, F.col("part"))).where(
        F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    )

    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        part, size = int(sample["part"].iloc[0]), len(sample) / sample["share"].iloc[0]
        deep = min(depth, int(np.ceil(np.log2(size / part_vectors))))
        learned = learned_routes(np.stack(sample.sort_values("rep")["embedding"]).astype(float), deep, recall)
        return pd.DataFrame({"part": [part], "routes": [pickle.dumps(learned)]})

    learned = picked.groupBy("part").applyInPandas(learn, "part int, routes binary").collect()
    return Routes(routes.router, routes.probes, {r["part"]: pickle.loads(r["routes"]) for r in learned})


def _rank_block(k: int) -> callable:
    """Nearest ``k`` candidates of one block for each query of one block, by exact distance."""

    def rank(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(block):
            candidates, reps = np.stack(block["embedding"]).astype(float), block["rep"].to_numpy()
            norms = (candidates**2).sum(1)
            keep = min(k, len(reps))
            for query, vector in zip(queries["query"], queries["embedding"]):
                vector = np.asarray(vector, float)
                rough = norms - 2 * candidates @ vector
                # The rough distance has rounding errors: keep all that could be among the nearest.
                slack = 1e-9 * (norms.max() + vector @ vector)
                some = np.flatnonzero(rough <= np.partition(rough, keep - 1)[keep - 1] + slack)
                exact = np.sqrt(((candidates[some] - vector) ** 2).sum(1))
                best = np.lexsort((reps[some], exact))[:keep]
                out.append(pd.DataFrame({"query": query, "rep": reps[some][best], "score": exact[best]}))
        if not out:
            return pd.DataFrame({"query": pd.Series(dtype="int64"), "rep": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype="float64")})
        return pd.concat(out, ignore_index=True)

    return rank


def _search(
    spark: SparkSession, rows: DataFrame, unique: DataFrame, is_query: Column, k: int, recall: float,
    part_vectors: int, sample_vectors: int,
) -> DataFrame:
    """:func:`nearest_neighbours` among distinct vectors of one length."""
    size = unique.count()
    sample = unique.orderBy(F.xxhash64("rep"), "rep").limit(sample_vectors).select("embedding").toPandas()["embedding"]
    depth = int(np.clip(np.ceil(np.log2(size / part_vectors)), 5, np.log2(MOST_PARTS)))
    twice = size > part_vectors << depth
    # Both levels together reach the recall asked for.
    level = recall**0.5 if twice else recall
    routes = learned_routes(np.stack(sample).astype(float), depth, level)
    home = lambda: unique.select("rep", "embedding", _placed_by(routes, True)("embedding")[0].alias("part"))
    placed = materialize(spark, home(), "vectors-placed")
    if twice:
        routes = _cut_again(placed, routes, depth, level, part_vectors, sample_vectors)
        placed = materialize(spark, home(), "vectors-placed-again")

    asked = rows.where(is_query).join(
        unique.select(F.col("embedding").alias("known"), F.col("rep").alias("query")), F.col("embedding") == F.col("known")
    ).select(F.col("vec_id").alias("query_id"), "query").distinct()
    asked = materialize(spark, asked, "queries")
    searched = unique.join(asked.select("query").distinct(), F.col("rep") == F.col("query"), "left_semi")
    queries = searched.select(F.col("rep").alias("query"), "embedding", F.explode(_placed_by(routes, False)("embedding")).alias("part"))
    queries = materialize(spark, queries, "routed-queries")
    # Candidates are copied only where one task could not hold all queries of a partition.
    parts_of = lambda df, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias(name))
    cuts = materialize(spark, parts_of(placed, "blocks").join(parts_of(queries, "shares"), "part"), "partition-sizes")
    one_of = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    each_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    queries = queries.join(cuts, "part").select("part", "query", "embedding", one_of("query", "shares").alias("share"),
                                                each_of("blocks").alias("block"))
    candidates = placed.join(cuts, "part").select("part", "rep", "embedding", one_of("rep", "blocks").alias("block"),
                                                  each_of("shares").alias("share"))
    keys = ["part", "block", "share"]
    near = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        _rank_block(k + 1), "query long, rep long, score double"
    )
    best = Window.partitionBy("query").orderBy("score", "rep")
    near = near.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k + 1)
    copies = unique.select(F.col("rep").alias("found"), "ids")
    near = materialize(
        spark,
        near.join(copies, F.col("rep") == F.col("found")).select("query", "score", F.explode("ids").alias("vec_id")),
        "neighbours",
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asked.join(near, "query")
        .where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )


def nearest_neighbours(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.95,
    part_vectors: int = PART_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest ``k`` found for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers).
    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a row is never its own neighbour.  Routers are trained on at
    most ``sample_vectors`` distinct vectors each and make partitions of about
    ``part_vectors``, 32 at least.  A query looks into as many as hold a share
    ``recall`` of the neighbours in a held-out eighth of the sample: few where
    the vectors form clusters, most where they do not.

    Rows with a null id and vectors that are null, empty, all zero, or hold null
    or non-finite components take no part.  Vectors of different lengths are
    searched apart.  Exact repeats of a row count once.  Other columns are ignored.
    """
    rows = spread(vectors.select("vec_id", "embedding")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    unique = materialize(spark, distinct_vectors(rows, k + 1), "vectors")
    lengths = sorted(r["length"] for r in unique.select(F.size("embedding").alias("length")).distinct().collect())
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for length in lengths:
        alike = [df.where(F.size("embedding") == length) for df in (rows, unique)]
        found = found.unionByName(_search(spark, *alike, is_query, k, recall, part_vectors, sample_vectors))
    return found
