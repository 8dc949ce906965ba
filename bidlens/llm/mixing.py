"""Mixing sources to target weights under a token budget.

Sources form a tree, such as domain, language, source.  The budget flows down
from the root.  Siblings share their parent's budget by weight; what a sibling
cannot supply goes to the others, and only when a whole branch is exhausted does
its parent's level make up for it.

Each leaf then gives whole epochs of its documents, and from the last epoch the
documents that come first in an order seeded by epoch, up to its budget.  That
cut is one number per leaf, found from token sums over 4,096 ranges of the order
and an exact look into one range.  Texts are therefore neither sorted nor
shuffled by leaf, and a source with a third of all rows is no larger task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.workspace import materialize, spread

BYTES_PER_TOKEN = 4
RANGE_BITS = 12


def token_estimate() -> Column:
    """A token per four bytes of text, rounded up; 0 for null."""
    return F.coalesce(F.ceil(F.octet_length("text") / F.lit(BYTES_PER_TOKEN)), F.lit(0)).cast("long")


def leaf_budgets(
    spark: SparkSession,
    leaves: DataFrame,
    depth: int,
    weights: Mapping[tuple[str, ...], float],
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """``(path, supply, budget)`` for ``leaves`` (``path``: array of ``depth`` names, ``supply``: tokens).

    ``weights`` gives a node's weight among its siblings by its path from the
    root; nodes it does not name weigh 1, and a weight of 0 excludes a branch.
    A leaf gets at most ``max_epochs`` times its supply.
    """
    for path in (path for path, weight in weights.items() if weight <= 0):
        # What an excluded branch holds must not count as supply of the nodes above it.
        leaves = leaves.where(F.slice("path", 1, len(path)) != F.array(*map(F.lit, path)))
    named = F.create_map(*(x for path, w in weights.items() for x in (F.array(*map(F.lit, path)), F.lit(float(w)))))
    granted = leaves.limit(1).select(F.array().cast("array<string>").alias("above"), F.lit(float(budget)).alias("given"))
    for level in range(1, depth + 1):
        node = F.slice("path", 1, level)
        weight = F.coalesce(named[F.col("node")], F.lit(1.0)) if weights else F.lit(1.0)
        children = (
            leaves.groupBy(node.alias("node"))
            .agg((F.sum("supply") * F.lit(float(max_epochs))).alias("most"))
            .withColumn("weight", weight)
            .where((F.col("weight") > 0) & (F.col("most") > 0))
            .withColumn("parent", F.slice("node", 1, level - 1))
            .join(granted, F.col("parent") == F.col("above"))
        )
        # Fill the siblings that saturate first; the fair share per unit of weight peaks where they stop doing so.
        siblings = Window.partitionBy("parent")
        order = siblings.orderBy(F.col("most") / F.col("weight"), "node")
        before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("share", (F.col("given") - before) / open_weight)
        children = children.withColumn("share", F.max("share").over(siblings))
        granted = materialize(
            spark,
            children.select(F.col("node").alias("above"),
                            F.least(F.col("most"), F.col("share") * F.col("weight")).alias("given")),
            "budgets",
        )
    return leaves.join(granted, F.col("path") == F.col("above")).select(
        "path", "supply", F.floor(F.col("given") + 1e-6).cast("long").alias("budget")
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[tuple[str, ...], float],
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 17,
    tokens: Column | None = None,
) -> DataFrame:
    """Documents of the mixture: all columns of ``docs`` with ``mix_path``, ``mix_epoch`` and ``mix_tokens``.

    ``levels`` name a document's place in the tree, from the root down.  The
    budget is ``budget_share`` of all tokens.  A document appears once for each
    epoch that takes it, ``mix_epoch`` counting from 0.  The last epoch's
    documents never exceed the leaf's budget.

    A null level is a branch of its own, called ``''``.  Texts without tokens
    fit any budget and come with their place in the order.  Repeated rows are
    taken or left together.  Columns of ``docs`` that are called like the added ones are replaced.
    """
    path = F.array(*(F.coalesce(level.cast("string"), F.lit("")) for level in levels))
    tokens = token_estimate() if tokens is None else tokens
    narrow = materialize(
        spark, docs.select("doc_id", path.alias("path"), tokens.alias("tokens")), "mixing-documents"
    )
    leaves = materialize(spark, narrow.groupBy("path").agg(F.sum("tokens").alias("supply")), "mixing-leaves")
    total = leaves.agg(F.sum("supply")).first()[0] or 0
    budgets = leaf_budgets(spark, leaves, len(levels), weights, total * budget_share, max_epochs)
    plan = budgets.where(F.col("supply") > 0).select(
        "path",
        F.floor(F.col("budget") / F.col("supply")).cast("int").alias("epochs"),
        (F.col("budget") % F.col("supply")).alias("rest"),
    )
    plan = materialize(spark, plan, "mixing-plan")

    order = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("doc_id"))
    placed = narrow.join(plan, "path").withColumn("order", order)
    placed = placed.withColumn("range", F.shiftright("order", 64 - RANGE_BITS))
    ranges = placed.groupBy("path", "rest", "range").agg(F.sum("tokens").alias("sum"))
    upto = F.sum("sum").over(Window.partitionBy("path").orderBy("range"))
    # The first range that does not fit whole; everything before it is taken.
    cut = ranges.withColumn("upto", upto).where(F.col("upto") > F.col("rest")).groupBy("path").agg(
        F.min_by(F.struct("range", (F.col("upto") - F.col("sum")).alias("before")), "range").alias("cut")
    )
    cut = materialize(spark, cut.select(F.col("path").alias("cut_path"), "cut.range", "cut.before"), "mixing-cuts")
    inside = placed.join(
        cut.withColumnRenamed("range", "cut_range"),
        (F.col("path") == F.col("cut_path")) & (F.col("range") == F.col("cut_range")),
    )
    # Equal places share their sum, so repeated rows are taken or left together.
    used = F.col("before") + F.sum("tokens").over(Window.partitionBy("path").orderBy("order"))
    first_left = inside.withColumn("used", used).where(F.col("used") > F.col("rest")).groupBy("path").agg(
        F.min("order").alias("stop")
    )
    plan = plan.join(first_left.withColumnRenamed("path", "stop_path"), F.col("path") == F.col("stop_path"), "left")
    planned = "_plan"
    while planned in (column.lower() for column in docs.columns):
        planned += "_"
    plan = materialize(spark, plan.select(F.struct("path", "epochs", "stop").alias(planned)), "mixing-stops")

    rows = spread(docs).withColumn("mix_path", path).withColumn("mix_tokens", tokens)
    chosen = rows.join(plan, F.col("mix_path") == F.col(f"{planned}.path"))
    place = F.xxhash64(F.lit(seed), F.col(f"{planned}.epochs"), F.col("doc_id"))
    last = F.when(F.col(f"{planned}.stop").isNull() | (place < F.col(f"{planned}.stop")), 1).otherwise(0)
    taken = F.col(f"{planned}.epochs") + last
    return (
        chosen.where(taken > 0)
        .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), taken - 1)))
        .drop(planned)
    )
