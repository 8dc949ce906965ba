"""Importance resampling of documents towards a target's distribution of words.

Runs of words are hashed into buckets.  How much commoner a bucket is in the
target than in the documents is its gain, and a document's weight is the mean
gain of its runs.  Random noise with a Gumbel distribution turns the highest
scores into a sample drawn by weight.

The number to draw grows with the table, so the scores are not sorted as a
whole: random pivots split them, exact counts tell which part holds the last
score drawn, and a few such rounds find it.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm.decontamination import word_array
from bidlens.workspace import materialize, spread

PIVOTS = 32


def feature_buckets(words: Column, run_words: int, buckets: int) -> Column:
    """Bucket of each run of 1 to ``run_words`` consecutive words, repeats included."""
    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
        joined = F.transform(starts, lambda at: F.array_join(F.slice(words, at, length), " "))
        return F.when(F.size(words) >= length, joined).otherwise(F.array().cast("array<string>"))

    features = F.concat(words, *(runs(length) for length in range(2, run_words + 1))) if run_words > 1 else words
    return F.transform(features, lambda f: (F.crc32(f) % buckets).cast("int"))


def bucket_counts(texts: DataFrame, run_words: int, buckets: int) -> dict[int, int]:
    """Number of features in each bucket, at most ``buckets`` of them."""
    found = spread(texts.select("text")).select(
        F.explode(feature_buckets(word_array(F.col("text")), run_words, buckets)).alias("bucket")
    )
    return {r["bucket"]: r["count"] for r in found.groupBy("bucket").count().collect()}


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source."""
    all_source, all_target = float(sum(source.values()) + buckets), float(sum(target.values()) + buckets)
    return [
        math.floor(1000 * math.log((target.get(b, 0) + 1) * all_source / ((source.get(b, 0) + 1) * all_target)))
        for b in range(buckets)
    ]


def floored_mean(total: Column, count: Column) -> Column:
    """Whole part of the mean, rounded down; 0 of nothing."""
    return F.when(count > 0, ((total - F.pmod(total, count)) / count).cast("long")).otherwise(F.lit(0).cast("long"))


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that follows from seed and id; a null id reads as an empty one."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def scored_documents(
    docs: DataFrame, gains: list[int], run_words: int, seed: int, least_words: int
) -> DataFrame:
    """``(doc_id, n_features, weight, score, eligible)`` for every row of ``docs``."""
    # One literal array; thousands of single literals would slow the planner.
    known = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")
    worded = spread(docs.select("doc_id", "text")).select("doc_id", word_array(F.col("text")).alias("words"))
    placed = worded.select("doc_id", F.size("words").alias("n_words"),
                           feature_buckets(F.col("words"), run_words, len(gains)).alias("buckets"))
    summed = placed.select(
        "doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"),
        F.aggregate("buckets", F.lit(0).cast("long"), lambda total, bucket: total + F.get(known, bucket)).alias("total"),
    )
    weighed = summed.select("doc_id", "n_words", "n_features",
                            floored_mean(F.col("total"), F.col("n_features")).alias("weight"))
    return weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"),
                          (F.col("n_words") >= least_words).alias("eligible"))


def _key(row: Row | None = None, id_type: str = "long") -> Column:
    """What the draw is ordered by: the highest score first, then the smallest id, a null id before all."""
    if row is None:
        return F.struct((-F.col("score")).alias("least"), "doc_id")
    return F.struct(F.lit(row["least"]).alias("least"), F.lit(row["doc_id"]).cast(id_type).alias("doc_id"))


def last_drawn(rows: DataFrame, count: int, seed: int) -> Column:
    """The ``count``-th key of ``rows`` (``score``, ``doc_id``), found by distributed quickselect.

    Each round takes up to :data:`PIVOTS` random keys within the bounds, counts
    the rows below, at and between them, and moves the bounds to the part that
    holds the key.  A pivot never returns, so keys with many copies end too.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()
    keys = rows.select(_key().alias("key"))
    turn = 0
    while True:
        turn += 1
        order = F.xxhash64(F.lit(seed), F.lit(turn), F.col("key"))
        chosen = {r["key"] for r in keys.orderBy(order).limit(PIVOTS).collect()}
        pivots = [_key(p, id_type) for p in sorted(chosen, key=lambda p: (p["least"], p["doc_id"] is not None, p["doc_id"]))]
        # Even places lie between pivots, odd ones hold the copies of one pivot.
        place = sum(((F.col("key") >= p).cast("int") + (F.col("key") > p).cast("int") for p in pivots), F.lit(0))
        sizes = {r["place"]: r["count"] for r in keys.groupBy(place.alias("place")).count().collect()}
        part = 0
        while count > sizes.get(part, 0):
            count -= sizes.get(part, 0)
            part += 1
        if part % 2:
            return pivots[part // 2]
        if part > 0:
            keys = keys.where(F.col("key") > pivots[part // 2 - 1])
        if part < 2 * len(pivots):
            keys = keys.where(F.col("key") < pivots[part // 2])


def ranked(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank`` from 1 in the order of the draw.  Equal rows are counted first and take ranks in a row."""
    order = [F.col("score").desc(), F.col("doc_id"), F.col("weight"), F.col("n_features")]
    groups = rows.groupBy("doc_id", "n_features", "weight", "score").agg(F.count(F.lit(1)).alias("copies"))
    # Each partition holds a range of the order, so ranks need only the sizes of the ranges before.
    ranges = groups.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges = materialize(spark, ranges, "drawn-ranges")
    sizes = ranges.groupBy("range").agg(F.sum("copies").alias("size"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("start") + F.coalesce(F.sum("copies").over(within), F.lit(0)) + 1
    placed = ranges.join(F.broadcast(starts), "range").withColumn("first", first)
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.explode(F.sequence("first", F.col("first") + F.col("copies") - 1)).alias("rank"))


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    run_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    least_words: int = 20,
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down, and ranked from 1; the
    others have a null ``rank``.  ``target`` has the texts (``text``) whose words the sample should resemble.

    Null and wordless texts have weight 0 and are never drawn.  Ties go to the smaller id, a null id before all others;
    of repeated rows as many are drawn as still fit.  With an empty ``target`` only the documents' own frequencies count.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets), buckets)
    scored = materialize(spark, scored_documents(docs, gains, run_words, seed, least_words), "resampling-scores")
    eligible = scored.where("eligible")
    count = eligible.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not count:
        return scored.select(*columns, unranked)
    drawn = F.col("eligible") & (_key() <= last_drawn(eligible, count, seed))
    winners = ranked(spark, scored.where(drawn).select(*columns))
    winners = winners.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return winners.unionByName(scored.where(~drawn).select(*columns, unranked))
