"""Sketch-based estimates: mergeable partial aggregates, no per-group value lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import or_empty

# HyperLogLog with 2^14 buckets: about 0.8% relative standard error, and exact
# (coupon list mode) for small groups.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, group: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group: ``rows`` (exact) and ``devices_estimate``, an HLL estimate of distinct ``value``."""
    return df.groupBy(or_empty(F.col(group)).alias(group)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("long").alias("devices_estimate"),
    )


def quantiles(df: DataFrame, group: str, value: str, probabilities=(0.5, 0.9, 0.99),
              names=("p50", "p90", "p99"), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: ``n`` (exact count) and approximate quantiles of ``value``, each an actual value."""
    est = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    agg = df.groupBy(or_empty(F.col(group)).alias(group)).agg(F.count(F.lit(1)).alias("n"), est.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
