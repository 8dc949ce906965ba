"""The nine-measure delivery funnel.

Seven counts and two money sums describe how requests turn into bids, wins,
impressions and clicks.  Two rule sets exist:

* ``inclusive`` (default): raw requests are ``requestmode = 1`` at any stage
  ``processnode >= 1``; wins and spend need a billable winning row.
* ``strict``: raw and valid requests also need ``processnode <= 3``; wins and
  spend also need ``isbid = 1`` and ``adorderid <> 0``.

A row is *billable* when ``iseffective = 1 and isbilling = 1``.  Prices are
stored in thousandths; each sum is taken first and divided by 1000 once.

Every measure is a conditional aggregate, so one grouped pass computes all
nine; Spark runs it as a partial aggregate before the shuffle, which keeps a
hot key (one province holding a large share of rows) cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import or_empty

COUNT_MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks",
]
MONEY_MEASURES = ["win_cost", "ad_payment"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES

# Order of the measures in text exports: requests, impressions and clicks, bids and wins, money.
TEXT_MEASURE_ORDER = [
    "raw_requests", "valid_requests", "ad_requests", "impressions", "clicks",
    "bids", "wins", "win_cost", "ad_payment",
]

# Columns the measures read; selecting only these lets the scan prune the rest.
FUNNEL_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]

RULES = ("inclusive", "strict")


def measure_conditions(rules: str = "inclusive") -> dict[str, Column]:
    """Per-row predicates of the seven counts plus the money predicate under ``rules``."""
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    c = F.col
    request = c("requestmode") == 1
    billable = (c("iseffective") == 1) & (c("isbilling") == 1)
    won = billable & (c("iswin") == 1)
    raw = request & (c("processnode") >= 1)
    valid = request & (c("processnode") >= 2)
    wins = won & (c("adorderid") != 0)
    money = won
    if rules == "strict":
        raw = raw & (c("processnode") <= 3)
        valid = valid & (c("processnode") <= 3)
        wins = wins & (c("isbid") == 1)
        money = won & (c("isbid") == 1) & (c("adorderid") != 0)
    return {
        "raw_requests": raw,
        "valid_requests": valid,
        "ad_requests": request & (c("processnode") == 3),
        "bids": billable & (c("isbid") == 1),
        "wins": wins,
        "impressions": (c("requestmode") == 2) & (c("iseffective") == 1),
        "clicks": (c("requestmode") == 3) & (c("iseffective") == 1),
        "money": money,
    }


def measure_aggregates(rules: str = "inclusive") -> list[Column]:
    """The nine aggregate expressions, named as in :data:`MEASURES`."""
    cond = measure_conditions(rules)
    counts = [F.count_if(F.coalesce(cond[m], F.lit(False))).alias(m) for m in COUNT_MEASURES]
    zero = F.lit(0.0)
    money = F.coalesce(cond["money"], F.lit(False))
    sums = [
        (F.sum(F.when(money, F.col("winprice")).otherwise(zero)) / F.lit(1000.0)).alias("win_cost"),
        (F.sum(F.when(money, F.col("adpayment")).otherwise(zero)) / F.lit(1000.0)).alias("ad_payment"),
    ]
    return counts + sums


def _zero_filled(df: DataFrame) -> DataFrame:
    # An empty input gives NULL sums in a global aggregate; the funnel reports zeros.
    fills = [F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in COUNT_MEASURES]
    fills += [F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MONEY_MEASURES]
    keep = [F.col(c) for c in df.columns if c not in MEASURES]
    return df.select(*keep, *fills)


def funnel(
    log: DataFrame,
    keys: Sequence[str | Column] = (),
    rules: str = "inclusive",
    text_keys: bool = True,
) -> DataFrame:
    """Nine measures per group of ``keys`` (names or named Columns).

    With ``text_keys`` NULL key values read as ``''``.  Groups that match no
    rule still appear with zeros; nothing is filtered before grouping.
    With no keys the result is a single row of grand totals.
    """
    key_cols = []
    for k in keys:
        col = F.col(k) if isinstance(k, str) else k
        name = k if isinstance(k, str) else None
        if text_keys and name is not None:
            col = or_empty(col).alias(name)
        key_cols.append(col)
    if not key_cols:
        return _zero_filled(log.agg(*measure_aggregates(rules)))
    return log.groupBy(*key_cols).agg(*measure_aggregates(rules))


def with_rates(report: DataFrame) -> DataFrame:
    """Add click-through (clicks / impressions) and win rate (wins / bids); NULL when the divisor is 0."""
    return report.withColumn(
        "ctr", F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double"))
    ).withColumn("win_rate", F.try_divide(F.col("wins").cast("double"), F.col("bids").cast("double")))


def text_lines(report: DataFrame, key_expr: Column) -> DataFrame:
    """Report rows as text: ``key,m1,...,m9`` in :data:`TEXT_MEASURE_ORDER`; counts print like ``3.0``."""
    parts = [key_expr] + [F.col(m).cast("double").cast("string") for m in TEXT_MEASURE_ORDER]
    return report.select(F.concat_ws(",", *parts).alias("value"))
