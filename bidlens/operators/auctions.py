"""How likely a bid is to win, estimated from won and lost auctions together.

The winner pays the price that was needed to win, so a won auction shows that
price.  A lost one only shows that more than the bid was needed.  Leaving lost
auctions out would make prices look too low; the Kaplan-Meier estimate keeps
each of them in the count up to its bid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REQUEST = 1
# Room for rounding errors, so that a price of three digits stays as it is.
SLACK = 1e-12


def price_unit(price: Column) -> Column:
    """The place of a positive price's third digit; never below a hundred-millionth."""
    return F.pow(F.lit(10.0), F.greatest(F.floor(F.log10(price)), F.lit(-6)) - 2)


def auctions(log: DataFrame, *columns: str) -> DataFrame:
    """``won`` and ``price`` of each request that was bid on, and the given columns.

    ``price`` is the price paid, or the bid where it lost.  Bids that are not positive
    numbers, and wins whose price is not above 0 and at most the bid, are left out.
    """
    bids = log.where((F.col("requestmode") == REQUEST) & (F.col("iseffective") == 1) & (F.col("isbid") == 1))
    won = F.coalesce(F.col("iswin") == 1, F.lit(False))
    seen = bids.where((F.col("bidprice") > 0) & (F.col("bidprice") < float("inf"))).where(
        ~won | ((F.col("winprice") > 0) & (F.col("winprice") <= F.col("bidprice")))
    )
    return seen.select(*columns, won.alias("won"), F.when(won, F.col("winprice")).otherwise(F.col("bidprice")).alias("price"))


def win_rates(seen: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and price at which auctions were won: how a bid of that price would do.

    ``seen`` holds ``group``, ``won`` and ``price``.  Prices keep three digits: those paid are
    rounded up, lost bids down.  That leaves at most 900 prices for each power of ten, so the
    running sums are short however many auctions a group has.  ``wins`` auctions were won at the
    price, out of ``at_risk`` not decided below it; ``win_rate`` is the share of all auctions that
    the bid would win, ``mean_price`` what it would pay on average.
    """
    unit = price_unit(F.col("price"))
    steps = F.col("price") / unit
    level = F.when(F.col("won"), F.ceil(steps * (1 - SLACK))).otherwise(F.floor(steps * (1 + SLACK))) * unit
    levels = seen.groupBy(group, level.alias("price")).agg(
        F.count_if("won").alias("wins"), F.count(F.lit(1)).alias("auctions")
    )
    upward = Window.partitionBy(group).orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    downward = Window.partitionBy(group).orderBy("price").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counted = levels.withColumn("at_risk", F.sum("auctions").over(downward)).where(F.col("wins") > 0)
    lost = counted.withColumn("lost", F.product(1 - F.col("wins") / F.col("at_risk")).over(upward))
    # The share of auctions that this price adds to those won by lower bids.
    before = F.lag("lost", 1, 1.0).over(Window.partitionBy(group).orderBy("price"))
    paid = lost.withColumn("paid", F.col("price") * (before - F.col("lost")))
    return paid.select(
        group, "price", "wins", "at_risk", (1 - F.col("lost")).alias("win_rate"),
        (F.sum("paid").over(upward) / (1 - F.col("lost"))).alias("mean_price"),
    )
