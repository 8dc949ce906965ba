"""Auction jobs: what a bid must offer to win."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators.auctions import auctions, win_rates
from bidlens.plans.inputs import bid_log


def bid_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad platform and price: the share of auctions that a bid of that price wins, and what it pays on average."""
    return win_rates(auctions(bid_log(spark, data_dir), "adplatformproviderid"), "adplatformproviderid")


# ---- expected-result SQL (DuckDB) ---------------------------------------------------------------

BID_LANDSCAPE_SQL = """
WITH a AS (SELECT adplatformproviderid AS p, coalesce(iswin = 1, false) AS won,
                  CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price
           FROM bid_log WHERE requestmode = 1 AND iseffective = 1 AND isbid = 1 AND bidprice > 0 AND bidprice < 'Infinity'::DOUBLE
             AND (iswin IS DISTINCT FROM 1 OR (winprice > 0 AND winprice <= bidprice))),
u AS (SELECT *, pow(10.0::DOUBLE, greatest(floor(log10(price)), -6) - 2) AS unit FROM a),
l AS (SELECT p, won, CASE WHEN won THEN ceil(price / unit * (1 - 1e-12)) ELSE floor(price / unit * (1 + 1e-12)) END * unit AS price FROM u),
w AS (SELECT p, price, count(*) AS wins FROM l WHERE won GROUP BY p, price),
r AS (SELECT w.p, w.price, any_value(w.wins) AS wins, count(*) AS at_risk
      FROM w JOIN l ON l.p IS NOT DISTINCT FROM w.p AND l.price >= w.price GROUP BY w.p, w.price),
s AS (SELECT *, product(1 - wins / at_risk) OVER (PARTITION BY p ORDER BY price) AS lost FROM r),
m AS (SELECT *, price * (lag(lost, 1, 1.0) OVER (PARTITION BY p ORDER BY price) - lost) AS paid FROM s)
SELECT p AS adplatformproviderid, price, wins, at_risk, 1 - lost AS win_rate,
       sum(paid) OVER (PARTITION BY p ORDER BY price) / (1 - lost) AS mean_price
FROM m
"""
