"""Win rates by hand, against plain Python, and against auctions whose needed price is known."""

from __future__ import annotations

import random

import pytest

from bidlens.operators.auctions import auctions, win_rates
from tests.rows import log_rows


def bid(price, paid=None, **more):
    won = {"iswin": 1, "winprice": float(paid)} if paid is not None else {}
    return {"requestmode": 1, "iseffective": 1, "isbid": 1, "bidprice": float(price)} | won | more


def test_lost_bids_count_up_to_their_price(spark):
    log = log_rows(
        spark,
        bid(500, 100), bid(150), bid(500, 200), bid(500, 200), bid(250),
        bid(0), bid(float("nan")), bid(float("inf")), bid(500, 0), bid(500, 501),  # not usable
        bid(500, 100, requestmode=2), bid(500, 100, isbid=0), bid(500, 100, iseffective=0), bid(900, None, iswin=None, adplatformproviderid=8),
    )
    rows = {(r.adplatformproviderid, r.price): r for r in win_rates(auctions(log, "adplatformproviderid"), "adplatformproviderid").collect()}
    assert set(rows) == {(0, 100.0), (0, 200.0)}  # platform 8 never won
    low, high = rows[0, 100.0], rows[0, 200.0]
    assert (low.wins, low.at_risk, low.win_rate, low.mean_price) == (1, 5, pytest.approx(0.2), pytest.approx(100))
    # Of the 0.8 that cost more than 100, two in the three left at 200 were won there.
    assert (high.wins, high.at_risk, high.win_rate) == (2, 3, pytest.approx(0.2 + 0.8 * 2 / 3))
    assert high.mean_price == pytest.approx((0.2 * 100 + 0.8 * 2 / 3 * 200) / (0.2 + 0.8 * 2 / 3))


def test_a_price_that_all_win_at_is_certain(spark):
    seen = spark.createDataFrame([("a", True, 5e-324), ("a", True, 12345.0), (None, True, 1e300)], "k string, won boolean, price double")
    found = sorted((r.k or "", f"{r.price:.3g}", r.win_rate) for r in win_rates(seen, "k").collect())
    assert found == [("", "1e+300", 1.0), ("a", "1.24e+04", 1.0), ("a", "1e-08", 0.5)]
    assert win_rates(seen.limit(0), "k").count() == 0


def test_prices_of_three_digits_stay_as_they_are(spark):
    prices = [n / 1000 for n in range(100, 1000)]
    seen = spark.createDataFrame([("k", won, p) for p in prices for won in (True, False)], "k string, won boolean, price double")
    rows = sorted((round(r.price, 9), r.wins, r.at_risk) for r in win_rates(seen, "k").collect())
    assert rows == [(p, 1, 2 * (900 - i)) for i, p in enumerate(prices)]


def test_estimate_finds_the_price_distribution_behind_censored_bids(spark):
    rng = random.Random(3)
    needed = [rng.uniform(100, 999) for _ in range(20_000)]
    rows = [("k", price <= offer, min(price, offer)) for price in needed for offer in [rng.uniform(100, 999)]]
    found = win_rates(spark.createDataFrame(rows, "k string, won boolean, price double"), "k").collect()
    for r in found:
        if r.price <= 800:
            share = sum(price <= r.price for price in needed) / len(needed)
            assert r.win_rate == pytest.approx(share, abs=0.03)
