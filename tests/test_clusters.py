"""Traffic clusters against all pairs of positions in plain Python."""

from __future__ import annotations

import random

import numpy as np

from bidlens.functions.geo import decimal_value
from bidlens.functions.ids import primary_user_key
from bidlens.operators.clusters import traffic_clusters
from bidlens.operators.geo import place_rows
from bidlens.sources.tables import bid_log
from tests.rows import log_rows


def plain_clusters(log, least=20):
    rows = place_rows(log).select("geohash", decimal_value(log["long"]).alias("x"), decimal_value(log["lat"]).alias("y"),
                                  primary_user_key().alias("k")).collect()
    where = sorted({(r.x, r.y): r.geohash for r in rows}.items())
    at = {p: i for i, (p, _) in enumerate(where)}
    x, y = np.radians(np.array([p for p, _ in where]).reshape(-1, 2)).T
    chord = np.sin((y[:, None] - y) / 2) ** 2 + np.cos(y[:, None]) * np.cos(y) * np.sin((x[:, None] - x) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.sqrt(chord)) <= 0.5
    keys, count = [set() for _ in where], np.zeros(len(where), int)
    for r in rows:
        count[at[r.x, r.y]] += 1
        keys[at[r.x, r.y]] |= {r.k} - {None}
    dense = [len(set().union(*(keys[j] for j in np.flatnonzero(line)))) >= least for line in near]
    left, found = {i for i, d in enumerate(dense) if d}, set()
    while left:
        cluster, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            cluster.add(i)
            step = left & set(np.flatnonzero(near[i]).tolist())
            left -= step
            todo += step
        reach = np.flatnonzero(near[sorted(cluster)].any(0))
        found.add((min(where[i][1] for i in cluster), len(cluster), int(count[reach].sum()), len(set().union(*(keys[i] for i in reach)))))
    return found


def test_clusters_match_all_pairs(spark, sf001, odd):
    for data in (sf001, odd):
        log = bid_log(spark, data)
        for least in (20, 4):
            assert {tuple(r) for r in traffic_clusters(spark, log, least).collect()} == plain_clusters(log, least)


def test_clusters_cross_cell_borders(spark):
    rng = random.Random(3)
    places = [(116.3 + rng.gauss(0, 0.01) * (i % 3), 39.9 + rng.gauss(0, 0.008)) for i in range(900)]
    places += [(110 + i * 0.004, 53.9 + i % 2 * 0.001) for i in range(60)]  # a chain along the northern edge
    log = log_rows(spark, *({"long": f"{x:.6f}", "lat": f"{y:.6f}", "imei": str(rng.randrange(300))} for x, y in places))
    for least in (3, 12):
        want = plain_clusters(log, least)
        assert want and {tuple(r) for r in traffic_clusters(spark, log, least).collect()} == want
