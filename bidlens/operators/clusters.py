"""Places where many devices concentrate, whatever the borders of grid cells.

A position is dense when enough devices were seen near it, and dense positions
near each other form a cluster (density-based clustering).  Positions are put in
grid cells whose diagonal is shorter than the reach, so all positions of a cell
are near each other.  A cell with enough devices is therefore dense as a whole,
and a cell's dense positions always share a cluster.  Distances are only computed
between neighbouring cells, and for links between dense cells only from the
edges that face each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.geo import NARROW_BOX, decimal_value, great_circle_km
from bidlens.functions.ids import primary_user_key
from bidlens.operators.geo import place_rows
from bidlens.operators.identity import connected_components
from bidlens.workspace import materialize

REACH_KM = 0.5
LEAST_DEVICES = 20
# Cells of 334 m from south to north; their width shrinks to 196 m at the box's northern edge.
CELL_DEGREES = 0.003
CELLS_NORTH, CELLS_EAST = 2, 3


def _cell(name: str, value: Column) -> Column:
    return F.floor(value / CELL_DEGREES).cast("int").alias(name)


def _around(rows: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """``rows`` once for each offset (east, north), with the cell there as ``near_x``, ``near_y``."""
    cells = F.array(*(F.struct((F.col("cell_x") + x).alias("near_x"), (F.col("cell_y") + y).alias("near_y")) for x, y in offsets))
    return rows.select("*", F.inline(cells))


def _near(rows: DataFrame, others: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Pairs of ``rows`` and ``others`` within reach; the columns of ``others`` get the prefix ``o_``."""
    others = others.select(*(F.col(c).alias(f"o_{c}") for c in others.columns))
    joined = _around(rows, offsets).join(others, (F.col("near_x") == F.col("o_cell_x")) & (F.col("near_y") == F.col("o_cell_y")))
    return joined.where(great_circle_km(F.col("long"), F.col("lat"), F.col("o_long"), F.col("o_lat")) <= REACH_KM)


ALL_AROUND = [(x, y) for x in range(-CELLS_EAST, CELLS_EAST + 1) for y in range(-CELLS_NORTH, CELLS_NORTH + 1)]


def _cell_links(dense: DataFrame) -> DataFrame:
    """Pairs of cells with dense positions within reach of each other.

    Of the positions of one longitude only the northernmost can be nearest to a cell further north, and so on.
    """
    edge = lambda line, pick, along: dense.groupBy("cell_x", "cell_y", line).agg(pick(along).alias(along))
    north = _near(edge("long", F.max, "lat"), edge("long", F.min, "lat"), [(x, y) for x, y in ALL_AROUND if y > 0])
    east = _near(edge("lat", F.max, "long"), edge("lat", F.min, "long"), [(x, 0) for x in range(1, CELLS_EAST + 1)])
    ends = ["cell_x", "cell_y", "o_cell_x", "o_cell_y"]
    return north.select(*ends).unionByName(east.select(*ends)).distinct()


def traffic_clusters(spark: SparkSession, log: DataFrame, least_devices: int = LEAST_DEVICES) -> DataFrame:
    """``(geohash, positions, rows, devices)`` per cluster.

    ``geohash`` is the least cell of its dense positions, ``positions`` their number; ``rows`` counts the placed log
    rows near any of them, and ``devices`` the primary keys of those rows.
    """
    long_v, lat_v = decimal_value(F.col("long")), decimal_value(F.col("lat"))
    placed = place_rows(log, NARROW_BOX).select("geohash", long_v.alias("long"), lat_v.alias("lat"), primary_user_key().alias("user_key"))
    at = ["cell_x", "cell_y", "long", "lat"]
    seen = placed.groupBy("long", "lat", "geohash", "user_key").agg(F.count(F.lit(1)).alias("rows")).select(
        "*", _cell("cell_x", F.col("long")), _cell("cell_y", F.col("lat"))
    )
    seen = materialize(spark, seen, "seen-at-positions")
    positions = materialize(spark, seen.groupBy(*at, "geohash").agg(F.sum("rows").alias("rows")), "positions")
    carried = seen.where(F.col("user_key").isNotNull()).select(*at, "user_key")

    per_cell = carried.select("cell_x", "cell_y", "user_key").distinct().groupBy("cell_x", "cell_y").count()
    full = materialize(spark, per_cell.where(F.col("count") >= least_devices).select("cell_x", "cell_y"), "full-cells")
    others = positions.join(full, ["cell_x", "cell_y"], "left_anti").select(*at)
    reached = _near(others, carried, ALL_AROUND).select(*at, "o_user_key").distinct().groupBy(*at).count()
    dense = positions.select(*at).join(full, ["cell_x", "cell_y"], "left_semi").unionByName(
        reached.where(F.col("count") >= least_devices).select(*at)
    )
    dense = materialize(spark, dense, "dense-positions")

    name = lambda x, y: F.concat_ws(":", x, y)
    links = _cell_links(dense).select(name("cell_x", "cell_y").alias("src"), name("o_cell_x", "o_cell_y").alias("dst"))
    cells = dense.select("cell_x", "cell_y", name("cell_x", "cell_y").alias("user_key")).distinct()
    labels = connected_components(spark, cells, materialize(spark, links, "cell-links"))
    clusters = materialize(spark, cells.join(labels, "user_key").select("cell_x", "cell_y", F.col("component").alias("cluster")), "clusters")

    own = dense.join(clusters, ["cell_x", "cell_y"])
    # A dense position is near no other cluster; the rest may be near several.
    sparse = positions.select(*at).join(dense, at, "left_anti")
    near = _near(sparse, own, ALL_AROUND).select(*at, F.col("o_cluster").alias("cluster")).distinct()
    members = materialize(spark, own.select(*at, "cluster", F.lit(True).alias("dense")).unionByName(
        near.withColumn("dense", F.lit(False))), "cluster-members")
    sized = members.join(positions, at).groupBy("cluster").agg(
        F.min(F.when(F.col("dense"), F.col("geohash"))).alias("geohash"), F.count_if("dense").alias("positions"),
        F.sum("rows").alias("rows"),
    )
    devices = members.join(carried, at).select("cluster", "user_key").distinct().groupBy("cluster").agg(
        F.count(F.lit(1)).alias("devices"))
    return sized.join(devices, "cluster").select("geohash", "positions", "rows", "devices")
