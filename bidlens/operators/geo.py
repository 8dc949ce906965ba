"""Geo enrichment: geohash cells of log rows, business areas and their refresh.

A row is *placed* when its ``long`` and ``lat`` texts are plain decimal
numbers inside the country box; its cell is the 8-character geohash.  The
area cache maps a cell to its business areas (``,``-joined); a refresh fills
cells the cache lacks from saved geocoder replies, replacing the per-row
key-value lookups and HTTP calls of an online design with joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.geo import NARROW_BOX, decimal_value, inside_box, with_geohash
from bidlens.functions.ids import primary_user_key
from bidlens.sources.geocode import area_names, parse_replies
from bidlens.workspace import materialize, spread

CELL_PRECISION = 8


def place_rows(log: DataFrame, box=NARROW_BOX, precision: int = CELL_PRECISION) -> DataFrame:
    """Placed rows only, with ``geohash`` added."""
    long_v, lat_v = decimal_value(F.col("long")), decimal_value(F.col("lat"))
    return with_geohash(spread(log.where(inside_box(long_v, lat_v, box))), lat_v, long_v, "geohash", precision)


def cell_traffic(log: DataFrame, box=NARROW_BOX) -> DataFrame:
    """Per cell: ``rows`` (placed rows, repeats included) and ``devices`` (distinct primary keys).

    Counted in two aggregation steps, per (cell, key) and then per cell,
    each with a partial aggregate before its shuffle, so a hot cell or a
    very active device does not land whole in one task.
    """
    placed = place_rows(log, box).select("geohash", primary_user_key().alias("user_key"))
    per_key = placed.groupBy("geohash", "user_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("geohash").agg(
        F.sum("_n").cast("long").alias("rows"), F.count("user_key").alias("devices")
    )


def tag_reach(tags: DataFrame, label: str = "area") -> DataFrame:
    """Per tag: ``rows`` (occurrences) and ``devices`` (distinct ``user_key`` carrying it)."""
    per_key = tags.groupBy("tag", "user_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(F.col("tag").alias(label)).agg(
        F.sum("_n").cast("long").alias("rows"), F.count("user_key").alias("devices")
    )


def reply_cells(replies: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Usable replies with their ``geohash`` cell (from ``location`` = ``long,lat``) and joined ``areas``."""
    parts = F.split(F.col("location"), ",", -1)
    long_v, lat_v = decimal_value(F.get(parts, 0)), decimal_value(F.get(parts, 1))
    parsed = parse_replies(replies).select(
        "location", "reply_id", "fetched_at", F.when(F.col("ok"), F.array_join(area_names(), ",")).alias("areas")
    )
    placed = with_geohash(parsed, lat_v, long_v, "geohash", precision)
    return placed.where(F.col("areas").isNotNull() & (F.size(parts) == 2) & F.col("geohash").isNotNull()).select(
        "geohash", "fetched_at", "reply_id", "areas"
    )


def cells_to_resolve(log: DataFrame, cache: DataFrame, box=NARROW_BOX) -> DataFrame:
    """Distinct placed cells that the cache lacks or holds as ``''``."""
    used = place_rows(log, box).select("geohash").distinct()
    resolved = cache.where(F.col("areas") != F.lit("")).select("geohash")
    return used.join(resolved, "geohash", "left_anti")


def refresh_area_cache(log: DataFrame, cache: DataFrame, replies: DataFrame, box=NARROW_BOX) -> DataFrame:
    """The whole cache after resolving needed cells from saved replies.

    For each needed cell the usable reply with the earliest ``fetched_at``
    (then least ``reply_id``) sets its areas; a usable reply with no areas
    stores ``''``, which marks the cell as looked up.  Cells without a
    covering reply, and all other cells, keep their value.  Running the
    refresh again on its output resolves no cell that already has areas.
    """
    spark = log.sparkSession
    needed = cells_to_resolve(log, cache, box)
    best = reply_cells(replies).groupBy("geohash").agg(
        F.min_by("areas", F.struct("fetched_at", "reply_id")).alias("areas")
    )
    resolved = materialize(spark, needed.join(best, "geohash"), "resolved-cells")
    kept = cache.select("geohash", "areas").join(resolved.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(resolved.select("geohash", "areas"))
