"""Coordinates and geohash cells as column arithmetic.

The geohash of (lat, long) interleaves the bits of the two quantised
coordinates, longitude first, and spells them five bits at a time in the
base-32 alphabet below.  A point on a cell edge goes to the upper cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

EARTH_RADIUS_KM = 6371.0

# Plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Country boxes: (min long, max long, min lat, max lat, max lat inclusive?).
NARROW_BOX = (73.0, 135.0, 3.0, 54.0, True)
WIDE_BOX = (72.0, 136.0, 2.0, 55.0, False)


def decimal_value(c: Column) -> Column:
    """Double of text that is a plain decimal number, else NULL."""
    return F.when(c.rlike(_DECIMAL_SHAPE), c.try_cast("double"))


def inside_box(long_value: Column, lat_value: Column, box=NARROW_BOX) -> Column:
    """True when both coordinates parsed and fall inside the box; NULL coordinates are outside."""
    min_long, max_long, min_lat, max_lat, lat_max_inclusive = box
    lat_upper = lat_value <= F.lit(max_lat) if lat_max_inclusive else lat_value < F.lit(max_lat)
    return F.coalesce(
        long_value.between(min_long, max_long) & (lat_value >= F.lit(min_lat)) & lat_upper,
        F.lit(False),
    )


def great_circle_km(long_a: Column, lat_a: Column, long_b: Column, lat_b: Column) -> Column:
    """Distance of two places, given in degrees, on a sphere of :data:`EARTH_RADIUS_KM`."""
    half_lat, half_long = F.radians(lat_b - lat_a) / 2, F.radians(long_b - long_a) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_long), 2)
    return F.asin(F.least(F.sqrt(chord), F.lit(1.0))) * (2 * EARTH_RADIUS_KM)


def _quantise(value: Column, low: float, span: float, bits: int) -> Column:
    top = (1 << bits) - 1
    q = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits))).cast("long")
    return F.least(F.greatest(q, F.lit(0).cast("long")), F.lit(top).cast("long"))


_AXIS_BITS = 20  # bits per axis for up to 8 characters (40 bits)


def _chars(x: Column, y: Column, precision: int) -> Column:
    """Spell interleaved bits (longitude bit first) of the quantised cells five bits per character."""
    chars = []
    for k in range(precision):
        index = None
        for j in range(5):
            i = 5 * k + j  # position in the interleaved bit string, most significant first
            axis = x if i % 2 == 0 else y
            bit = F.shiftright(axis, _AXIS_BITS - 1 - i // 2).bitwiseAND(F.lit(1))
            term = F.shiftleft(bit, 4 - j)
            index = term if index is None else index.bitwiseOR(term)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), index.cast("int") + F.lit(1), 1))
    return F.concat(*chars)


def with_geohash(
    df: DataFrame, lat_value: Column, long_value: Column, name: str = "geohash", precision: int = 8
) -> DataFrame:
    """Add the ``precision``-character geohash of numeric (lat, long) as column ``name``; NULL when
    either coordinate is NULL.

    The quantised cells are computed in their own projection so that the
    per-character bit extraction reads two plain columns, which keeps the
    generated code small.
    """
    if not 1 <= precision <= 8:
        raise ValueError("precision must be between 1 and 8")
    staged = df.withColumn("_gh_x", _quantise(long_value, -180.0, 360.0, _AXIS_BITS)).withColumn(
        "_gh_y", _quantise(lat_value, -90.0, 180.0, _AXIS_BITS)
    )
    return staged.withColumn(name, _chars(F.col("_gh_x"), F.col("_gh_y"), precision)).drop("_gh_x", "_gh_y")
