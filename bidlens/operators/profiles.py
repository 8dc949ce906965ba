"""User profiles: tag weights summed per key, packed for storage, unpacked again.

Profiles stay in long form ``(key, tag, weight)`` inside jobs, so a key with
very many tags never has to fit in one row; the packed text
``tag,weight,tag,weight,...`` exists only for export and the profile store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WEIGHT_SHAPE = r"^-?[0-9]+\z"


def sum_profiles(occurrences: DataFrame, key: str = "user_key") -> DataFrame:
    """One row per (key, tag string) with the summed weight; equal strings from different families merge."""
    return occurrences.groupBy(key, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def pack_profiles(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """One row per key: ``tags`` = ``tag,weight,...`` ordered by tag (code points), and ``tag_count``.

    Tags are not escaped, so a comma inside a tag stays as it is.
    """
    entries = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    packed = profiles.groupBy(key).agg(entries.alias("_entries"))
    text = F.array_join(
        F.transform("_entries", lambda e: F.concat(e["tag"], F.lit(","), e["weight"].cast("string"))), ","
    )
    return packed.select(key, text.alias("tags"), F.size("_entries").cast("int").alias("tag_count"))


def unpack_profiles(stored: DataFrame, key: str = "row_key", day: str = "day") -> DataFrame:
    """Stored packed values back to ``(key, day, tag, weight)``.

    Fields ``2i`` and ``2i+1`` pair up as (tag, weight).  A lone last field is
    dropped, and so is a pair whose weight is not an optional ``-`` and ASCII
    digits within 64 bits.  Repeated tags of one value are summed.
    """
    split = stored.select(key, day, F.split(F.col("tags"), ",", -1).alias("_fields"))
    halves = split.select(
        key, day,
        F.filter("_fields", lambda _, i: i % 2 == 0).alias("tag"),
        F.filter("_fields", lambda _, i: i % 2 == 1).alias("weight"),
    )
    # A lone last field has no weight and goes with the other pairs without a number.
    pairs = halves.select(key, day, F.inline(F.arrays_zip("tag", "weight")))
    weight = F.when(F.col("weight").rlike(_WEIGHT_SHAPE), F.col("weight").try_cast("long"))
    exploded = pairs.withColumn("weight", weight).where(F.col("weight").isNotNull())
    return exploded.groupBy(key, day, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def rollup_history(unpacked: DataFrame, key: str = "row_key") -> DataFrame:
    """Per (key, tag): weight summed over days and ``days``, the number of days it appears.

    The input has one row per (key, day, tag), so counting rows counts days.
    """
    return unpacked.groupBy(key, "tag").agg(
        F.sum("weight").cast("long").alias("weight"), F.count(F.lit(1)).cast("int").alias("days")
    )


def top_tags(profiles: DataFrame, n: int = 5, key: str = "user_key") -> DataFrame:
    """The ``n`` heaviest tags per key (weight descending, then tag ascending), ranked from 1.

    The rank filter lets Spark cut each key's candidates to ``n`` before the
    shuffle (a group-limited window), so a key with many tags stays cheap.
    """
    w = Window.partitionBy(key).orderBy(F.col("weight").desc(), F.col("tag").asc())
    ranked = profiles.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(key, F.col("rank").cast("int").alias("rank"), "tag", "weight")
