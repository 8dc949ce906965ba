"""User-profile jobs: tag weights per primary device key, their packed store and history.

Profiles are built from one scan of the log: every family's tags are
exploded together, keyword stop words are removed with one broadcast
anti join, and a single partial-then-final aggregation sums weights per
(user_key, tag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.geo import NARROW_BOX
from bidlens.operators.profiles import pack_profiles, rollup_history, sum_profiles, top_tags, unpack_profiles
from bidlens.operators.tags import ALL_FAMILIES, tag_list_text, tag_occurrences
from bidlens.plans.inputs import bid_log, dictionary, stop_word_table, store_path, table
from bidlens.sinks.files import write_text
from bidlens.sinks.store import read_profile_store, upsert_profile_days, upsert_snapshot
from bidlens.workspace import materialize
from bidlens.plans import sql_text as _s

DICTIONARY_SCHEMA = T.StructType([T.StructField("appid", T.StringType()), T.StructField("appname", T.StringType())])

# Day labels used when a job is run without one.
DEFAULT_PROFILE_DAY = "20260308"
DEFAULT_HISTORY_DAY = "20260307"


def publish_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed app dictionary into the published lookup table and return the table.

    Ids in this run take its names; ids only in the published table keep
    theirs.  Publishing the same lines again leaves the table unchanged.
    """
    return upsert_snapshot(
        spark, dictionary(spark, data_dir), store_path(spark, data_dir, "published_dictionary"), "appid",
        DICTIONARY_SCHEMA,
    )


def code_occurrences(spark: SparkSession, data_dir: str, published: DataFrame | None = None,
                     with_areas: bool = False, area_box=NARROW_BOX) -> DataFrame:
    families = list(ALL_FAMILIES) + (["business_area"] if with_areas else [])
    return tag_occurrences(
        bid_log(spark, data_dir),
        families,
        "codes",
        dictionary=published if published is not None else dictionary(spark, data_dir),
        stop_words=stop_word_table(spark, data_dir),
        area_cache=table(spark, data_dir, "area_cache") if with_areas else None,
        area_box=area_box,
    )


def label_occurrences(spark: SparkSession, data_dir: str, with_areas: bool = False, area_box=NARROW_BOX) -> DataFrame:
    families = list(ALL_FAMILIES) + (["business_area"] if with_areas else [])
    return tag_occurrences(
        bid_log(spark, data_dir),
        families,
        "labels",
        dictionary=dictionary(spark, data_dir),
        stop_words=stop_word_table(spark, data_dir),
        area_cache=table(spark, data_dir, "area_cache") if with_areas else None,
        area_box=area_box,
    )


def profiles_from_published_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-vocabulary profile per primary key; app names as the dictionary lines state them now.

    Ids that have left the lines have no name, although the published lookup table still keeps one.
    """
    return sum_profiles(code_occurrences(spark, data_dir))


def store_profiles(spark: SparkSession, profiles: DataFrame, store: str, day: str, key: str = "user_key") -> None:
    """Upsert one packed value per (key, day) into the day-partitioned profile store at ``store``."""
    packed = pack_profiles(profiles, key).select(
        F.col(key).alias("row_key"), F.lit(day).alias("day"), "tags"
    )
    upsert_profile_days(spark, packed, store)


def daily_user_profiles_geo(spark: SparkSession, data_dir: str, day: str = DEFAULT_PROFILE_DAY) -> DataFrame:
    """Code-vocabulary profiles plus business-area tags, stored per (user, day)."""
    profiles = materialize(spark, sum_profiles(code_occurrences(spark, data_dir, with_areas=True)), "profiles-geo")
    store_profiles(spark, profiles, store_path(spark, data_dir, "profiles"), day)
    return profiles


def label_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_profiles(label_occurrences(spark, data_dir))


def user_profiles_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-vocabulary profile per primary key, exported as one text line per user (tags by name)."""
    profiles = materialize(spark, label_profiles(spark, data_dir), "profiles-labels")
    per_user = profiles.groupBy("user_key").agg(F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("tags"))
    write_text(per_user.select(tag_list_text(F.col("user_key"), F.col("tags")).alias("value")),
               store_path(spark, data_dir, "user_profiles_text"))
    return profiles


def user_profiles_business_store(spark: SparkSession, data_dir: str, day: str = DEFAULT_PROFILE_DAY) -> DataFrame:
    """Label-vocabulary profiles stored per (user, day) in the business profile store."""
    profiles = materialize(spark, label_profiles(spark, data_dir), "profiles-business")
    store_profiles(spark, profiles, store_path(spark, data_dir, "business_profiles"), day)
    return profiles


def packed_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``tag,weight,...`` string per user, tags in code-point order."""
    return pack_profiles(profiles_from_published_dictionary(spark, data_dir))


def profile_day_upsert(spark: SparkSession, data_dir: str, day: str = DEFAULT_HISTORY_DAY) -> DataFrame:
    """Merge today's packed profiles into the profile history and return the merged history.

    Rows of the input ``profile_history`` table that the store lacks are taken
    up with every run, so the first run starts from all of them and later ones
    add what has arrived since.  Both are written in one version: a run that
    stops leaves the store as it was.
    """
    history_path = store_path(spark, data_dir, "profile_history")
    packed = packed_user_profiles(spark, data_dir).select(
        F.col("user_key").alias("row_key"), F.lit(day).alias("day"), "tags"
    )
    packed = materialize(spark, packed, "profiles-packed")
    arrived = table(spark, data_dir, "profile_history").select("row_key", "day", "tags").distinct()
    known = packed.select("row_key", "day")
    stored = read_profile_store(spark, history_path)
    if stored is not None:
        known = known.unionByName(stored.select("row_key", "day"))
    arrived = arrived.join(known, ["row_key", "day"], "left_anti")
    upsert_profile_days(spark, packed.unionByName(arrived), history_path)
    return read_profile_store(spark, history_path).select("row_key", "day", "tags")


def profile_history_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored packed values back to one summed weight per (row_key, day, tag)."""
    return unpack_profiles(table(spark, data_dir, "profile_history"))


def profile_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (row_key, tag): weight over all stored days and the number of days it appears."""
    return rollup_history(profile_history_unpack(spark, data_dir))


def top_tags_per_user(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five heaviest code-vocabulary tags of each user."""
    return top_tags(profiles_from_published_dictionary(spark, data_dir), n)


# ---- expected-result SQL (DuckDB) ---------------------------------------------------------------

CODE_PROFILES_SQL = _s.profiles(_s.CODE_FAMILIES, "codes")
CODE_PROFILES_GEO_SQL = _s.profiles(_s.CODE_FAMILIES + ["business_area"], "codes")
LABEL_PROFILES_SQL = _s.profiles(_s.CODE_FAMILIES, "labels")

PACKED_PROFILES_SQL = f"""
SELECT user_key, string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags,
       CAST(count(*) AS INTEGER) AS tag_count
FROM ({CODE_PROFILES_SQL}) GROUP BY user_key
"""

TOP_TAGS_SQL = f"""
SELECT user_key, CAST(rank AS INTEGER) AS rank, tag, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY weight DESC, tag) AS rank
  FROM ({CODE_PROFILES_SQL})) WHERE rank <= 5
"""

HISTORY_UNPACK_SQL = """
WITH f AS (SELECT row_key, day, string_split(tags, ',') AS f FROM profile_history),
p AS (SELECT row_key, day, unnest(list_transform(range(1, len(f) // 2 + 1), lambda i: {'tag': f[2 * i - 1], 'w': f[2 * i]})) AS p FROM f)
SELECT row_key, day, p.tag AS tag, CAST(sum(CAST(p.w AS BIGINT)) AS BIGINT) AS weight
FROM p WHERE regexp_full_match(p.w, '-?[0-9]+') AND TRY_CAST(p.w AS BIGINT) IS NOT NULL
GROUP BY 1, 2, 3
"""

HISTORY_ROLLUP_SQL = f"""
SELECT row_key, tag, CAST(sum(weight) AS BIGINT) AS weight, CAST(count(DISTINCT day) AS INTEGER) AS days
FROM ({HISTORY_UNPACK_SQL}) GROUP BY 1, 2
"""

DAY_UPSERT_SQL = f"""
WITH new AS (SELECT user_key AS row_key, '{DEFAULT_HISTORY_DAY}' AS day, tags FROM ({PACKED_PROFILES_SQL}))
SELECT row_key, day, tags FROM new
UNION ALL
SELECT DISTINCT h.row_key, h.day, h.tags FROM profile_history h
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.row_key = h.row_key AND new.day = h.day)
"""
