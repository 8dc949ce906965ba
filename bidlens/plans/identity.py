"""Identity jobs: device-key links, people (components) and their merged profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.geo import NARROW_BOX, WIDE_BOX
from bidlens.functions.ids import primary_user_key
from bidlens.functions.times import request_time
from bidlens.operators.identity import (
    changed_components,
    component_members as members_of,
    component_sizes,
    device_components,
    hub_keys,
    identity_links,
    over_merged_members,
    split_over_merged,
    unified_profiles,
)
from bidlens.operators.profiles import pack_profiles
from bidlens.operators.tags import ALL_FAMILIES, TagRule, no_tags, tag_occurrences
from bidlens.plans.inputs import bid_log, dictionary, stop_word_table, store_path, table
from bidlens.plans.profiling import DEFAULT_PROFILE_DAY, profile_history_unpack, store_profiles
from bidlens.workspace import materialize
from bidlens.plans import sql_text as _s


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links from each keyed row's primary key to each of its keys."""
    return identity_links(bid_log(spark, data_dir))


def device_id_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device key with its person: the least key of its connected component."""
    return device_components(spark, bid_log(spark, data_dir))


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return members_of(device_id_components(spark, data_dir))


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return component_sizes(device_id_components(spark, data_dir))


def hub_id_candidates(spark: SparkSession, data_dir: str, min_degree: int = 50) -> DataFrame:
    """Keys linked to at least ``min_degree`` other keys: likely shared placeholder ids."""
    return hub_keys(bid_log(spark, data_dir), min_degree)


def unified_profiles_members(spark: SparkSession, data_dir: str, min_degree: int = 50) -> DataFrame:
    """Members of over-merged people with the hub keys they link to, to review placeholder ids before merging."""
    return over_merged_members(spark, bid_log(spark, data_dir), min_degree)


def person_id_changes(spark: SparkSession, data_dir: str, day: str = "2026-03-07") -> DataFrame:
    """People whose label changed with the log of ``day``, so that profiles stored under the old one can follow.

    The old people are those of the rows requested before ``day``; the current
    ones those of the whole log, rows without a valid request time included.
    """
    log = bid_log(spark, data_dir)
    before = log.where(request_time(F.col("requestdate")) < F.lit(day).cast("timestamp"))
    return changed_components(device_components(spark, before), device_components(spark, log))


def overmerged_person_split(spark: SparkSession, data_dir: str, min_degree: int = 50) -> DataFrame:
    """The separate people within over-merged ones, so that profiles stop mixing strangers."""
    return split_over_merged(spark, bid_log(spark, data_dir), min_degree)


def person_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily profiles of all devices of a person as one history per (person, day, tag).

    A device that the log lacks is a person of its own.  ``devices`` counts the
    devices that carry the tag on that day.
    """
    people = materialize(spark, device_id_components(spark, data_dir), "components")
    history = profile_history_unpack(spark, data_dir)
    owned = history.join(people, history["row_key"] == people["user_key"], "left")
    person = F.coalesce("component", "row_key").alias("person")
    return owned.groupBy(person, "day", "tag").agg(
        F.sum("weight").cast("long").alias("weight"), F.count(F.lit(1)).alias("devices")
    )


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, device_id_components(spark, data_dir), "components")


def _merged(
    spark: SparkSession, log: DataFrame, people: DataFrame, data_dir: str, vocabulary: str, area_box, name: str
) -> DataFrame:
    """Tag profiles of the rows of ``log``, merged per person of ``people`` and stored as ``name``.

    Rows learn their person before they become tags: a row is moved once, where
    its dozens of tags would be moved for their device and again for the person.
    """
    occurrences = tag_occurrences(
        log,
        list(ALL_FAMILIES) + ["business_area"],
        vocabulary,
        dictionary=dictionary(spark, data_dir),
        stop_words=stop_word_table(spark, data_dir),
        area_cache=table(spark, data_dir, "area_cache"),
        area_box=area_box,
        rules=[TagRule(no_tags, prepare=lambda rows: rows.join(people, "user_key"))],
        keep_columns=["component"],
    )
    return materialize(spark, unified_profiles(occurrences, people), name)


def unified_profiles_store(spark: SparkSession, data_dir: str, day: str = DEFAULT_PROFILE_DAY) -> DataFrame:
    """Code-vocabulary profiles with business areas merged per person, plus member keys at weight 0."""
    people = _people(spark, data_dir)
    merged = _merged(spark, bid_log(spark, data_dir), people, data_dir, "codes", NARROW_BOX, "merged_profiles")
    store_profiles(spark, merged, store_path(spark, data_dir, "merged_profiles"), day, key="component")
    return merged


def unified_profiles_labels_store(spark: SparkSession, data_dir: str, day: str = DEFAULT_PROFILE_DAY) -> DataFrame:
    """Label-vocabulary variant, with business areas from the wider box, merged per person."""
    people = _people(spark, data_dir)
    merged = _merged(spark, bid_log(spark, data_dir), people, data_dir, "labels", WIDE_BOX, "merged_profiles_labels")
    store_profiles(spark, merged, store_path(spark, data_dir, "merged_profiles_labels"), day, key="component")
    return merged


def least_components(rows: DataFrame, n: int) -> DataFrame:
    """The rows of the ``n`` least components."""
    first = rows.select("component").distinct().orderBy("component").limit(n)
    return rows.join(F.broadcast(first), "component", "left_semi")


def unified_profiles_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first 20 merged profiles by component, packed as ``tag,weight,...``.

    People are found in the whole log; then only the rows of those shown are
    tagged and merged.
    """
    shown = materialize(spark, least_components(_people(spark, data_dir), n), "previewed-people")
    keys = shown.select(F.col("user_key").alias("_shown"))
    log = bid_log(spark, data_dir)
    log = log.join(keys, primary_user_key() == F.col("_shown"), "left_semi")
    merged = _merged(spark, log, shown, data_dir, "codes", NARROW_BOX, "merged-preview")
    return pack_profiles(merged, "component").select("component", "tags")


# ---- expected-result SQL (DuckDB) ---------------------------------------------------------------

IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT keys[1] AS src, unnest(keys) AS dst
FROM (SELECT {_s.ALL_KEYS} AS keys FROM bid_log) WHERE len(keys) > 0
"""

HUB_KEYS_SQL = f"""
WITH e AS ({IDENTITY_EDGES_SQL}),
u AS (SELECT DISTINCT greatest(src, dst) AS a, least(src, dst) AS b FROM e WHERE src <> dst),
deg AS (SELECT k AS user_key, CAST(count(*) AS BIGINT) AS degree
        FROM (SELECT a AS k FROM u UNION ALL SELECT b FROM u) GROUP BY 1 HAVING count(*) >= 50),
carried AS (SELECT k AS user_key, CAST(count(*) AS BIGINT) AS rows
            FROM (SELECT unnest({_s.ALL_KEYS}) AS k FROM bid_log) GROUP BY 1)
SELECT deg.user_key, degree, rows FROM deg JOIN carried USING (user_key)
"""
