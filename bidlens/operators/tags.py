"""Weighted tags of log rows.

A tag family turns one log row into zero or more ``(tag, weight)`` pairs.
Two vocabularies exist:

* ``codes``: app tags ``APP<name>``, device codes ``D000x000y``, region tags
  only for non-blank values;
* ``labels``: readable device labels (with the iOS tag weighing 2), the raw
  carrier name, app names without prefix, and region tags even when empty.

Row-local families are array expressions evaluated in the scan's stage.  The
keyword family needs the stop-word table, so its candidates carry the word
in a side field and a left-anti join against the (size-checked, broadcast)
stop words removes them after the tags are exploded.  All families therefore
come from a single scan of the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.geo import NARROW_BOX, decimal_value, inside_box, with_geohash
from bidlens.functions.ids import any_id_present, primary_user_key
from bidlens.functions.text import not_blank, not_empty, or_empty, split_drop_trailing
from bidlens.operators.apps import DICT_HIT, DICT_NAME, attach_dictionary
from bidlens.workspace import spread

TAG_TYPE = "struct<tag:string,weight:bigint>"
_CANDIDATE_TYPE = "struct<tag:string,weight:bigint,word:string>"

ROW_LOCAL_FAMILIES = ("ad_slot", "channel", "app", "device", "region")
ALL_FAMILIES = ROW_LOCAL_FAMILIES + ("keyword",)
VOCABULARIES = ("codes", "labels")

# Device codes by client (1 android, 2 ios, 3 windows phone, anything else).
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER_CODE = "D00010004"
# Network codes by network name (exact, case-sensitive).
NETWORK_CODES = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER_CODE = "D00020005"
# Carrier codes by carrier name: China Mobile, China Unicom, China Telecom.
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER_CODE = "D00030004"

# Label vocabulary: OS labels with their weights, and network labels.
OS_LABELS = {1: ("1 Android D00010001", 1), 2: ("2 IOS D00010002", 2), 3: ("3 WinPhone", 1)}
OS_OTHER_LABEL = ("_其他 D00010004", 1)
NETWORK_LABELS = {"wifi": "WIFI D00020001", "4G": "4G D0020002", "3G": "3G D0020003", "2G": "2G D00020003"}
NETWORK_OTHER_LABEL = "_ D00020005"
APP_UNKNOWN_LABEL = "APP未知"

KEYWORD_MIN_CHARS = 3
KEYWORD_MAX_CHARS = 8


def tag(text: Column, weight: Column | int = 1) -> Column:
    w = weight if isinstance(weight, Column) else F.lit(weight)
    return F.struct(text.alias("tag"), w.cast("long").alias("weight"))


def _present(*maybe_tags: Column) -> Column:
    """Array of the given optional tags (a NULL entry means "no tag")."""
    return F.filter(F.array(*maybe_tags), lambda t: t.isNotNull()).cast(f"array<{TAG_TYPE}>")


def _lookup(value: Column, table: dict, default):
    expr = None
    for k, v in table.items():
        cond = value == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default))


# ---- row-local families ----------------------------------------------------

def ad_slot_tags() -> Column:
    """``LC`` + ad space type padded to two digits when positive; ``LN`` + its name when not blank."""
    t = F.col("adspacetype")
    name = F.col("adspacetypename")
    return _present(
        F.when(t > 0, tag(F.format_string("LC%02d", t))),
        F.when(not_blank(name), tag(F.concat(F.lit("LN"), name))),
    )


def channel_tags() -> Column:
    """Always ``CN`` + the ad platform provider id."""
    return _present(tag(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))))


def app_tags(vocabulary: str = "codes") -> Column:
    """App tag; needs ``_dict_appname`` / ``_dict_hit`` from :func:`attach_dictionary`."""
    name, appid = F.col("appname"), F.col("appid")
    dict_name, hit = F.col(DICT_NAME), F.col(DICT_HIT)
    if vocabulary == "codes":
        looked_up = F.when(hit, or_empty(dict_name)).otherwise(appid)
        text = F.when(not_blank(name), name).when(not_blank(appid), looked_up)
        return _present(F.when(text.isNotNull(), tag(F.concat(F.lit("APP"), text))))
    looked_up = F.when(hit, F.concat(F.lit("APP"), or_empty(dict_name))).otherwise(F.lit(APP_UNKNOWN_LABEL))
    text = F.when(~not_empty(name) & not_blank(appid), looked_up).otherwise(or_empty(name))
    return _present(tag(text))


def device_tags(vocabulary: str = "codes") -> Column:
    """Exactly three tags: operating system, network and carrier."""
    client, network, carrier = F.col("client"), F.col("networkmannername"), F.col("ispname")
    if vocabulary == "codes":
        return _present(
            tag(_lookup(client, OS_CODES, OS_OTHER_CODE)),
            tag(_lookup(network, NETWORK_CODES, NETWORK_OTHER_CODE)),
            tag(_lookup(carrier, CARRIER_CODES, CARRIER_OTHER_CODE)),
        )
    os_text = _lookup(client, {k: v[0] for k, v in OS_LABELS.items()}, OS_OTHER_LABEL[0])
    os_weight = _lookup(client, {k: v[1] for k, v in OS_LABELS.items()}, OS_OTHER_LABEL[1])
    return _present(
        tag(os_text, os_weight),
        tag(_lookup(network, NETWORK_LABELS, NETWORK_OTHER_LABEL)),
        tag(or_empty(carrier)),
    )


def region_tags(vocabulary: str = "codes") -> Column:
    """``ZP`` + province and ``ZC`` + city; the code vocabulary skips blank values."""
    province, city = F.col("provincename"), F.col("cityname")
    if vocabulary == "codes":
        return _present(
            F.when(not_blank(province), tag(F.concat(F.lit("ZP"), province))),
            F.when(not_blank(city), tag(F.concat(F.lit("ZC"), city))),
        )
    return _present(
        tag(F.concat(F.lit("ZP"), or_empty(province))),
        tag(F.concat(F.lit("ZC"), or_empty(city))),
    )


def keyword_candidates() -> Column:
    """``K`` + word for each ``|``-separated keyword of 3 to 8 characters, with the word kept aside
    for the stop-word check.  Repeats within a row stay."""
    words = F.split(or_empty(F.col("keywords")), r"\|", -1)
    kept = F.filter(words, lambda w: F.length(w).between(KEYWORD_MIN_CHARS, KEYWORD_MAX_CHARS))
    return F.transform(
        kept,
        lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"), F.lit(1).cast("long").alias("weight"), w.alias("word")),
    )


def business_area_tags(areas_col: str = "_areas") -> Column:
    """One unprefixed tag per cached business area of the row's cell (``_areas`` from :func:`attach_areas`)."""
    pieces = split_drop_trailing(F.col(areas_col), ",")
    return F.coalesce(F.transform(pieces, lambda a: tag(a)), F.array().cast(f"array<{TAG_TYPE}>"))


# ---- preparing rows --------------------------------------------------------

def keyed_rows(log: DataFrame) -> DataFrame:
    """Rows that carry a device key, with ``user_key`` (the primary key) added.

    The ``<> ''`` pre-filter is pushed into the Parquet scan; the exact blank
    test follows.
    """
    return log.where(any_id_present()).withColumn("user_key", primary_user_key()).where(
        F.col("user_key").isNotNull()
    )


def attach_areas(
    log: DataFrame,
    area_cache: DataFrame,
    box=NARROW_BOX,
) -> DataFrame:
    """Add ``_areas``, the cached area text of the row's geohash cell; NULL outside ``box`` or on a miss.

    Only the exact cell is looked up.
    """
    long_v, lat_v = decimal_value(F.col("long")), decimal_value(F.col("lat"))
    inside = inside_box(long_v, lat_v, box)
    placed = with_geohash(log, F.when(inside, lat_v), F.when(inside, long_v), "_cell", 8)
    side = area_cache.select(F.col("geohash").alias("_cache_cell"), F.col("areas").alias("_areas"))
    return placed.join(side, placed["_cell"] == side["_cache_cell"], "left").drop("_cache_cell", "_cell")


@dataclass(frozen=True)
class TagRule:
    """A caller-written tag family.

    ``tags`` maps the prepared row to an ``array<struct<tag string, weight bigint>>``;
    ``prepare`` may first join side tables onto the rows (use size-checked
    broadcasts for small ones).
    """

    tags: Callable[[], Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None


def no_tags() -> Column:
    """For a rule that only joins columns onto the rows."""
    return F.array().cast(f"array<{TAG_TYPE}>")


def row_tag_candidates(
    rows: DataFrame,
    families: Sequence[str] = ALL_FAMILIES,
    vocabulary: str = "codes",
    dictionary: DataFrame | None = None,
    area_cache: DataFrame | None = None,
    area_box=NARROW_BOX,
    rules: Sequence[TagRule] = (),
) -> DataFrame:
    """Keyed rows with ``_tags``: every candidate tag of the chosen families, keywords not yet filtered.

    Each candidate is ``struct(tag, weight, word)`` where ``word`` is set only
    for keyword candidates.
    """
    if vocabulary not in VOCABULARIES:
        raise ValueError(f"vocabulary must be one of {VOCABULARIES}")
    unknown = set(families) - set(ALL_FAMILIES) - {"business_area"}
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    df = rows
    if "app" in families:
        if dictionary is None:
            raise ValueError("the app family needs the app dictionary")
        df = attach_dictionary(df, dictionary)
    if "business_area" in families:
        if area_cache is None:
            raise ValueError("the business_area family needs the area cache")
        df = attach_areas(df, area_cache, area_box)
    for rule in rules:
        if rule.prepare is not None:
            df = rule.prepare(df)

    def plain(arr: Column) -> Column:
        return F.transform(
            arr, lambda t: F.struct(t["tag"].alias("tag"), t["weight"].cast("long").alias("weight"),
                                    F.lit(None).cast("string").alias("word"))
        )

    parts: list[Column] = []
    builders = {
        "ad_slot": lambda: ad_slot_tags(),
        "channel": lambda: channel_tags(),
        "app": lambda: app_tags(vocabulary),
        "device": lambda: device_tags(vocabulary),
        "region": lambda: region_tags(vocabulary),
        "business_area": lambda: business_area_tags(),
    }
    for family in families:
        if family == "keyword":
            parts.append(keyword_candidates())
        else:
            parts.append(plain(builders[family]()))
    for rule in rules:
        parts.append(plain(rule.tags()))
    if not parts:
        candidates = F.array().cast(f"array<{_CANDIDATE_TYPE}>")
    elif len(parts) == 1:
        candidates = parts[0]
    else:
        candidates = F.concat(*parts)
    return df.withColumn("_tags", candidates.cast(f"array<{_CANDIDATE_TYPE}>"))


def drop_stop_words(occurrences: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Remove keyword occurrences whose ``word`` is a stop word (exact match).

    Occurrences of other families have a NULL ``word`` and never match, so
    they pass the left-anti join untouched.
    """
    if stop_words is None:
        return occurrences
    side = stop_words.select(F.col("word").alias("_stop"))
    return occurrences.join(side, occurrences["word"] == side["_stop"], "left_anti")


def tag_occurrences(
    log: DataFrame,
    families: Sequence[str] = ALL_FAMILIES,
    vocabulary: str = "codes",
    dictionary: DataFrame | None = None,
    stop_words: DataFrame | None = None,
    area_cache: DataFrame | None = None,
    area_box=NARROW_BOX,
    rules: Sequence[TagRule] = (),
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per tag occurrence of each keyed log row: ``(user_key, tag, weight)``.

    Repeated log rows count each time; rows without a key are dropped.
    """
    rows = spread(keyed_rows(log))
    with_tags = row_tag_candidates(rows, families, vocabulary, dictionary, area_cache, area_box, rules)
    # inline_outer keeps rows without tags as one NULL entry (dropped below); plain inline would
    # make the optimizer add a non-empty-array filter that evaluates the tag arrays twice.
    exploded = with_tags.select("user_key", *keep_columns, F.inline_outer(F.col("_tags"))).where(
        F.col("tag").isNotNull()
    )
    if "keyword" in families:
        exploded = drop_stop_words(exploded, stop_words)
    return exploded.select("user_key", *keep_columns, "tag", "weight")


def row_tag_lists(
    log: DataFrame,
    families: Sequence[str] = ALL_FAMILIES,
    vocabulary: str = "codes",
    dictionary: DataFrame | None = None,
    stop_words: DataFrame | None = None,
    area_cache: DataFrame | None = None,
    area_box=NARROW_BOX,
    rules: Sequence[TagRule] = (),
) -> DataFrame:
    """One row per keyed log row: ``(user_key, tags array<struct<tag, weight>>)``, tags in family order.

    Rows left without tags keep an empty list.  The stop words are read once
    into an array, so keywords are dropped inside their row and no tag is moved.
    """
    with_tags = row_tag_candidates(
        spread(keyed_rows(log)), families, vocabulary, dictionary, area_cache, area_box, rules
    )
    kept = F.col("_tags")
    if "keyword" in families and stop_words is not None:
        with_tags = with_tags.withColumn("_stop", stop_words.agg(F.collect_set("word")).scalar())
        kept = F.filter("_tags", lambda t: t["word"].isNull() | ~F.array_contains(F.col("_stop"), t["word"]))
    return with_tags.select(
        "user_key", F.transform(kept, lambda t: F.struct(t["tag"].alias("tag"), t["weight"].alias("weight"))).alias("tags")
    )


def tag_list_text(user_key: Column, tags: Column) -> Column:
    """``(user_key,List((tag,weight), ...))``, the text export of one row's or one user's tags."""
    pairs = F.transform(tags, lambda t: F.format_string("(%s,%d)", t["tag"], t["weight"]))
    return F.format_string("(%s,List(%s))", user_key, F.array_join(pairs, ", "))
