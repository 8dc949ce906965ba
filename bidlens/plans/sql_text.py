"""Building blocks for the expected-result SQL texts (DuckDB dialect) that state what jobs return.

The SQL texts live next to each job as ``*_SQL`` constants; tests run
them with DuckDB over the same input tables and compare the results.
"""

from __future__ import annotations

from bidlens.functions.geo import GEOHASH_ALPHABET
from bidlens.operators.funnel import COUNT_MEASURES
from bidlens.schema import DEVICE_ID_PREFIXES, KEY_SEPARATOR

# Characters Java counts as whitespace (Character.isWhitespace), as an RE2 class.
JAVA_WHITESPACE_CLASS = r"\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"


def not_blank(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '[^{JAVA_WHITESPACE_CLASS}]'), false)"


def or_empty(x: str) -> str:
    return f"coalesce({x}, '')"


def _keys() -> list[str]:
    return [f"CASE WHEN {not_blank(c)} THEN '{p}{KEY_SEPARATOR}' || {c} END" for c, p in DEVICE_ID_PREFIXES]


PRIMARY_KEY = "coalesce(" + ", ".join(_keys()) + ")"
ALL_KEYS = "list_filter([" + ", ".join(_keys()) + "], lambda k: k IS NOT NULL)"


def conditions(rules: str = "inclusive") -> dict[str, str]:
    billable = "iseffective = 1 AND isbilling = 1"
    won = f"{billable} AND iswin = 1"
    c = {
        "raw_requests": "requestmode = 1 AND processnode >= 1",
        "valid_requests": "requestmode = 1 AND processnode >= 2",
        "ad_requests": "requestmode = 1 AND processnode = 3",
        "bids": f"{billable} AND isbid = 1",
        "wins": f"{won} AND adorderid <> 0",
        "impressions": "requestmode = 2 AND iseffective = 1",
        "clicks": "requestmode = 3 AND iseffective = 1",
        "money": won,
    }
    if rules == "strict":
        c["raw_requests"] += " AND processnode <= 3"
        c["valid_requests"] += " AND processnode <= 3"
        c["wins"] += " AND isbid = 1"
        c["money"] = f"{won} AND isbid = 1 AND adorderid <> 0"
    return c


def measures(rules: str = "inclusive") -> str:
    """The nine measures as DuckDB select items."""
    c = conditions(rules)
    items = [f"CAST(count_if({c[m]}) AS BIGINT) AS {m}" for m in COUNT_MEASURES]
    items.append(f"coalesce(sum(CASE WHEN {c['money']} THEN winprice ELSE 0 END), 0) / 1000.0 AS win_cost")
    items.append(f"coalesce(sum(CASE WHEN {c['money']} THEN adpayment ELSE 0 END), 0) / 1000.0 AS ad_payment")
    return ",\n       ".join(items)


def decimal_value(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({x} AS DOUBLE) END"


def in_narrow_box(lon: str, lat: str) -> str:
    return f"coalesce({lon} BETWEEN 73 AND 135 AND {lat} >= 3 AND {lat} <= 54, false)"


def in_wide_box(lon: str, lat: str) -> str:
    return f"coalesce({lon} BETWEEN 72 AND 136 AND {lat} >= 2 AND {lat} < 55, false)"


def geohash(lat: str, lon: str, precision: int = 8) -> str:
    """8-character geohash of numeric expressions, longitude bits first."""
    x = f"least(greatest(CAST(floor(({lon} + 180.0) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)"
    y = f"least(greatest(CAST(floor(({lat} + 90.0) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)"
    chars = []
    for k in range(precision):
        terms = []
        for j in range(5):
            i = 5 * k + j
            axis = "gx" if i % 2 == 0 else "gy"
            terms.append(f"((({axis} >> {19 - i // 2}) & 1) << {4 - j})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({' | '.join(terms)} AS INTEGER) + 1, 1)")
    body = " || ".join(chars)
    return f"(SELECT {body} FROM (SELECT {x} AS gx, {y} AS gy))"


def request_time(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
    )


def dictionary_sql() -> str:
    """``(appid, appname)`` from ``app_dict_lines``, the last line of an id winning."""
    return (
        "SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM "
        "(SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) WHERE len(f) >= 5 GROUP BY f[5]"
    )


STOP_WORDS = "SELECT DISTINCT word FROM stop_word_lines WHERE word IS NOT NULL"


def keyed_rows(extra_joins: str = "", with_dictionary: bool = False) -> str:
    """CTE bodies ``d`` (dictionary), ``stops`` and ``k`` (keyed log rows with ``user_key``)."""
    dict_join = "LEFT JOIN d ON coalesce(b.appid, '') = d.appid" if with_dictionary else ""
    dict_cols = ", d.appid AS d_appid, d.appname AS d_appname" if with_dictionary else ""
    return (
        f"d AS ({dictionary_sql()}),\n"
        f"stops AS ({STOP_WORDS}),\n"
        f"k AS (SELECT * FROM (SELECT b.*, {PRIMARY_KEY} AS user_key{dict_cols} FROM bid_log b {dict_join} {extra_joins})"
        " WHERE user_key IS NOT NULL)"
    )


def _family_selects(family: str, vocabulary: str) -> list[str]:
    nb = not_blank
    if family == "ad_slot":
        return [
            "SELECT user_key, printf('LC%02d', adspacetype) AS tag, 1 AS weight FROM k WHERE adspacetype > 0",
            f"SELECT user_key, 'LN' || adspacetypename, 1 FROM k WHERE {nb('adspacetypename')}",
        ]
    if family == "channel":
        return ["SELECT user_key, 'CN' || CAST(adplatformproviderid AS VARCHAR), 1 FROM k"]
    if family == "app" and vocabulary == "codes":
        return [
            "SELECT user_key, 'APP' || CASE WHEN " + nb("appname") + " THEN appname "
            "WHEN d_appid IS NOT NULL THEN coalesce(d_appname, '') ELSE appid END, 1 FROM k "
            f"WHERE {nb('appname')} OR {nb('appid')}"
        ]
    if family == "app":
        return [
            "SELECT user_key, CASE WHEN coalesce(appname, '') = '' AND " + nb("appid") + " THEN "
            "(CASE WHEN d_appid IS NOT NULL THEN 'APP' || coalesce(d_appname, '') ELSE 'APP未知' END) "
            "ELSE coalesce(appname, '') END, 1 FROM k"
        ]
    if family == "device" and vocabulary == "codes":
        return [
            "SELECT user_key, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' "
            "ELSE 'D00010004' END, 1 FROM k",
            "SELECT user_key, CASE WHEN networkmannername = 'Wifi' THEN 'D00020001' WHEN networkmannername = '4G' "
            "THEN 'D00020002' WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' "
            "THEN 'D00020004' ELSE 'D00020005' END, 1 FROM k",
            "SELECT user_key, CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002' "
            "WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM k",
        ]
    if family == "device":
        return [
            "SELECT user_key, CASE client WHEN 1 THEN '1 Android D00010001' WHEN 2 THEN '2 IOS D00010002' "
            "WHEN 3 THEN '3 WinPhone' ELSE '_其他 D00010004' END, CASE client WHEN 2 THEN 2 ELSE 1 END FROM k",
            "SELECT user_key, CASE WHEN networkmannername = 'wifi' THEN 'WIFI D00020001' WHEN networkmannername = '4G' "
            "THEN '4G D0020002' WHEN networkmannername = '3G' THEN '3G D0020003' WHEN networkmannername = '2G' "
            "THEN '2G D00020003' ELSE '_ D00020005' END, 1 FROM k",
            "SELECT user_key, coalesce(ispname, ''), 1 FROM k",
        ]
    if family == "keyword":
        return [
            "SELECT user_key, 'K' || w, 1 FROM (SELECT user_key, unnest(string_split(coalesce(keywords, ''), '|')) "
            "AS w FROM k) WHERE length(w) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stops)"
        ]
    if family == "region" and vocabulary == "codes":
        return [
            f"SELECT user_key, 'ZP' || provincename, 1 FROM k WHERE {nb('provincename')}",
            f"SELECT user_key, 'ZC' || cityname, 1 FROM k WHERE {nb('cityname')}",
        ]
    if family == "region":
        return [
            "SELECT user_key, 'ZP' || coalesce(provincename, ''), 1 FROM k",
            "SELECT user_key, 'ZC' || coalesce(cityname, ''), 1 FROM k",
        ]
    if family in ("business_area", "business_area_wide"):
        box = in_narrow_box if family == "business_area" else in_wide_box
        lon, lat = decimal_value("long"), decimal_value("lat")
        cells = (
            f"SELECT user_key, {geohash('lat_v', 'lon_v')} AS cell FROM "
            f"(SELECT user_key, {lon} AS lon_v, {lat} AS lat_v FROM k) WHERE {box('lon_v', 'lat_v')}"
        )
        return [
            "SELECT user_key, a, 1 FROM (SELECT c.user_key, unnest(string_split(regexp_replace(ac.areas, ',+$', ''), ',')) AS a, "
            "regexp_replace(ac.areas, ',+$', '') AS stripped "
            f"FROM ({cells}) c JOIN area_cache ac ON ac.geohash = c.cell) WHERE stripped <> ''"
        ]
    raise ValueError(family)


def tag_rows(families, vocabulary: str = "codes") -> str:
    """Full query returning ``(user_key, tag, weight)`` occurrences of the families."""
    selects = [s for f in families for s in _family_selects(f, vocabulary)]
    union = "\n  UNION ALL ".join(selects)
    return (
        f"WITH {keyed_rows(with_dictionary='app' in families)},\n"
        f"t(user_key, tag, weight) AS ({union})\n"
        "SELECT user_key, tag, CAST(weight AS BIGINT) AS weight FROM t"
    )


def profiles(families, vocabulary: str = "codes") -> str:
    return (
        f"SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight FROM ({tag_rows(families, vocabulary)}) "
        "GROUP BY 1, 2"
    )


CODE_FAMILIES = ["ad_slot", "channel", "app", "device", "keyword", "region"]
