"""Fragments shared by the DuckDB statements that state what jobs return.

The statements run in DuckDB over the stored tables registered as views; the
tests compare each job's result with its statement.
"""

from __future__ import annotations

# Java white space as an RE2 character class.
JAVA_WHITESPACE_CLASS = (r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
                         r"\x{2028}\x{2029}\x{205F}\x{3000}")


def not_blank(expr: str) -> str:
    return f"regexp_matches(coalesce({expr}, ''), '[^{JAVA_WHITESPACE_CLASS}]')"


def utf16_length(expr: str) -> str:
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


# Id columns in priority order with their prefixes.
ID_PREFIXES = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]

IDENTIFIED = " OR ".join(f"coalesce({c}, '') != ''" for c, _ in ID_PREFIXES)

_PREFIXED = [f"CASE WHEN {not_blank(c)} THEN '{p}: ' || {c} END" for c, p in ID_PREFIXES]
PRIMARY_ID = "coalesce(" + ", ".join(_PREFIXED) + ")"
ALL_IDS = "list_filter([" + ", ".join(_PREFIXED) + "], lambda x: x IS NOT NULL)"

# The app dictionary as tagging reads it: white-space split keeping empty fields.
TAG_DICTIONARY = r"""
tag_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
  FROM (SELECT line_no, string_split_regex(line, '[ \t\n\v\f\r]') AS f FROM app_dict_lines)
  WHERE len(f) >= 5 GROUP BY 1
)"""

# Cleaned event columns the taggers read.
TAG_EVENTS = """
ev AS (
  SELECT sessionid, coalesce(adspacetype, 0) AS adspacetype,
    coalesce(adspacetypename, '') AS adspacetypename, coalesce(appid, '') AS appid,
    coalesce(appname, '') AS appname, coalesce(adplatformproviderid, 0) AS adplatformproviderid,
    coalesce(client, 0) AS client, coalesce(networkmannername, '') AS networkmannername,
    coalesce(ispname, '') AS ispname, coalesce(keywords, '') AS keywords,
    coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
    long, lat,
    %(key)s AS k
  FROM ad_events %(where)s
)"""


def tag_selects(names_table: str = "tag_dict") -> dict[str, str]:
    """One SELECT (k, tag) per tagger over ``ev``."""
    return {
        "ad_slot": f"""
SELECT k, 'LC' || CASE WHEN adspacetype <= 9 THEN '0' ELSE '' END || CAST(adspacetype AS VARCHAR) AS tag FROM ev
UNION ALL SELECT k, 'LN' || adspacetypename FROM ev WHERE {not_blank('adspacetypename')}""",
        "app": f"""
SELECT k, CASE WHEN {not_blank('appname')} THEN 'APP' || appname
               ELSE 'APP' || coalesce(d.dict_name, ev.appid) END AS tag
FROM ev LEFT JOIN {names_table} d ON ev.appid = d.appid
WHERE {not_blank('appname')} OR {not_blank('ev.appid')}""",
        "channel": "SELECT k, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag FROM ev",
        "os": """SELECT k, CASE client WHEN 1 THEN ' Andriod D00010001' WHEN 2 THEN 'ios D00010002'
  WHEN 3 THEN 'wp D00010003' ELSE '其他 D00010004' END AS tag FROM ev""",
        "network": """SELECT k, CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
  WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END AS tag FROM ev""",
        "carrier": """SELECT k, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
  WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag FROM ev""",
        "keywords": f"""
SELECT k, 'K' || w AS tag FROM (SELECT k, unnest(string_split(keywords, '|')) AS w FROM ev)
WHERE {utf16_length('w')} BETWEEN 3 AND 8
  AND w NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)""",
        "area": f"""
SELECT k, unnest(a.areas) AS tag FROM (
  SELECT k, {geohash8('lat_v', 'lon_v')} AS geohash FROM (
    SELECT k, {lenient_decimal('long')} AS lon_v, {lenient_decimal('lat')} AS lat_v FROM ev)
  WHERE lon_v BETWEEN 73 AND 135 AND lat_v BETWEEN 3 AND 90) c
JOIN cell_areas a USING (geohash)""",
        "region": f"""
SELECT k, 'ZP' || provincename AS tag FROM ev WHERE {not_blank('provincename')}
UNION ALL SELECT k, 'ZC' || cityname FROM ev WHERE {not_blank('cityname')}""",
    }


def tags_sql(taggers: list[str], key: str = "sessionid", where: str = "",
             names_table: str = "tag_dict", extra_ctes: str = "") -> str:
    """(k, tag) rows of the given taggers, as a WITH-prefixed statement body."""
    selects = tag_selects(names_table)
    body = "\nUNION ALL\n".join(f"({selects[t]})" for t in taggers)
    ctes = [TAG_DICTIONARY, TAG_EVENTS % {"key": key, "where": where}]
    if extra_ctes:
        ctes.append(extra_ctes)
    return "WITH " + ",".join(ctes) + f",\ntagged AS ({body})\n"


def lenient_decimal(expr: str) -> str:
    t = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END, 0.0)")


_SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
           (2, 0x3333333333333333), (1, 0x5555555555555555)]


def _spread(v: str) -> str:
    for shift, mask in _SPREAD:
        v = f"((({v}) | (({v}) << {shift})) & {mask})"
    return v


def geohash8(lat: str, lon: str) -> str:
    x = f"least(greatest(floor(({lon} + 180.0) / 360.0 * 1048576)::BIGINT, 0), 1048575)"
    y = f"least(greatest(floor(({lat} + 90.0) / 180.0 * 1048576)::BIGINT, 0), 1048575)"
    code = f"(({_spread(x)} << 1) | {_spread(y)})"
    chars = [f"substr('0123456789bcdefghjkmnpqrstuvwxyz', ((({code}) >> {35 - 5 * i}) & 31)::INTEGER + 1, 1)"
             for i in range(8)]
    return "(" + " || ".join(chars) + ")"


LOCATED_EVENTS = f"""
loc AS (
  SELECT * FROM (
    SELECT ad_events.*, {lenient_decimal('long')} AS lon_value, {lenient_decimal('lat')} AS lat_value
    FROM ad_events)
  WHERE lon_value BETWEEN 73 AND 135 AND lat_value BETWEEN 3 AND 90
),
cells AS (SELECT loc.*, {geohash8('lat_value', 'lon_value')} AS geohash FROM loc)"""


def split_areas(expr: str) -> str:
    s = f"regexp_replace({expr}, ',+$', '')"
    return f"(CASE WHEN {s} = '' THEN []::VARCHAR[] ELSE string_split({s}, ',') END)"


ACCEPTED_ANSWERS = """
acc AS (
  SELECT geohash, fetched_at, body FROM geocode_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    AND regexp_full_match(json_extract_string(body, '$.status'), '[+-]?0*[1-9][0-9]*')
    AND json_type(body, '$.regeocode') = 'OBJECT'
    AND len(json_keys(body, '$.regeocode')) > 0
)"""

BUSINESS_AREA_NAMES = """list_filter(list_transform(
    coalesce(CASE WHEN json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
      THEN from_json(json_extract(body, '$.regeocode.addressComponent.businessAreas'), '["JSON"]') END,
      []::JSON[]),
    lambda e: CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END),
  lambda n: n IS NOT NULL AND n != '')"""

POI_ELEMENTS = """
pois AS (
  SELECT p FROM (
    SELECT unnest(from_json(json_extract(body, '$.regeocode.pois'), '["JSON"]')) AS p
    FROM acc WHERE json_type(body, '$.regeocode.pois') = 'ARRAY')
  WHERE json_type(p) = 'OBJECT'
)"""

LATEST_ANSWERS = f"""
latest AS (
  SELECT geohash, arg_min(names, (-epoch_us(fetched_at), body)) AS names FROM (
    SELECT geohash, fetched_at, body, {BUSINESS_AREA_NAMES} AS names FROM acc)
  GROUP BY geohash
)"""

CELL_AREAS = f"""
usable AS (SELECT geohash, areas FROM geo_cache WHERE {not_blank('areas')}),
cell_areas AS (
  SELECT coalesce(u.geohash, l.geohash) AS geohash,
    {split_areas("coalesce(u.areas, array_to_string(l.names, ','))")} AS areas
  FROM usable u FULL OUTER JOIN latest l ON u.geohash = l.geohash
)"""


def funnel_kpis(source: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    return f"""
WITH e AS (
  SELECT *,
    coalesce(requestmode, 0) AS rm, coalesce(processnode, 0) AS pn,
    coalesce(iseffective, 0) AS eff, coalesce(isbilling, 0) AS bil,
    coalesce(isbid, 0) AS bid, coalesce(iswin, 0) AS win,
    coalesce(adorderid, 0) AS ord, coalesce(winprice, 0.0) AS wp, coalesce(adpayment, 0.0) AS pay
  FROM {source}
), f AS (
  SELECT *, (eff = 1 AND bil = 1 AND bid = 1 AND win = 1 AND ord != 0) AS is_win FROM e
)
SELECT {key_list},
  sum(CASE WHEN rm = 1 AND pn IN (1, 2, 3) THEN 1 ELSE 0 END)::BIGINT AS raw_requests,
  sum(CASE WHEN rm = 1 AND pn IN (2, 3) THEN 1 ELSE 0 END)::BIGINT AS valid_requests,
  sum(CASE WHEN rm = 1 AND pn = 3 THEN 1 ELSE 0 END)::BIGINT AS ad_requests,
  sum(CASE WHEN rm = 2 AND eff = 1 THEN 1 ELSE 0 END)::BIGINT AS impressions,
  sum(CASE WHEN rm = 3 AND eff = 1 THEN 1 ELSE 0 END)::BIGINT AS clicks,
  sum(CASE WHEN eff = 1 AND bil = 1 AND bid = 1 THEN 1 ELSE 0 END)::BIGINT AS bids,
  sum(CASE WHEN is_win THEN 1 ELSE 0 END)::BIGINT AS wins,
  sum(CASE WHEN is_win THEN wp / 1000.0 ELSE 0.0 END)::DOUBLE AS ad_spend,
  sum(CASE WHEN is_win THEN pay / 1000.0 ELSE 0.0 END)::DOUBLE AS ad_cost
FROM f GROUP BY {key_list}
"""
