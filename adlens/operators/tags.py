"""Event tagging.

A tag rule is a Column holding the array of tags an event earns, so any set
of rules runs in one pass over the log: the arrays are concatenated and
exploded into ``(key, tag, weight)`` rows. Keyword tags also carry the word
they came from, so stop words are removed by one anti join against the
(size-checked, broadcast) stop-word list; rows of other rules carry a null
word and pass through it untouched.

Rules that need a lookup read a column joined in beforehand: ``dict_name``
for app tags and ``areas`` for business-area tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, utf16_length
from adlens.operators.joins import broadcast_if_small

# Operating-system labels by client code (1 Android, 2 iOS, 3 Windows Phone).
OS_TAGS = {1: " Andriod D00010001", 2: "ios D00010002", 3: "wp D00010003"}
OS_OTHER_TAG = "其他 D00010004"

# Network-type codes by exact network name.
NETWORK_TAGS = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER_TAG = "D00020005"

# Carrier codes by exact carrier name (China Mobile, Unicom, Telecom).
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER_TAG = "D00030004"

KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8

# Each earned tag: the tag, the keyword it came from (for the stop-word
# check) and, for cell entries, the geohash cell whose areas become tags later.
_TAG_TYPE = "array<struct<tag:string,word:string,cell:string>>"
def _no_text() -> Column:
    return F.lit(None).cast("string")


def _plain(*tags: Column) -> Column:
    """Tags that need no stop-word check; a null tag means none and is
    dropped after the explode (a compiled filter, not a lambda per row)."""
    entries = [F.struct(t.alias("tag"), _no_text().alias("word"), _no_text().alias("cell"))
               for t in tags]
    return F.array(*entries).cast(_TAG_TYPE)


def ad_slot_rule() -> Column:
    """LC + slot type code (two digits at least), LN + slot type name unless blank."""
    code = F.col("adspacetype")
    lc = F.concat(F.lit("LC"), F.when(code <= 9, F.lit("0")).otherwise(F.lit("")),
                  code.cast("string"))
    name = F.col("adspacetypename")
    ln = F.when(not_blank(name), F.concat(F.lit("LN"), name))
    return _plain(lc, ln)


def app_rule(name_col: str = "dict_name") -> Column:
    """APP + app name; a blank name falls back to the looked-up name, then the id."""
    appname, appid = F.col("appname"), F.col("appid")
    tag = (F.when(not_blank(appname), F.concat(F.lit("APP"), appname))
           .when(not_blank(appid), F.concat(F.lit("APP"), F.coalesce(F.col(name_col), appid))))
    return _plain(tag)


def channel_rule() -> Column:
    """CN + ad platform provider id."""
    return _plain(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string")))


def _lookup(c: Column, table: dict, other: str) -> Column:
    expr = None
    for key, label in table.items():
        expr = (F.when(c == key, F.lit(label)) if expr is None
                else expr.when(c == key, F.lit(label)))
    return expr.otherwise(F.lit(other))


def device_os_rule() -> Column:
    return _plain(_lookup(F.col("client"), OS_TAGS, OS_OTHER_TAG))


def device_network_rule() -> Column:
    return _plain(_lookup(F.col("networkmannername"), NETWORK_TAGS, NETWORK_OTHER_TAG))


def device_carrier_rule() -> Column:
    return _plain(_lookup(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER_TAG))


def region_rule() -> Column:
    """ZP + province and ZC + city, each unless blank."""
    p, c = F.col("provincename"), F.col("cityname")
    return _plain(F.when(not_blank(p), F.concat(F.lit("ZP"), p)),
                  F.when(not_blank(c), F.concat(F.lit("ZC"), c)))


def keyword_rule() -> Column:
    """K + each pipe-separated keyword of 3 to 8 UTF-16 units; repeats count.

    The word rides along: ``tag_rows`` keeps words of the right length and
    its stop-word anti join drops listed words.
    """
    pieces = F.split(F.col("keywords"), r"\|", -1)
    return F.transform(pieces, lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"),
                                                  w.alias("word"), _no_text().alias("cell"))
                       ).cast(_TAG_TYPE)


def keyword_length_ok(word: Column) -> Column:
    """Keywords count when they are 3 to 8 UTF-16 units long."""
    return utf16_length(word).between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH)


def business_area_rule(areas_col: str = "areas") -> Column:
    """Each business-area name of the event's cell, unprefixed."""
    areas = F.coalesce(F.col(areas_col), F.array().cast("array<string>"))
    return F.transform(areas, lambda a: F.struct(a.alias("tag"), _no_text().alias("word"),
                                                 _no_text().alias("cell"))).cast(_TAG_TYPE)


def cell_rule(cell_col: str = "geohash") -> Column:
    """One entry carrying the event's cell (none when null); ``tag_rows`` with
    ``with_cells=True`` returns it so areas can be attached per cell later."""
    return F.array(F.struct(_no_text().alias("tag"), _no_text().alias("word"),
                            F.col(cell_col).alias("cell"))).cast(_TAG_TYPE)


def tag_rows(df: DataFrame, keys: Sequence[str], rules: Sequence[Column],
             stop_words: DataFrame | None = None,
             stop_bound: DataFrame | None = None, with_cells: bool = False) -> DataFrame:
    """``(keys..., tag, weight=1)``: one row per tag earned by each event.

    ``stop_words`` (a ``word`` column) removes keyword tags whose word it holds;
    ``stop_bound`` is a table at least as long, counted to prove it small.
    With ``with_cells`` the output also has ``cell``, set on the rows of
    ``cell_rule`` entries (whose ``tag`` is null).
    """
    if not rules:
        raise ValueError("at least one tag rule is needed")
    tags = F.concat(*rules) if len(rules) > 1 else rules[0]
    word_ok = F.col("word").isNull() | keyword_length_ok(F.col("word"))
    earned = F.col("tag").isNotNull() | (F.col("cell").isNotNull() if with_cells else F.lit(False))
    rows = df.select(*keys, F.inline(tags)).where(earned & word_ok)
    if stop_words is not None:
        stop = broadcast_if_small(stop_words.select("word").distinct(), bound=stop_bound)
        rows = rows.join(stop, "word", "left_anti")
    out = [*keys, "tag", F.lit(1).cast("long").alias("weight")]
    return rows.select(*out, "cell") if with_cells else rows.select(*out)


def with_app_names(df: DataFrame, names: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Attach ``dict_name``, the looked-up name of each event's app id.

    ``names`` is an (appid, appname) table; ids match exactly. ``bound`` is a
    table at least as long (such as the file it was loaded from).
    """
    side = broadcast_if_small(names.select("appid", F.col("appname").alias("dict_name")),
                              bound=bound)
    return df.join(side, "appid", "left")
