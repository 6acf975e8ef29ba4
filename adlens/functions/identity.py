"""Device identifiers of a log event.

An event can carry up to fifteen device ids: five raw ids and their md5 and
sha1 digests. Each id is written as ``PREFIX: value`` (one space, value
untrimmed), and the ids are ranked in a fixed priority order; the first
non-blank one is the event's primary user key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Id columns in priority order, each with its key prefix.
ID_COLUMNS = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]

ID_COLUMN_NAMES = [c for c, _ in ID_COLUMNS]


def _quoted(name: str) -> str:
    return "`" + name + "`"


# The same expressions as SQL text: one parse instead of many Column calls.
_IDENTIFIED_SQL = " OR ".join(f"coalesce({_quoted(c)}, '') != ''" for c, _ in ID_COLUMNS)
_ALL_IDS_SQL = (
    "transform(filter(array("
    + ", ".join(f"named_struct('p', '{p}: ', 'v', {_quoted(c)})" for c, p in ID_COLUMNS)
    + r"), e -> e.v rlike '\\P{javaWhitespace}'), e -> concat(e.p, e.v))"
)


def is_identified() -> Column:
    """At least one id column is non-null and not empty (white space counts)."""
    return F.expr(_IDENTIFIED_SQL)


def all_ids() -> Column:
    """Every non-blank id of the event, prefixed, in priority order.

    One array of (prefix, value) pairs, a filter and a transform: the
    expression stays small however often a plan references it.
    """
    return F.expr(_ALL_IDS_SQL)


def primary_id() -> Column:
    """The first non-blank id, prefixed; null when every id is blank.

    Taken from ``all_ids()`` rather than written as a 15-way ``coalesce``:
    the compact form keeps the optimizer's constraint inference small when
    plans filter on the key.
    """
    return F.get(all_ids(), 0)
