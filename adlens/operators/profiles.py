"""User profiles: tag weights summed per user.

Profiles are built in two aggregation levels. Tag rows are first summed per
``(user, tag)``, which spreads even a user holding a third of all events over
many tasks and shrinks the data with map-side partial sums; only then are a
user's distinct tags gathered into one map or string.

Where all tags of a user are needed together, ``deal_by_key`` brings the rows to
one place per user before they are summed, so that they are shuffled once. Only
the few busiest users still take both levels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is busy if it holds at least one row in so many; no more keys than that can.
BUSY_ONE_IN = 100


def busy_keys(rows: DataFrame, key: str = "user_key") -> list[str]:
    """The keys that hold at least one in ``BUSY_ONE_IN`` of the rows.

    Rows are counted in small mergeable sketches, so a key just below the bound may be listed too.
    """
    found = rows.agg(F.count(key).alias("rows"),
                     F.expr(f"approx_top_k({key}, {BUSY_ONE_IN}, {10 * BUSY_ONE_IN})").alias("top")).first()
    return [item["item"] for item in found["top"] if item["count"] * BUSY_ONE_IN >= found["rows"]]


def deal_by_key(events: DataFrame, tag: Callable[[DataFrame], DataFrame], key: str = "user_key") -> DataFrame:
    """The ``(key, tag, weight)`` rows that ``tag`` makes of keyed events, with all rows of a key in one partition.

    Rows of busy keys come summed per tag.
    """
    busy = busy_keys(events, key)
    if not busy:
        return tag(events).repartition(key)
    is_busy = F.col(key).isin(busy)
    summed = sum_tag_weights(tag(events.where(is_busy)), key)
    return tag(events.where(~is_busy)).unionByName(summed).repartition(key)


def sum_tag_weights(rows: DataFrame, key: str = "user_key") -> DataFrame:
    """``(key, tag, weight)`` with one row per key and tag, weights summed."""
    return rows.groupBy(key, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def profile_maps(summed: DataFrame, day: str, key: str = "user_key") -> DataFrame:
    """``(user_key, day, tags map<tag, weight>)`` from summed tag rows."""
    return (summed.groupBy(key)
            .agg(F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags"))
            .select(F.col(key).alias("user_key"), F.lit(day).alias("day"), "tags"))


def serialize_entries(entries) -> F.Column:
    """'tag,weight,tag,weight' from an array of (tag, weight), ordered by tag."""
    ordered = F.array_sort(entries)
    return F.array_join(F.transform(ordered, lambda e: F.concat(e["tag"], F.lit(","),
                                                               e["weight"].cast("string"))), ",")


def serialize_maps(profiles: DataFrame) -> DataFrame:
    """Render ``tags`` maps as 'tag,weight,...' strings ordered by tag."""
    entries = F.transform(F.map_entries("tags"),
                          lambda e: F.struct(e["key"].alias("tag"), e["value"].alias("weight")))
    return profiles.select("user_key", "day", serialize_entries(entries).alias("tags"))


def parse_tag_pairs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Read a stored 'tag,weight,...' string into ``(keys..., tag, weight)`` rows.

    Pairs whose weight is not an optionally signed integer, and a trailing
    unpaired piece, are skipped.
    """
    pieces = F.split(F.col("tags"), ",", -1)
    pairs = F.arrays_zip(F.filter(pieces, lambda _, i: i % 2 == 0).alias("tag"),
                         F.filter(pieces, lambda _, i: i % 2 == 1).alias("w"))
    return (df.select(*keys, F.inline(pairs))
            .where(F.col("w").rlike(r"^[+-]?[0-9]+\z"))
            .select(*keys, "tag", F.col("w").try_cast("long").alias("weight"))
            .where(F.col("weight").isNotNull()))


def upsert_day(store: DataFrame, batch: DataFrame, day: str) -> DataFrame:
    """The stored rows of ``day`` that stay when ``batch`` (that day's profiles) is added: those of other users."""
    return (store.where(F.col("day") == F.lit(day)).select("user_key", "day", "tags")
            .join(batch.select("user_key"), "user_key", "left_anti"))
