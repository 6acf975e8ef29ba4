"""Geographic enrichment: located events, geohash cells and business areas.

Events are bucketed into 8-character geohash cells, the join key for all
enrichment. Business areas come from a cache keyed by cell and, for cells the
cache cannot answer, from stored reverse-geocoder answers. Work that does not
depend on the individual event is done once per cell: KPI sums are taken per
cell before areas are attached, so a venue shared by millions of events is
one row by the time it meets the cache.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import geohash
from adlens.functions.numbers import lenient_decimal
from adlens.functions.text import is_blank
from adlens.operators.joins import broadcast_if_small, join_hubs
from adlens.sources.geocoder import business_area_names

CELL_PRECISION = 8


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive longitude and latitude bounds of the service area."""
    min_lon: float = 73.0
    max_lon: float = 135.0
    min_lat: float = 3.0
    max_lat: float = 90.0


SERVICE_AREA = BoundingBox()


def located(log: DataFrame, box: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Events inside ``box``, with parsed ``lon_value`` and ``lat_value``.

    Coordinates are read leniently: unparsable, blank or null text is 0,
    which lies outside the box.
    """
    lon = lenient_decimal("long")
    lat = lenient_decimal("lat")
    return (log.withColumn("lon_value", lon).withColumn("lat_value", lat)
            .where(F.col("lon_value").between(box.min_lon, box.max_lon)
                   & F.col("lat_value").between(box.min_lat, box.max_lat)))


def with_cells(located_events: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    return located_events.withColumn(
        "geohash", geohash("lat_value", "lon_value", precision))


def split_areas(text: Column) -> Column:
    """Comma-separated area names; trailing empty pieces are dropped."""
    stripped = F.regexp_replace(text, r",+\z", "")
    return (F.when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ",", -1)))


def cached_areas(cache: DataFrame) -> DataFrame:
    """(geohash, areas array): blank text gives [], null stays null."""
    areas = F.when(F.col("areas").isNull(), F.lit(None).cast("array<string>")).when(
        is_blank(F.col("areas")), F.array().cast("array<string>")).otherwise(
        split_areas(F.col("areas")))
    return cache.select("geohash", areas.alias("areas"))


def _answer_order() -> Column:
    """Sorts the latest answer first: largest ``fetched_at``, then smallest body."""
    return F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("body").alias("b"))


def latest_answers(accepted: DataFrame) -> DataFrame:
    """Per cell, the business-area names of its latest accepted answer.

    ``min_by`` aggregates partially on each task, so a cell asked many times
    never gathers its answers in one place.
    """
    return (accepted.select("geohash", business_area_names(F.col("doc")).alias("names"),
                            _answer_order().alias("o"))
            .groupBy("geohash")
            .agg(F.min_by("names", "o").alias("names")))


def usable_cache(cache: DataFrame) -> DataFrame:
    """Cache cells whose entry is not null or blank."""
    return cache.where(~is_blank(F.col("areas"))).select("geohash", "areas")


def cell_areas(cache: DataFrame, accepted: DataFrame) -> DataFrame:
    """(geohash, areas array) for every cell the cache or an accepted answer covers.

    The cache text wins when it is not null or blank; otherwise the latest
    answer's names, joined by commas, are split again like cached text.
    Cache rows and answers are unioned and reduced in one aggregation (one
    shuffle); ``min_by`` skips the cache rows, whose order is null.
    """
    none = F.lit(None)
    c = usable_cache(cache).select("geohash", F.col("areas").alias("cached"),
                                   none.cast("array<string>").alias("names"),
                                   none.cast("struct<t:bigint,b:string>").alias("o"))
    a = accepted.select("geohash", none.cast("string").alias("cached"),
                        business_area_names(F.col("doc")).alias("names"),
                        _answer_order().alias("o"))
    per_cell = (c.unionByName(a).groupBy("geohash")
                .agg(F.max("cached").alias("cached"), F.min_by("names", "o").alias("names")))
    text = F.coalesce(F.col("cached"), F.array_join("names", ","))
    return (per_cell.where(F.col("cached").isNotNull() | F.col("names").isNotNull())
            .select("geohash", split_areas(text).alias("areas")))


def attach_cell_areas(cells: DataFrame, areas: DataFrame, how: str = "left",
                      bound: list[DataFrame] | None = None) -> DataFrame:
    """Join per-cell areas onto rows that carry ``geohash``.

    The areas table grows with the data, so it is broadcast only after a size
    check; otherwise the join shuffles and adaptive execution splits hot cells.
    """
    return join_hubs(cells, broadcast_if_small(areas, bound=bound), "geohash", how)


def cache_misses(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells of located events that lack a usable cache entry, each with the
    point of smallest latitude (then longitude) to ask the geocoder about."""
    point = F.min(F.struct(F.col("lat_value").alias("lat"), F.col("lon_value").alias("long")))
    per_cell = cells.groupBy("geohash").agg(point.alias("p"))
    missed = per_cell.join(usable_cache(cache).select("geohash"), "geohash", "left_anti")
    return missed.select("geohash", F.col("p.lat").alias("lat"), F.col("p.long").alias("long"))


def refreshed_cache(cache: DataFrame, misses: DataFrame, latest: DataFrame) -> DataFrame:
    """The cache after filling missed cells from their latest accepted answer.

    A non-empty entry is never replaced; cells without an answer keep their
    old row or stay absent.
    """
    refill = (misses.select("geohash").join(latest, "geohash")
              .select("geohash", F.array_join("names", ",").alias("areas")))
    kept = cache.select("geohash", "areas").join(refill.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(refill)
