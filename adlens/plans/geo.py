"""Geographic jobs: located events, cells, the area cache and geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import geo
from adlens.operators.kpi import kpi_flag_columns, sum_kpis, KPI_COLUMNS
from adlens.operators.nearby import EARTH_RADIUS_M, places_in_reach
from adlens.operators.tags import business_area_rule, tag_rows
from adlens.plans import duck as _duck
from adlens.plans.common import area_sources, events
from adlens.session import fresh_path
from adlens.sinks.files import write_parquet
from adlens.sources import geocoder
from adlens.sources.tables import read_table

NEARBY_RADIUS_M = 5_000.0


def located_events(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned events inside the service area, with parsed coordinates and cell.

    Coordinates are parsed from the stored text, so a null coordinate reads
    as 0 and falls outside the box either way.
    """
    return geo.with_cells(geo.located(events(spark, base)))


def filter_geo_bbox(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "ad_events").select("sessionid", "long", "lat")
    return geo.located(raw).select("sessionid", "long", "lat", "lon_value", "lat_value")


def nearby_areas(spark: SparkSession, base: str, radius_m: float = NEARBY_RADIUS_M) -> DataFrame:
    """Each located event with every business area at most ``radius_m`` away, in any cell."""
    answers = geocoder.accepted_answers(read_table(spark, base, "geocode_responses"))
    places = answers.select(F.inline(geocoder.business_area_places(F.col("doc"))))
    points = filter_geo_bbox(spark, base).select("sessionid", "lon_value", "lat_value")
    return places_in_reach(points, places, radius_m).select("sessionid", "area", "distance_m")


def geo_cell_assign(spark: SparkSession, base: str) -> DataFrame:
    return located_events(spark, base).select("sessionid", "geohash")


def geo_cache_lookup(spark: SparkSession, base: str) -> DataFrame:
    cache = geo.cached_areas(read_table(spark, base, "geo_cache"))
    cells = located_events(spark, base).select("sessionid", "geohash")
    return (geo.attach_cell_areas(cells, cache, bound=[read_table(spark, base, "geo_cache")])
            .select("sessionid", "geohash", "areas"))


def geo_cache_misses(spark: SparkSession, base: str) -> DataFrame:
    return geo.cache_misses(located_events(spark, base), read_table(spark, base, "geo_cache"))


def geocode_responses_load(spark: SparkSession, base: str) -> DataFrame:
    answers = geocoder.accepted_answers(read_table(spark, base, "geocode_responses"))
    return answers.select("geohash", "fetched_at", "body")


def business_areas_extract(spark: SparkSession, base: str) -> DataFrame:
    answers = geocoder.accepted_answers(read_table(spark, base, "geocode_responses"))
    return answers.select("geohash", "fetched_at",
                          geocoder.business_area_names(F.col("doc")).alias("areas"))


def latest_answers(spark: SparkSession, base: str) -> DataFrame:
    return geo.latest_answers(
        geocoder.accepted_answers(read_table(spark, base, "geocode_responses")))


def geo_cache_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fill missed cache cells from geocoder answers; write and return the new cache."""
    cache = read_table(spark, base, "geo_cache")
    misses = geo.cache_misses(located_events(spark, base), cache)
    refreshed = geo.refreshed_cache(cache, misses, latest_answers(spark, base))
    target = out or fresh_path(spark, "geo_cache")
    write_parquet(refreshed, target)
    return spark.read.parquet(target)


def business_area_table(spark: SparkSession, base: str) -> DataFrame:
    """(geohash, areas) from the cache, else from the latest geocoder answer."""
    answers = geocoder.accepted_answers(read_table(spark, base, "geocode_responses"))
    return geo.cell_areas(read_table(spark, base, "geo_cache"), answers)


def tag_business_area(spark: SparkSession, base: str) -> DataFrame:
    cells = located_events(spark, base).select("sessionid", "geohash")
    with_areas = geo.attach_cell_areas(cells, business_area_table(spark, base), how="inner",
                                       bound=area_sources(spark, base))
    return tag_rows(with_areas, ["sessionid"], [business_area_rule()])


def kpi_by_business_area(spark: SparkSession, base: str) -> DataFrame:
    """Funnel KPIs per business area; an event counts once for each distinct
    area of its cell. KPIs are summed per cell first, so the join with the
    area table sees one row per cell."""
    per_cell = (located_events(spark, base)
                .select("geohash", *kpi_flag_columns("funnel"))
                .groupBy("geohash").agg(*sum_kpis()))
    with_areas = geo.attach_cell_areas(per_cell, business_area_table(spark, base), how="inner",
                                       bound=area_sources(spark, base))
    exploded = with_areas.select(F.explode(F.array_distinct("areas")).alias("area"), *KPI_COLUMNS)
    return exploded.groupBy("area").agg(*sum_kpis())


def poi_business_area_counts(spark: SparkSession, base: str) -> DataFrame:
    """POIs per business area over accepted answers, largest first."""
    answers = geocoder.accepted_answers(read_table(spark, base, "geocode_responses"))
    return geocoder.business_area_poi_counts(answers)


def poi_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each ';'-separated POI type part over accepted answers, largest first."""
    answers = geocoder.accepted_answers(read_table(spark, base, "geocode_responses"))
    return geocoder.type_part_counts(answers)


# DuckDB statements of the same results (see adlens.plans.duck).

IN_BOX_EVENTS_SQL = (f"WITH {_duck.LOCATED_EVENTS}\n"
                     "SELECT sessionid, long, lat, lon_value, lat_value FROM loc")
EVENT_CELLS_SQL = f"WITH {_duck.LOCATED_EVENTS}\nSELECT sessionid, geohash FROM cells"
CACHED_AREAS_BY_EVENT_SQL = f"""WITH {_duck.LOCATED_EVENTS}
SELECT c.sessionid, c.geohash,
  CASE WHEN g.areas IS NULL THEN NULL WHEN NOT {_duck.not_blank('g.areas')} THEN []::VARCHAR[]
       ELSE {_duck.split_areas('g.areas')} END AS areas
FROM cells c LEFT JOIN geo_cache g ON c.geohash = g.geohash"""
MISSED_CELLS_SQL = f"""WITH {_duck.LOCATED_EVENTS}
SELECT geohash, min((lat_value, lon_value))[1] AS lat, min((lat_value, lon_value))[2] AS long
FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM geo_cache g WHERE g.geohash = c.geohash AND {_duck.not_blank('g.areas')})
GROUP BY geohash"""
ACCEPTED_ANSWERS_SQL = f"WITH {_duck.ACCEPTED_ANSWERS}\nSELECT geohash, fetched_at, body FROM acc"
ANSWER_BUSINESS_AREAS_SQL = (f"WITH {_duck.ACCEPTED_ANSWERS}\n"
                             f"SELECT geohash, fetched_at, {_duck.BUSINESS_AREA_NAMES} AS areas FROM acc")
REFRESHED_CACHE_SQL = f"""WITH {_duck.LOCATED_EVENTS}, {_duck.ACCEPTED_ANSWERS}, {_duck.LATEST_ANSWERS},
missed AS (
  SELECT DISTINCT geohash FROM cells c
  WHERE NOT EXISTS (SELECT 1 FROM geo_cache g WHERE g.geohash = c.geohash AND {_duck.not_blank('g.areas')})
),
refill AS (
  SELECT m.geohash, array_to_string(l.names, ',') AS areas FROM missed m JOIN latest l USING (geohash)
)
SELECT geohash, areas FROM geo_cache WHERE geohash NOT IN (SELECT geohash FROM refill)
UNION ALL SELECT geohash, areas FROM refill"""
BUSINESS_AREA_TAGS_SQL = f"""WITH {_duck.LOCATED_EVENTS}, {_duck.ACCEPTED_ANSWERS}, {_duck.LATEST_ANSWERS},
{_duck.CELL_AREAS}
SELECT sessionid, unnest(a.areas) AS tag, 1::BIGINT AS weight
FROM cells c JOIN cell_areas a USING (geohash)"""
_AREA_EVENTS = f"""(WITH {_duck.LOCATED_EVENTS}, {_duck.ACCEPTED_ANSWERS},
{_duck.LATEST_ANSWERS}, {_duck.CELL_AREAS}
SELECT c.*, unnest(list_distinct(a.areas)) AS area FROM cells c JOIN cell_areas a USING (geohash))"""
FUNNEL_KPIS_BY_BUSINESS_AREA_SQL = _duck.funnel_kpis(_AREA_EVENTS, ["area"])
POI_BUSINESS_AREA_COUNTS_SQL = f"""WITH {_duck.ACCEPTED_ANSWERS}, {_duck.POI_ELEMENTS},
keyed AS (
  SELECT CASE WHEN json_type(p, '$.businessarea') IS NULL THEN NULL
              WHEN json_type(p, '$.businessarea') = 'VARCHAR' THEN json_extract_string(p, '$.businessarea')
              ELSE CAST(json_extract(p, '$.businessarea') AS VARCHAR) END AS businessarea
  FROM pois
)
SELECT businessarea, count(*)::BIGINT AS cnt FROM keyed
WHERE businessarea IS DISTINCT FROM '[]' GROUP BY 1"""
POI_TYPE_COUNTS_SQL = f"""WITH {_duck.ACCEPTED_ANSWERS}, {_duck.POI_ELEMENTS},
parts AS (
  SELECT unnest(string_split(json_extract_string(p, '$.type'), ';')) AS part FROM pois
  WHERE json_type(p, '$.type') = 'VARCHAR' AND json_extract_string(p, '$.type') != ''
)
SELECT 'type：' || part AS type, count(*)::BIGINT AS cnt FROM parts WHERE part != '' GROUP BY 1"""
NEARBY_AREAS_SQL = f"""WITH {_duck.LOCATED_EVENTS}, {_duck.ACCEPTED_ANSWERS},
elements AS (
  SELECT unnest(from_json(json_extract(body, '$.regeocode.addressComponent.businessAreas'), '["JSON"]')) AS e
  FROM acc WHERE json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
), located AS (
  SELECT DISTINCT json_extract_string(e, '$.name') AS area, json_extract_string(e, '$.location') AS spot FROM elements
  WHERE json_type(e, '$.name') = 'VARCHAR' AND json_type(e, '$.location') = 'VARCHAR'
), places AS (
  SELECT area, radians(split_part(spot, ',', 1)::DOUBLE) AS x, radians(split_part(spot, ',', 2)::DOUBLE) AS y FROM located
  WHERE area != '' AND regexp_full_match(spot, '[+-]?[0-9]+([.][0-9]*)?,[+-]?[0-9]+([.][0-9]*)?')
), spots AS (SELECT DISTINCT lon_value, lat_value, radians(lon_value) AS u, radians(lat_value) AS v FROM loc),
near AS (
  SELECT lon_value, lat_value, area,
    min(2 * {EARTH_RADIUS_M} * asin(sqrt(sin((y - v) / 2) ** 2 + cos(y) * cos(v) * sin((x - u) / 2) ** 2))) AS distance_m
  FROM spots, places GROUP BY ALL)
SELECT sessionid, area, distance_m FROM loc JOIN near USING (lon_value, lat_value) WHERE distance_m <= {NEARBY_RADIUS_M}"""
