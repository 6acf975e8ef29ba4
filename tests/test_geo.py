"""Geo and geocoder jobs against DuckDB statements, plus geohash checks."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from adlens.functions.geohash import GEOHASH_ALPHABET, geohash
from adlens.operators import geo as geo_ops
from adlens.plans import geo
from tests.oracle import assert_same, duckdb_over

CASES = [
    (geo.filter_geo_bbox, geo.IN_BOX_EVENTS_SQL),
    (geo.geo_cell_assign, geo.EVENT_CELLS_SQL),
    (geo.geo_cache_lookup, geo.CACHED_AREAS_BY_EVENT_SQL),
    (geo.geo_cache_misses, geo.MISSED_CELLS_SQL),
    (geo.geocode_responses_load, geo.ACCEPTED_ANSWERS_SQL),
    (geo.business_areas_extract, geo.ANSWER_BUSINESS_AREAS_SQL),
    (geo.geo_cache_refresh, geo.REFRESHED_CACHE_SQL),
    (geo.tag_business_area, geo.BUSINESS_AREA_TAGS_SQL),
    (geo.kpi_by_business_area, geo.FUNNEL_KPIS_BY_BUSINESS_AREA_SQL),
    (geo.poi_business_area_counts, geo.POI_BUSINESS_AREA_COUNTS_SQL),
    (geo.poi_type_counts, geo.POI_TYPE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geo_job_matches_duckdb(spark, job, sql, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, base), duckdb_over(base), sql)


def bisection_geohash(lat: float, lon: float, precision: int = 8) -> str:
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bit = lon >= mid
            lon_lo, lon_hi = (mid, lon_hi) if bit else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = lat >= mid
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        even = not even
        bits.append(int(bit))
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_known_cells(spark):
    pts = [(57.64911, 10.40744, "u4pruydq"), (39.991957, 116.310003, "wx4ew8q6"),
           (42.6, -5.6, "ezs42e44")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lat double, lon double")
    got = [r[0] for r in df.select(geohash("lat", "lon")).collect()]
    assert got == [c for _, _, c in pts]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 179.999999)), min_size=200,
                max_size=200))
def test_geohash_matches_bisection(spark, points):
    # Cell edges are included: points exactly on a grid line.
    step_lon, step_lat = 360 / 2 ** 20, 180 / 2 ** 20
    points = points + [(-90 + k * step_lat, -180 + k * step_lon) for k in (1, 7, 12345, 524288)]
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r[0] for r in df.select(geohash("lat", "lon")).collect()]
    assert got == [bisection_geohash(a, b) for a, b in points]


def _answers(spark, bodies):
    rows = [(f"cell{i:04d}", i, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "geohash string, t int, body string").selectExpr(
        "geohash", "timestamp_seconds(1700000000 + t) AS fetched_at", "body")
    return df


# Made-up geocoder answers covering the irregular shapes.
FIXTURE_BODIES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]},'
    '"pois":[{"businessarea":"A","type":"food;cafe"},{"businessarea":[],"type":"food"}]}}',
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]},'
    '"pois":[{"businessarea":"A","type":"shop"},7,{"businessarea":"B","type":"food;bar"}]}}',
    '{"status":"0"}',
    '{"status":"1","regeocode":{}}',
    '{oops',
    '<html>error</html>',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":5},{"name":""},{"x":1}]}}}',
    '{"status":"1","regeocode":{"pois":[{"type":""},{"type":3},{"businessarea":{"a":1}}]}} trailing',
]


def test_geocoder_rules_on_made_up_answers(spark):
    from adlens.sources import geocoder
    answers = geocoder.accepted_answers(_answers(spark, FIXTURE_BODIES))
    kept = sorted(r.geohash for r in answers.collect())
    assert kept == ["cell0000", "cell0001", "cell0006"]
    areas = {r.geohash: r.areas for r in answers.select(
        "geohash", geocoder.business_area_names(F.col("doc")).alias("areas")).collect()}
    assert areas == {"cell0000": ["A", "B"], "cell0001": [], "cell0006": []}
    ba = [tuple(r) for r in geocoder.business_area_poi_counts(answers).collect()]
    assert ba == [("A", 2), ("B", 1)]
    types = [tuple(r) for r in geocoder.type_part_counts(answers).collect()]
    assert types == [("type：food", 3), ("type：bar", 1), ("type：cafe", 1), ("type：shop", 1)]


def test_poi_counts_come_largest_first(spark, sf001):
    rows = [tuple(r) for r in geo.poi_business_area_counts(spark, sf001).collect()]
    keyed = [(-cnt, key is None, key or "") for key, cnt in rows]
    assert keyed == sorted(keyed)
    rows = [tuple(r) for r in geo.poi_type_counts(spark, sf001).collect()]
    keyed = [(-cnt, key.encode("utf-8")) for key, cnt in rows]
    assert keyed == sorted(keyed)


def test_other_business_areas_keep_their_members_in_order(spark):
    from adlens.sources import geocoder
    # A made-up answer.
    body = ('{"status":"1","regeocode":{"pois":[3, {"businessarea": {"b": 1, "a": ["x"]}},'
            '{"businessarea":null},{"businessarea":7},{"type":"shop"},{"businessarea": [ ]}]}}')
    counts = geocoder.business_area_poi_counts(geocoder.accepted_answers(_answers(spark, [body])))
    assert {tuple(r) for r in counts.collect()} == {('{"b":1,"a":["x"]}', 1), ("null", 1), ("7", 1), (None, 1)}


def test_areas_split_verbatim_whatever_the_line_ends(spark):
    # Made-up area lists.
    rows = spark.createDataFrame([("a,\n",), ("a,b,,",), (",,",), ("\n,a\r\n,",), ("a",)], "areas string")
    got = [r[0] for r in rows.select(geo_ops.split_areas(F.col("areas"))).collect()]
    assert got == [["a", "\n"], ["a", "b"], [], ["\n", "a\r\n"], ["a"]]
