"""Places within a distance against brute force and DuckDB."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from adlens.operators.nearby import EARTH_RADIUS_M, places_in_reach
from adlens.plans import geo
from adlens.sources import geocoder
from tests.oracle import assert_same, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_its_statement(spark, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_same(geo.nearby_areas(spark, base), duckdb_over(base), geo.NEARBY_AREAS_SQL, digits=3)


def metres(a, b):
    """Great-circle distance through the angle between unit vectors."""
    (u, v), (x, y) = [tuple(map(math.radians, p)) for p in (a, b)]
    p, q = [(math.cos(t) * math.cos(s), math.cos(t) * math.sin(s), math.sin(t)) for s, t in ((u, v), (x, y))]
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.dist(p, q) / 2))


@pytest.mark.parametrize("radius", [800.0, 5_000.0, 2_000_000.0])
def test_reach_across_cells_poles_and_the_date_line(spark, radius):
    rng = random.Random(5)
    centres = [(120.0, 30.0), (179.99, 10.0), (-180.0, 10.0), (80.0, 89.99), (-100.0, 90.0), (73.0, 3.0)]

    def some(n):
        return [(max(-180.0, min(180.0, x + rng.uniform(-0.06, 0.06))), min(90.0, y + rng.uniform(-0.06, 0.06)))
                for x, y in rng.choices(centres, k=n)]

    points = [(i % 50, *p) for i, p in enumerate(some(60))] * 2
    places = [(f"area {i % 25}", *p) for i, p in enumerate(some(80))]
    want = []
    for key, *at in points:
        best = {}
        for name, *there in places:
            best[name] = min(best.get(name, math.inf), metres(at, there))
        want += [(key, name, d) for name, d in best.items() if d <= radius]
    got = places_in_reach(spark.createDataFrame(points, "id long, lon_value double, lat_value double"),
                          spark.createDataFrame(places * 2, "area string, lon double, lat double"), radius)
    got = sorted(tuple(r) for r in got.select("id", "area", "distance_m").collect())
    assert [g[:2] for g in got] == [w[:2] for w in sorted(want)]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in sorted(want)], abs=0.01)


def test_only_readable_locations_count(spark):
    # Answers made up for this test.
    areas = ('[{"name":"a","location":"120.5,30"},{"name":"b","location":"120.5"},{"name":"c","location":[1,2]},'
             '{"name":"d"},{"name":"","location":"1,2"},{"name":"e","location":"1,91"},{"name":"f","location":"x,1"},'
             '{"name":7,"location":"1,2"},[],null,"g",{"name":"h ","location":"-1.,+.5"},{"name":"i","location":"1,2\\\\n"}]')
    body = '{"status":1,"regeocode":{"addressComponent":{"businessAreas":%s}}}' % areas.replace("\\\\", "\\")
    answers = geocoder.accepted_answers(spark.createDataFrame([(body,)], "body string"))
    got = answers.select(F.inline(geocoder.business_area_places(F.col("doc")))).collect()
    assert [tuple(r) for r in got] == [("a", 120.5, 30.0), ("h ", -1.0, 0.5)]
