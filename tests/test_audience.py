"""Audience reports against DuckDB statements and hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from adlens.operators.overlap import shared_users
from adlens.plans import audience, graph
from tests.oracle import assert_same, duckdb_over

CASES = [
    (audience.audience_retention, audience.AUDIENCE_RETENTION_SQL),
    (audience.cross_device_reach, audience.CROSS_DEVICE_REACH_SQL),
    (audience.lookalike_audience, audience.LOOKALIKE_AUDIENCE_SQL),
    (graph.unified_tag_sums, graph.UNIFIED_TAG_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_duckdb(spark, job, sql, folder, sf0001, odd):
    base = sf0001 if folder == "sf0.001" else odd
    assert_same(job(spark, base), duckdb_over(base), sql)


def test_retention_of_made_up_users(spark):
    rows = [("a", "20260228"), ("a", "20260301"), ("a", "20260301"), ("b", "20260228"), ("b", "20260305"),
            ("c", "20260301"), ("d", "20260230"), ("d", ""), ("d", None), (None, "20260301"), ("d", "20260301\n")]
    got = audience.retention(spark.createDataFrame(rows, "user_key string, day string")).collect()
    feb, mar = dt.date(2026, 2, 28), dt.date(2026, 3, 1)
    assert sorted(map(tuple, got)) == [(feb, 0, 2, 2, 1.0), (feb, 1, 1, 2, 0.5), (feb, 5, 1, 2, 0.5), (mar, 0, 1, 1, 1.0)]


def test_lookalikes_of_made_up_users(spark):
    rows = [("s", "x", 2), ("s", "all", 1), ("u", "x", 1), ("u", "all", 9), ("v", "y", 1), ("v", "all", 1),
            ("w", "all", 3), ("z", "x", 1), ("z", "y", 1), ("z", "all", 1)]
    tags = spark.createDataFrame(rows, "user_key string, tag string, weight long")
    seed = spark.createDataFrame([("s",), ("s",), ("nobody",)], "user_key string")
    got = {r["user_key"]: r["similarity"] for r in audience.lookalike_scores(tags, seed).collect()}
    x, y = math.log(5 / 3), math.log(5 / 2)
    assert got == pytest.approx({"u": 1.0, "v": 0.0, "w": 0.0, "z": x / math.hypot(x, y)})
    nobody = audience.lookalike_scores(tags, seed.where("false")).collect()
    assert {r["similarity"] for r in nobody} == {0.0} and len(nobody) == 5


def test_lookalikes_keep_users_without_a_key_and_ignore_unknown_seeds(spark):
    rows = [(None, "x", 1), (None, "y", 1), ("", "y", 2), ("s", "x", 1), ("t", "z", 1)]
    tags = spark.createDataFrame(rows, "user_key string, tag string, weight long")
    seed = spark.createDataFrame([("s",), (None,), ("nobody",)], "user_key string")
    got = {r["user_key"]: r["similarity"] for r in audience.lookalike_scores(tags, seed).collect()}
    assert got == pytest.approx({None: math.sqrt(0.5), "": 0.0, "t": 0.0})
    assert audience.lookalike_scores(tags.where("false"), seed).collect() == []


def test_lookalikes_match_tags_to_numbered_users(spark):
    """No user key, often a long text, goes along with each of its tags."""
    rows = [("s", "x", 1), ("u", "x", 1), ("u", "y", 1)]
    tags = spark.createDataFrame(rows, "user_key string, tag string, weight long")
    found = audience.lookalike_scores(tags, tags.where("user_key = 's'"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    aggregated = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert len(aggregated) == 1 and "Aggregate [user#" in aggregated[0]


def assert_close(got, exact):
    """``exact`` holds (tag_a, tag_b, shared users, users in either)."""
    found = {(r["tag_a"], r["tag_b"]): r["shared_estimate"] for r in got}
    assert len(found) == len(got) and found.keys() == {(a, b) for a, b, *_ in exact}
    for a, b, shared, either in exact:
        assert found[a, b] >= 0 and abs(found[a, b] - shared) <= 0.05 * either


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlaps_match_exact_counts(spark, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_close(audience.audience_overlap(spark, base).collect(),
                 duckdb_over(base).execute(audience.SHARED_USERS_SQL).fetchall())


def test_overlaps_of_audiences_beyond_a_sketch(spark):
    """Nested, equal, separate and just too small audiences among 200,000 users."""
    n = 200_000
    bounds = {"all": (0, n), "half": (0, n // 2), "same half": (0, n // 2), "rest": (n // 2, n), "least": (0, n // 100),
              "too few": (0, n // 100 - 1), "middle": (n // 4, n // 4 * 3)}
    members = spark.range(n).selectExpr(
        "'user ' || id AS user_key",
        "explode(filter(array(%s), t -> t IS NOT NULL)) AS tag" % ", ".join(
            f"IF(id >= {low} AND id < {high}, '{tag}', NULL)" for tag, (low, high) in bounds.items()))
    del bounds["too few"]
    exact = []
    for a, (i, j) in bounds.items():
        for b, (k, m) in bounds.items():
            if a < b:
                shared = max(0, min(j, m) - max(i, k))
                exact.append((a, b, shared, j - i + m - k - shared))
    assert_close(shared_users(members).collect(), exact)
    assert shared_users(members.where("false")).collect() == []
