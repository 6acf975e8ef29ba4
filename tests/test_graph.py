"""Connected components and identity-graph jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adlens.operators import graph as operators
from adlens.operators.graph import (ComponentsDidNotConverge, component_members, connected_components,
                                    id_number, injective_draw)
from adlens.operators.joins import planned_bytes
from adlens.plans import graph
from adlens.sources.tables import read_table
from tests.oracle import assert_same, duckdb_over


def _components(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return {r.id: r.component for r in connected_components(v, e).collect()}


def _union_find(vertices, edges):
    parent = {x: x for x in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_small_graph(spark):
    ring = [(f"r{i}", f"r{(i + 1) % 6}") for i in range(6)]
    star = [("s3", f"s{i}") for i in (1, 2, 4, 5)]
    got = _components(spark, [f"r{i}" for i in range(6)] + [f"s{i}" for i in range(1, 6)], ring + star)
    assert got == {**{f"r{i}": "r0" for i in range(6)}, **{f"s{i}": "s1" for i in range(1, 6)}}


def test_a_hub_is_split(spark):
    """With low thresholds, the final plan of a join on a hub shows a split partition."""
    from adlens.operators.graph import large_star
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        edges = spark.range(0, 40_000, 1, 8).selectExpr("id + 1 AS a", "0L AS b")
        stars = large_star(edges)
        stars.collect()
        assert "skew=true" in stars._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_isolated_self_loop_duplicates_and_missing_endpoint(spark):
    got = _components(spark, ["a", "b", "z"], [("b", "b"), ("c", "d"), ("d", "c"), ("c", "d")])
    assert got == {"a": "a", "b": "b", "z": "z", "c": "c", "d": "c"}


def test_empty_graph(spark):
    assert _components(spark, [], []) == {}


def test_long_chain_and_hub(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    hub = [("hub", f"h{i:04d}") for i in range(500)]
    edges = chain + hub + [("h0007", "n0150")]
    verts = sorted({x for e in edges for x in e})
    got = _components(spark, verts, edges)
    assert set(got.values()) == {"h0000"}


def test_matches_union_find_on_random_graph(spark):
    rng = random.Random(7)
    verts = [f"v{i}" for i in range(400)]
    edges = [(rng.choice(verts), rng.choice(verts)) for _ in range(300)]
    assert _components(spark, verts, edges) == _union_find(verts, edges)


def test_round_limit_raises(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(200)]
    v = spark.createDataFrame([], "id string")
    e = spark.createDataFrame(chain, "src string, dst string")
    with pytest.raises(ComponentsDidNotConverge):
        connected_components(v, e, max_rounds=1).collect()


def test_ids_that_share_a_number_are_numbered_anew(spark):
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")

    def number(col, draw):
        return F.length(col) if draw < 2 else id_number(col, draw)

    assert injective_draw(ids, number) == 2


def test_areas_are_weighed_without_their_answers(spark, sf001):
    """The geocoder's answers are far larger than the areas, whose size decides on a broadcast."""
    answers = read_table(spark, sf001, "geocode_responses")
    assert planned_bytes(graph.stored_areas(spark, sf001)) * 2 < planned_bytes(answers)


def _listings_and_shuffles(spark, job, base) -> tuple[int, int]:
    """How often the job lists array entries as rows, and how often it shuffles such rows."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, base)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return plan.count("Generate "), plan[:plan.index("Generate ")].count("Exchange hashpartitioning")


def test_components_are_attached_before_tags_are_listed(spark, sf0001):
    """An event has many tags, so it gets its component while it is one row."""
    assert _listings_and_shuffles(spark, graph.component_attach, sf0001) == (1, 0)


def test_listed_tags_are_shuffled_once(spark, sf0001):
    assert _listings_and_shuffles(spark, graph.unified_tag_sums, sf0001) == (1, 1)


def test_rounds_move_numbers_instead_of_ids(spark, monkeypatch):
    seen = []
    rounds = operators.star_edges
    monkeypatch.setattr(operators, "star_edges", lambda edges, *a, **b: seen.append(edges.dtypes) or rounds(edges, *a, **b))
    assert _components(spark, ["a", "b"], [("b", "a")]) == {"a": "a", "b": "a"}
    assert seen == [[("src", "bigint"), ("dst", "bigint")]]


def test_members_sorted(spark):
    labels = spark.createDataFrame([("b", "a"), ("a", "a"), ("c", "a"), ("x", "x")],
                                   "id string, component string")
    got = {r.component: (r.members, r.size) for r in component_members(labels).collect()}
    assert got == {"a": (["a", "b", "c"], 3), "x": (["x"], 1)}


CASES = [
    (graph.identity_edges, graph.ID_EDGES_SQL),
    (graph.connected_components, graph.COMPONENT_LABELS_SQL),
    (graph.component_members, graph.COMPONENT_MEMBER_LISTS_SQL),
    (graph.identity_vertices, graph.IDENTITY_VERTEX_ROWS_SQL),
    (graph.component_attach, graph.ATTACHED_COMPONENTS_SQL),
    (graph.unified_profiles, graph.UNIFIED_PROFILE_MAPS_SQL),
    (graph.unified_profile_store_upsert, graph.UNIFIED_PROFILE_STORE_AFTER_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_job_matches_duckdb(spark, job, sql, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, base), duckdb_over(base), sql)
