"""Connected components of an undirected graph, as DataFrame rounds.

The method alternates the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Edges are
kept as ``(a, b)`` with ``a > b``. Each step takes a per-node minimum with a
partial ``groupBy().min()`` (so a hub node shared by millions of edges costs
no more than any other key) and joins it back; adaptive execution splits the
hub's side of that join. Every round is checkpointed to the shared folder,
which cuts the lineage and lets a lost executor resume from the last round.

The rounds stop when the edges form stars around each component's smallest
node: no node is both a leaf and a centre and every leaf has one edge.

Vertex ids are strings and components are named by their smallest id in
binary order. Since ids are long and every round moves each edge several times,
the rounds run on 64-bit numbers of the ids. Numbers are hashes; they are checked
to differ for all ids, and drawn anew if two ids ever share one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import join_hubs
from adlens.session import ensure_checkpoint_dir

DEFAULT_MAX_ROUNDS = 100
MAX_DRAWS = 20


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the round limit is reached before the edges form stars."""


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as (a, b) with a > b; self-loops dropped."""
    a = F.greatest(F.col(src), F.col(dst))
    b = F.least(F.col(src), F.col(dst))
    return (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()
                        & (F.col(src) != F.col(dst)))
            .select(a.alias("a"), b.alias("b")).distinct())


def large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the node's smallest neighbour.

    The result may repeat an edge; ``small_star`` only takes minima and joins
    before its own ``distinct``, so repeats cost no extra shuffle here.
    """
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (join_hubs(sym.where(F.col("v") > F.col("u")), m, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")))


def small_star(e: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    leaves = (join_hubs(e, m, "a").where(F.col("b") != F.col("m"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    centre = m.select(F.col("a"), F.col("m").alias("b"))
    return leaves.unionByName(centre).distinct()


def is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre that is no one's leaf."""
    roles = (e.select(F.col("a").alias("n"), F.lit(1).alias("out"), F.lit(0).alias("inn"))
             .unionByName(e.select(F.col("b").alias("n"), F.lit(0).alias("out"),
                                   F.lit(1).alias("inn")))
             .groupBy("n").agg(F.sum("out").alias("out"), F.sum("inn").alias("inn")))
    bad = roles.where(((F.col("out") > 0) & (F.col("inn") > 0)) | (F.col("out") > 1))
    return bad.limit(1).count() == 0


def star_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
               max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Edges (a, b) linking every non-smallest node a to its component's smallest node b."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = canonical_edges(edges, src, dst).checkpoint(eager=True)
    # A round maps a star forest to itself, so the first round runs unchecked.
    for _ in range(max_rounds):
        e = small_star(large_star(e)).checkpoint(eager=True)
        if is_star_forest(e):
            return e
    raise ComponentsDidNotConverge(f"components did not converge in {max_rounds} rounds")


def id_number(id_col: str, draw: int) -> Column:
    """A 64-bit number for an id, another one in each ``draw``; null for null."""
    return F.when(F.col(id_col).isNotNull(), F.xxhash64(F.lit(draw), F.col(id_col)))


def injective_draw(ids: DataFrame, number: Callable[[str, int], Column] = id_number) -> int:
    """The first draw that gives each of the distinct ``ids`` a number of its own."""
    for draw in range(MAX_DRAWS):
        shared = ids.groupBy(number("id", draw).alias("n")).count().where(F.col("count") > 1)
        if shared.limit(1).count() == 0:
            return draw
    raise RuntimeError(f"ids still share numbers after {MAX_DRAWS} draws")


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst",
                         max_rounds: int = DEFAULT_MAX_ROUNDS, all_listed: bool = False) -> DataFrame:
    """(id, component) for every vertex and edge endpoint; component = smallest id.

    With ``all_listed``, ``vertices`` must hold every endpoint, and the edges
    aren't searched for more.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ids = vertices.select(F.col(id_col).alias("id"))
    if not all_listed:
        linked = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        ids = ids.unionByName(linked.select(F.explode(F.array(src, dst)).alias("id")))
    ids = ids.where(F.col("id").isNotNull()).distinct().checkpoint(eager=True)
    draw = injective_draw(ids)
    stars = star_edges(edges.select(id_number(src, draw).alias("src"), id_number(dst, draw).alias("dst")),
                       max_rounds=max_rounds)
    roots = (ids.withColumn("n", id_number("id", draw)).join(stars, F.col("n") == F.col("a"), "left")
             .select("id", F.coalesce("b", "n").alias("root")))
    names = roots.groupBy("root").agg(F.min("id").alias("component"))
    return join_hubs(roots, names, "root").select("id", "component")


def component_members(labels: DataFrame) -> DataFrame:
    """(component, members sorted ascending, size) from (id, component) labels."""
    return (labels.groupBy("component")
            .agg(F.array_sort(F.collect_list("id")).alias("members"),
                 F.count(F.lit(1)).alias("size")))
