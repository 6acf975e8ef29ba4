"""Approximate nearest neighbours by inner product, on a neighbour graph.

The graph is built by NN-descent (Dong et al., WWW 2011): a vector's neighbours
are likely to be neighbours of each other. Each round brings the members of
every neighbour list together, compares them, and keeps the best of all that
was found. It starts from random lists and every round is a few Spark joins.

Queries search the graph greedily, from their own place and from the longest
vectors, which can have large products with queries far away from them. Each
query keeps a pool of the best vectors found,
asks the neighbours of the best unasked ones, and ends when all were asked.
All queries of a block move together, one Spark round per step. The final
scores are computed in double precision on the original vectors.

For the graph, vectors get one more component that gives all of them the same
length, so that a large inner product and a small distance mean the same. They
travel as 8-bit codes on each vector's own scale, with the added component
apart, so one very long vector does not blur the others. Every vector is
indexed; equal ones share one place in the graph and are told apart again in
the results.

Defined cases: vectors that are null, zero or of an uncommon length, or that
hold nulls or non-finite numbers, take no part. With fewer than ``k`` other
vectors a query gets them all. Equal scores rank by id. A repeated (id,
vector) row is one vector. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.texts import whole_groups
from adlens.session import fresh_path

QUERY_BLOCK = 32_768
# How many of the longest vectors a search starts from.
LONGEST = 24


def stored(table: DataFrame, name: str) -> DataFrame:
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of all rows that can be compared."""
    v = F.col("vector")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0))
    common = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(v) == (common["n"] if common else 0))


def graph_nodes(rows: DataFrame, copies: int) -> DataFrame:
    """(node, vector, copies, code) per distinct vector, named by its smallest id.

    ``copies`` are its smallest ids, as many as any result can need. They are
    picked in two steps, so a vector that very many rows share is no hot key.
    """
    part = Window.partitionBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    nodes = (rows.distinct().withColumn("place", F.row_number().over(part)).where(F.col("place") <= copies)
             .groupBy("vector").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, copies).alias("copies"))
             .select(F.col("copies")[0].alias("node"), "vector", "copies"))
    nodes = stored(nodes, "distinct-vectors")
    longest = nodes.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 1.0

    @F.arrow_udf("binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield pa.array([], pa.binary())
                continue
            x = matrix(batch, np.float64) / math.sqrt(longest)
            square = (x ** 2).sum(axis=1)
            # One minus the added component, in a form that stays exact for short vectors.
            missing = square / (1 + np.sqrt(np.maximum(0, 1 - square)))
            scale = np.maximum(np.abs(x).max(axis=1) / 127, np.finfo(np.float32).tiny)
            codes = np.rint(x / scale[:, None]).astype(np.int8)
            heads = np.stack([scale, missing], axis=1).astype(np.float32)
            yield pa.array([h.tobytes() + c.tobytes() for h, c in zip(heads, codes)], pa.binary())

    return stored(nodes.withColumn("code", code("vector")), "graph-nodes")


def decoded(codes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors, and what each one's added component lacks to one."""
    joined = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    heads = joined[:, :8].copy().view(np.float32)
    return joined[:, 8:].view(np.int8) * heads[:, :1], heads[:, 1]


def compare_members(best: int):
    """Compare all members of each list; per member, keep its ``best`` new neighbours."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "centre"):
            centre = table["centre"].to_numpy()
            member, worst = table["member"].to_numpy(), table["worst"].to_numpy()
            vectors, missing = decoded(table["code"])
            first = np.flatnonzero(np.concatenate([[True], centre[1:] != centre[:-1]]))
            sizes = np.diff(np.append(first, len(centre)))
            for at in range(0, len(first), 512):
                start, size = first[at:at + 512], sizes[at:at + 512]
                rows = start[:, None] + np.arange(size.max())
                real = np.arange(size.max()) < size[:, None]
                rows = np.where(real, rows, 0)
                x = vectors[rows]
                left, right = missing[rows][:, :, None], missing[rows][:, None, :]
                # The inner product with the added components, less one: small differences survive.
                near = np.matmul(x, x.transpose(0, 2, 1)) - (left + right - left * right)
                ids = member[rows]
                near[~real[:, None, :] | ~real[:, :, None] | (ids[:, :, None] == ids[:, None, :])] = -9
                top = np.argpartition(-near, min(best, near.shape[2]) - 1, axis=2)[:, :, :best]
                score = np.take_along_axis(near, top, 2)
                found = score > np.maximum(worst[rows], -5)[:, :, None]
                other = np.take_along_axis(np.broadcast_to(ids[:, None, :], near.shape), top, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.broadcast_to(ids[:, :, None], top.shape)[found]), pa.array(other[found]),
                     pa.array(score[found].astype(np.float32))], ["node", "neighbour", "score"])

    return compare


def compared(members: DataFrame, best: int) -> DataFrame:
    return (members.select("centre", "member", "worst", "code").repartition("centre").sortWithinPartitions("centre")
            .mapInArrow(compare_members(best), "node long, neighbour long, score float"))


def strongest(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` best neighbours of each node, each once."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "neighbour"))
    return (edges.groupBy("node", "neighbour").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= k).drop("rank"))


def lists(edges: DataFrame, reverse: int, salt: int) -> DataFrame:
    """(centre, member): each node's neighbours, and a sample of those it is a neighbour of."""
    drawn = F.row_number().over(Window.partitionBy("neighbour").orderBy(F.xxhash64("node", F.lit(salt))))
    back = (edges.withColumn("drawn", drawn).where(F.col("drawn") <= reverse)
            .select(F.col("neighbour").alias("centre"), F.col("node").alias("member")))
    return edges.select(F.col("node").alias("centre"), F.col("neighbour").alias("member")).unionByName(back).distinct()


def neighbour_graph(nodes: DataFrame, k: int = 24, rounds: int = 6) -> DataFrame:
    """(node, neighbour, score): about the ``k`` nearest neighbours of each node."""
    blocks = max(1, nodes.count() // (2 * k))
    start = nodes.select(F.explode(F.array(*[
        F.pmod(F.xxhash64("node", F.lit(i)), F.lit(blocks)) + i * blocks for i in range(2)])).alias("centre"),
        F.col("node").alias("member"), F.lit(-5.0).cast("float").alias("worst"), "code")
    edges = stored(strongest(compared(start, k // 2 if blocks > 1 else k), k), "graph")
    codes = nodes.select(F.col("node").alias("member"), "code")
    for number in range(rounds):
        worst = edges.groupBy(F.col("node").alias("member")).agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(-5.0).cast("float").alias("worst"))
        known = codes.join(worst, "member", "left").fillna(-5.0, ["worst"])
        found = compared(lists(edges, k, number).join(known, "member"), k // 4)
        edges = stored(strongest(edges.unionByName(found), k), "graph")
    return edges


def greedy_search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, width: int = 400,
                  max_steps: int = 40) -> DataFrame:
    """(query, node): the pool of up to ``width`` best nodes found for each query node.

    ``queries`` are rows of ``nodes``. They are searched in blocks of bounded
    size, whose vectors every task knows.
    """
    lists_ = stored(lists(graph, 24, -1).groupBy("centre").agg(F.collect_list("member").alias("members")), "lists")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = nodes.select("node", "vector").orderBy(square.desc(), "node").limit(LONGEST).toArrow()
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    pools = [search_block(nodes, lists_, longest, queries.where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == b), width, max_steps)
             for b in range(blocks)]
    everything = pools[0]
    for pool in pools[1:]:
        everything = everything.unionByName(pool)
    return everything


def starts(vectors: np.ndarray, ids: np.ndarray, longest: pa.Table) -> pa.Table:
    """The first pool: each query's own node, and the longest vectors where they are longer than the query."""
    query = np.arange(len(ids), dtype=np.int32)
    far = matrix(longest["vector"], np.float32) if len(ids) else vectors
    longer = (far ** 2).sum(axis=1) > 1.01 * (vectors ** 2).sum(axis=1)[:, None]
    row, column = np.nonzero(longer)
    return pa.table({
        "query": np.concatenate([query, query[row]]),
        "node": np.concatenate([ids, longest["node"].to_numpy()[column]]),
        "score": np.concatenate([np.full(len(ids), np.inf, np.float32), (vectors @ far.T)[longer]]),
        "asked": np.zeros(len(ids) + len(row), bool)})


def search_block(nodes: DataFrame, lists_: DataFrame, longest: pa.Table, queries: DataFrame, width: int,
                 max_steps: int) -> DataFrame:
    spark = nodes.sparkSession
    block = queries.select("node", "vector").toArrow()
    ids = block["node"].to_numpy()
    own = matrix(block["vector"], np.float32) if len(ids) else np.zeros((0, 1), np.float32)
    vectors = spark.sparkContext.broadcast(own)
    pool = spark.createDataFrame(starts(own, ids, longest))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    for _ in range(max_steps):
        state = pool.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"),
                                          F.min("asked").alias("asked")).toPandas()
        if state["asked"].all():
            break
        floor = np.full(len(ids), -np.inf, np.float32)
        floor[state["query"]] = np.where(state["n"] >= width, state["worst"], -np.inf)
        floors = spark.sparkContext.broadcast(floor)
        asking = (pool.where("not asked").withColumn("place", F.row_number().over(best_first))
                  .where(F.col("place") <= width // 4).select("query", "node"))
        asked = (asking.groupBy(F.col("node").alias("centre")).agg(F.collect_list("query").alias("queries"))
                 .join(lists_, "centre").select(F.explode("members").alias("node"), "queries")
                 .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries")))

        def score(batches: Iterator[pa.RecordBatch], floors=floors) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                own = matrix(batch.column(1), np.float32)
                counts = np.diff(batch.column(2).offsets.to_numpy())
                queries_ = batch.column(2).flatten().to_numpy()
                row = np.repeat(np.arange(len(own)), counts)
                for at in range(0, len(row), 200_000):
                    q, r = queries_[at:at + 200_000], row[at:at + 200_000]
                    scores = np.einsum("ij,ij->i", vectors.value[q], own[r])
                    good = scores > floors.value[q]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(q[good]), batch.column(0).take(pa.array(r[good])), pa.array(scores[good])],
                        ["query", "node", "score"])

        found = (nodes.select("node", "vector").join(asked, "node").select("node", "vector", "queries")
                 .mapInArrow(score, "query int, node long, score float").withColumn("asked", F.lit(False)))
        done = pool.join(asking.withColumn("now", F.lit(True)), ["query", "node"], "left").select(
            "query", "node", "score", (F.col("asked") | F.coalesce("now", F.lit(False))).alias("asked"))
        pool = stored(done.unionByName(found).groupBy("query", "node")
                      .agg(F.max("score").alias("score"), F.max("asked").alias("asked"))
                      .withColumn("place", F.row_number().over(best_first))
                      .where(F.col("place") <= width).drop("place"), "pool")
    names = spark.createDataFrame(pa.table({"query": np.arange(len(ids), dtype=np.int32), "query_node": ids}))
    return pool.join(names, "query").select("query_node", "node", "score")


def inner_product(left: str, right: str) -> Column:
    """The inner product of two columns of equally long vectors, in double precision."""

    @F.arrow_udf("double")
    def product(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            yield pa.array(np.einsum("ij,ij->i", matrix(a, np.float64), matrix(b, np.float64))
                           if len(a) else np.zeros(0))

    return product(left, right)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, width: int = 400) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each query row.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the queries among them.
    """
    rows = usable(vectors)
    nodes = graph_nodes(rows, k + 1)
    asked = stored(rows.where(is_query).distinct().join(nodes.select("vector", "node"), "vector")
                   .select(F.col("vec_id").alias("query_id"), "node", "vector"), "queries")
    queries = nodes.join(asked.select("node").distinct(), "node", "left_semi")
    pool = greedy_search(nodes, neighbour_graph(nodes), queries, max(width, k + 1))
    place = F.row_number().over(Window.partitionBy("query_node").orderBy(F.desc("score"), "node"))
    close = pool.withColumn("place", place).where(F.col("place") <= 2 * k + 2).select("query_node", "node")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.withColumnRenamed("node", "query_node").join(close, "query_node")
            .join(nodes.select("node", F.col("vector").alias("other"), "copies"), "node")
            .withColumn("score", inner_product("vector", "other"))
            .select("query_id", "score", F.explode("copies").alias("vec_id"))
            .where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
