"""Ranked lexical search with a treap over the grid of terms and documents.

Documents are scored by a BM25-like sum over an item's terms, in whole numbers.
The grid has a row per term, a column per document and the term's impact on the
document's score in each cell. It is stored as a quadtree: a cell of the tree
covers a square of the grid, keeps the largest impact in it, and lists only
those of its four quarters that hold any.

An item descends from the root along the rows of all its terms at once. Each
range of documents has a bound for its scores: the sum of its cells' maxima,
times the terms' weights. The best ranges are halved first, until no range left
could reach the best documents found. Rows are ordered by how common the terms
are, so rare terms share cells that are mostly empty.

Documents pass once to count their terms and once, as stored counts, to be
searched: each task builds trees over some thousand documents at a time and
keeps its best documents per item, and the best of all tasks are ranked. Items
are taken in blocks of bounded size, with one more pass per further block.

Terms are runs of digits, letters and all non-ASCII characters, with A-Z
lower-cased. Defined cases: null texts have no terms. Items without terms, or
whose terms no document holds, get no rows. Equal scores go by document id,
missing ids last. Repeated documents each get a rank; items equal in id and text
count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.decontaminate import hashed_words
from adlens.llm.texts import byte_blocks
from adlens.session import fresh_path

ITEM_BLOCK_BYTES = 8_000_000
GRID_DOCUMENTS = 8192
# So many ranges of documents are halved at once.
RANGES = 256
# Tasks' results are ranked in so many parts before the parts are.
PARTS = 64
QUARTERS_BEFORE = np.array([[bin(mask & (1 << q) - 1).count("1") for q in range(4)] for mask in range(16)], np.int32)


def spread_bits(numbers: np.ndarray) -> np.ndarray:
    """The lowest 31 bits of each number with a 0 between each two."""
    x = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


@dataclass
class ImpactTreap:
    """Quadtree cells of all levels; number 0 is the empty cell.

    ``quarters`` has a bit per quarter that holds impacts, ``first`` the cell of
    the first of these, and ``peak`` the largest impact.
    """

    depth: int
    quarters: np.ndarray
    first: np.ndarray
    peak: np.ndarray

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> ImpactTreap:
        depth = int(max(rows.max(), columns.max())).bit_length()
        code = spread_bits(rows) << 1 | spread_bits(columns)
        order = np.argsort(code)
        code, peak = code[order], impacts[order]
        quarters, first = [np.zeros(1 + len(code), np.uint8)], [np.zeros(1 + len(code), np.int64)]
        peaks, below = [np.zeros(1, np.int64), peak], 1
        for _ in range(depth):
            starts = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            quarters.append(np.bitwise_or.reduceat(np.left_shift(1, code & 3), starts).astype(np.uint8))
            first.append(starts + below)
            below += len(code)
            code, peak = code[starts] >> 2, np.maximum.reduceat(peak, starts)
            peaks.append(peak)
        return ImpactTreap(depth, *map(np.concatenate, (quarters, first, peaks)))

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int,
             ranges: int = RANGES) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``k`` best documents that score at least ``least``, best first."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        cells = np.full((1, len(rows)), len(self.peak) - 1)
        level, column = np.array([self.depth]), np.zeros(1, np.int64)
        bound = self.peak[cells] @ weights
        while len(bound):
            if len(bound) > ranges:
                order = np.argpartition(-bound, ranges)
                now, later = order[:ranges], order[ranges:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            whole = level[now] == 0
            if whole.any():
                found = np.concatenate([found, column[now[whole]]])
                scores = np.concatenate([scores, bound[now[whole]]])
                top = np.lexsort((found, -scores))[:k]
                found, scores = found[top], scores[top]
                if len(found) == k:
                    least = max(least, int(scores[-1]))
                now = now[~whole]
            at, deeper = cells[now], level[now] - 1
            quarters, first = self.quarters[at], self.first[at]
            half = (rows >> deeper[:, None] & 1) * 2
            parts = [(cells[later], level[later], column[later], bound[later])]
            for right in (0, 1):
                quarter = half + right
                child = np.where(quarters >> quarter & 1, first + QUARTERS_BEFORE[quarters, quarter], 0)
                parts.append((child, deeper, column[now] + (right << deeper), self.peak[child] @ weights))
            cells, level, column, bound = map(np.concatenate, zip(*parts))
            kept = bound >= least
            cells, level, column, bound = cells[kept], level[kept], column[kept], bound[kept]
        return found, scores


@dataclass
class Items:
    """Items as weighted rows of the grid, and what scores need to know of the corpus."""

    rows: list[np.ndarray]
    weights: list[np.ndarray]
    row_of: np.ndarray
    documents: int
    terms: int

    def impacts(self, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        length = 75 + 25 * size * self.documents // self.terms
        return 1_000_000_000 * times // (1000 * times + 12 * length)


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with any term: doc_id, size (all its terms), and those of the vocabulary with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            row = 0
            for data, starts in byte_blocks(batch.column(1)):
                hashes, offsets = hashed_words(data, starts)
                sizes = np.diff(offsets)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                both, times = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit] * len(known) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(both, np.arange(len(sizes) + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:row + len(sizes)], pa.array(sizes),
                     pa.ListArray.from_arrays(ends, pa.array(both % len(known), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "size", "terms", "times"])
                row += len(sizes)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, size long, terms array<int>, times array<int>"
    return docs.select("doc_id", "text").mapInArrow(count, schema).where("size > 0")


def weigh(words: list[np.ndarray], counted: DataFrame, vocabulary: np.ndarray) -> Items:
    """The items' rows and weights, from the stored term counts of all documents."""
    total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[held["term"].to_numpy()] = held["count"].to_numpy()
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    rows, weights = [], []
    for own in words:
        terms, times = np.unique(own, return_counts=True)
        terms, times = terms[holding[terms] > 0], times[holding[terms] > 0]
        rows.append(row_of[terms])
        weights.append(np.array([n * math.floor(1000 * math.log((2 * total[0] + 2) / (2 * h + 1)))
                                 for n, h in zip(times.tolist(), holding[terms].tolist())], np.int64))
    return Items(rows, weights, row_of, *total)


def search_grids(counted: DataFrame, items: Items, k: int, grid_documents: int) -> DataFrame:
    """Each task's ``k`` best documents per item: item (its number), doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best: list[list[tuple]] = [[] for _ in items.rows]
        kind = pa.null()
        for grid in grids(batches, grid_documents):
            kind = grid["doc_id"].type
            # Columns go by id, so ties within a grid go to the smaller one.
            grid = grid.take(pc.sort_indices(grid, [("doc_id", "ascending")], null_placement="at_end"))
            terms, times = (grid[c].combine_chunks() for c in ("terms", "times"))
            column = np.repeat(np.arange(len(grid)), pc.list_value_length(terms).to_numpy())
            if not len(column):
                continue
            impacts = items.impacts(times.flatten().to_numpy().astype(np.int64), grid["size"].to_numpy()[column])
            treap = ImpactTreap.of(items.row_of[terms.flatten().to_numpy()], column, impacts)
            ids = grid["doc_id"].combine_chunks()
            for number, (rows, weights) in enumerate(zip(items.rows, items.weights)):
                if len(rows):
                    own = best[number]
                    found, scores = treap.best(rows, weights, k, -own[-1][0] if len(own) == k else 1)
                    own += [(-s, i is None, i) for s, i in zip(scores.tolist(), ids.take(pa.array(found)).to_pylist())]
                    own.sort(key=lambda row: row[:2] if row[1] else row)
                    del own[k:]
        rows = [(number, i, -s) for number, own in enumerate(best) for s, _, i in own]
        if rows:
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], kind),
                                              pa.array(columns[2], pa.int64())], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, f"item int, doc_id {dict(counted.dtypes)['doc_id']}, score long")


def grids(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.Table]:
    """The documents of a task in tables of up to so many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, documents):
            part = batch.slice(start, documents)
            if held and sum(b.num_rows for b in held) + part.num_rows > documents:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def best_ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_items(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = ITEM_BLOCK_BYTES,
                 grid_documents: int = GRID_DOCUMENTS) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` documents that match each item best."""
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    results = []
    for number in range(blocks):
        block = items.where(part == number).toArrow()
        hashed = [hashed_words(*b) for b in byte_blocks(block["text"].combine_chunks())]
        words = [own for hashes, ends in hashed for own in np.split(hashes, ends[1:-1])]
        vocabulary = np.unique(np.concatenate(words))
        if not len(vocabulary):
            continue
        path = fresh_path(spark, "term-counts")
        count_terms(docs, vocabulary).write.parquet(path)
        counted = spark.read.parquet(path)
        known = weigh([np.searchsorted(vocabulary, own) for own in words], counted, vocabulary)
        found = search_grids(counted, known, k, grid_documents).withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS)))
        ranked = best_ranked(best_ranked(found, k, "item", "part"), k, "item")
        ids = spark.createDataFrame(pa.table({"item": pa.array(range(len(block)), pa.int32()), "item_id": block["item_id"]}))
        results.append(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, rank int, "
                                         f"doc_id {dict(docs.dtypes)['doc_id']}, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
