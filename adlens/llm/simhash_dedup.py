"""Near-duplicate documents by SimHash, with an inverted index of byte positions.

A fingerprint is eight bytes. Two fingerprints that differ in at most three
bits share at least five bytes at their positions. That guaranteed number of
matches is the filter: the index lists every fingerprint under each choice of
five positions and the bytes found there, so two fingerprints meet in a list
exactly when their tally of shared positional bytes reaches five. Pairs that
meet are verified bit by bit.

Equal fingerprints are merged before anything is indexed, so exact copies cost
nothing. The members of one list share 40 of their 64 bits, which bounds its
size whatever the data. Inside a list, links are followed like a graph search
and one link per member is kept. This joins the same groups as all pairs
would, in time that grows with the members and not with their pairs.

Defined cases: null, empty and blank texts have fingerprint zero and are linked
like any other. A text with fewer words than a shingle is hashed whole. A
group is named by its smallest id; rows without an id join groups but name
one only where no member has an id (the name is then null).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.texts import ROW_KEYS, row_keys, row_rank, whole_groups
from adlens.operators.graph import star_edges
from adlens.session import fresh_path

BYTES = 8
SEED = 42
# Lists up to this size are compared pair by pair.
SMALL_LIST = 48


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        units = [b" ".join(words)]
    else:
        units = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(u, SEED) for u in units], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column | str = "text", shingle: int = 3) -> Column:
    """The SimHash of a text column as a 64-bit number (signed, as Spark has no other)."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = pc.fill_null(texts, "").cast(pa.large_binary())
            yield pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def close_pairs(prints: np.ndarray, lists: np.ndarray, max_bits: int) -> np.ndarray:
    """All close pairs within short lists; ``lists`` numbers the list of each row, sorted."""
    found = []
    for step in range(1, len(prints)):
        same = np.flatnonzero(lists[step:] == lists[:-step])
        if not len(same):
            break
        near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= max_bits]
        found.append(np.stack([prints[near], prints[near + step]], axis=1))
    return np.concatenate(found or [np.zeros((0, 2), np.uint64)])


class Search:
    """Links that join the close members of a long list, found by graph search."""

    def __init__(self, free_bytes: int, max_bits: int) -> None:
        bits = 8 * free_bytes
        self.waiting = np.zeros(1 << bits, bool)
        self.flips = np.array([sum(1 << b for b in chosen) for n in range(1, max_bits + 1)
                               for chosen in combinations(range(bits), n)], np.int64)

    def links(self, prints: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
        """(member, the member that found it) pairs; ``positions`` are the bytes not shared."""
        own = prints.astype(">u8").view(np.uint8).reshape(-1, BYTES)[:, positions].astype(np.int64)
        rest = own @ (256 ** np.arange(len(positions)))
        by_rest = dict(zip(rest.tolist(), prints.tolist()))
        self.waiting[rest] = True
        found = []
        for start in rest.tolist():
            if not self.waiting[start]:
                continue
            self.waiting[start] = False
            front = [start]
            while front:
                here = front.pop()
                near = here ^ self.flips
                near = near[self.waiting[near]]
                self.waiting[near] = False
                front += near.tolist()
                found += [(by_rest[n], by_rest[here]) for n in near.tolist()]
        return np.array(found, np.uint64).reshape(-1, 2)


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(src, dst) links that join all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct value in column ``fingerprint``.
    """
    shared = BYTES - max_bits
    choices = list(combinations(range(BYTES), shared))
    masks = [sum(0xFF << 8 * (BYTES - 1 - p) for p in c) for c in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = (prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "bytes"))
        .repartition("choice", "bytes").sortWithinPartitions("choice", "bytes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for table in whole_groups(batches, "choice", "bytes"):
            values, choice, key = (c.to_numpy() for c in table.columns)
            values = values.view(np.uint64)
            first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (choice[1:] != choice[:-1])]))
            sizes = np.diff(np.append(first, len(key)))
            number, size = np.repeat(np.arange(len(first)), sizes), np.repeat(sizes, sizes)
            short = (size > 1) & (size <= SMALL_LIST)
            found = [close_pairs(values[short], number[short], max_bits)]
            for at in np.flatnonzero(sizes > SMALL_LIST):
                search = search or Search(max_bits, max_bits)
                free = tuple(set(range(BYTES)) - set(choices[choice[first[at]]]))
                found.append(search.links(values[first[at]:first[at] + sizes[at]], free))
            pairs = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return index.select("fingerprint", "choice", "bytes").mapInArrow(compare, "src long, dst long").distinct()


def groups(prints: DataFrame, rank: Column, max_bits: int = 3) -> DataFrame:
    """``prints`` with column ``first``: the least ``rank`` in each row's near-duplicate group.

    ``prints`` is read several times, so pass a stored table.
    """
    spark = prints.sparkSession
    distinct = prints.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    stars = star_edges(links(distinct.select("fingerprint"), max_bits))
    roots = distinct.join(stars, distinct["fingerprint"] == stars["a"], "left").select(
        "fingerprint", "first", F.coalesce("b", "fingerprint").alias("root"))
    firsts = roots.groupBy("root").agg(F.min("first").alias("first"))
    path = fresh_path(spark, "near-duplicates")
    roots.drop("first").join(firsts, "root").drop("root").write.parquet(path)
    # Reading the stored groups gives this join an exchange of its own on both
    # sides, so adaptive execution can split a fingerprint that many copies share.
    return prints.join(spark.read.parquet(path), "fingerprint")


def stored_prints(docs: DataFrame, shingle: int, *more: Column | str) -> DataFrame:
    path = fresh_path(docs.sparkSession, "fingerprints")
    docs.select("doc_id", *more, fingerprint("text", shingle).alias("fingerprint")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document."""
    found = groups(stored_prints(docs, shingle), row_rank(), max_bits)
    return found.select("doc_id", "fingerprint", F.col("first")["doc_id"].alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Rows are told apart by id and text, so of rows that repeat in full one stays.
    """
    found = groups(stored_prints(docs, shingle, *row_keys()), row_rank(*ROW_KEYS), max_bits)
    kept = found.select(*[F.col("first")[k].alias(k) for k in ROW_KEYS]).distinct()
    one = Window.partitionBy(*ROW_KEYS).orderBy(F.lit(1))
    return (docs.withColumns(dict(zip(ROW_KEYS, row_keys()))).join(kept, ROW_KEYS, "left_semi")
            .withColumn("row__number", F.row_number().over(one))
            .where("row__number = 1").drop(*ROW_KEYS, "row__number"))
