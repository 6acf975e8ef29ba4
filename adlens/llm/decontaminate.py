"""Find and remove documents that repeat passages of benchmark items.

Each block of documents gets a suffix array over its words: the positions at
which a benchmark passage could start, sorted by the words that follow.
Every suffix of every benchmark item is then looked up by binary search,
which gives all places that share at least a window of words with it. Matches
that continue each other are joined to the longest verbatim match, so each is
reported once, with its place in both texts.

Two exact shortcuts keep the arrays small. A word that no item holds ends a
match, and only positions followed by enough item words can start one.

Items are handed to the tasks in blocks of bounded size. With more than one
block the documents pass once per block and their matches are added up.

Words are runs of digits, letters and all non-ASCII characters, with A-Z
lower-cased. Defined cases: null or empty texts hold no words and match
nothing. An item shorter than a window counts as one window. Repeated items
with one id count once. Repeated documents get equal matches. Other columns
pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import byte_blocks, hashed_runs
from adlens.session import ensure_checkpoint_dir

ITEM_BLOCK_BYTES = 16_000_000
MATCHES = "array<struct<item_id:string,item_word:int,doc_word:int,words:int>>"
RESULT = f"n_words long, n_hit long, matches {MATCHES}"


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of some UTF-8 texts, and row offsets in words."""
    low = data | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    inside = ((low >= 48) & (low <= 57)) | ((low >= 97) & (low <= 122)) | (low >= 128)
    hashes, first = hashed_runs(low, inside, offsets)
    return hashes, np.searchsorted(first, offsets)


@dataclass
class Items:
    """Benchmark items as numbered words; number 0 is any other word."""

    ids: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    window: int

    @staticmethod
    def of(ids: list[str | None], texts: list[str | None], window: int) -> Items:
        blocks = [hashed_words(d, o) for d, o in byte_blocks(pa.array(texts, pa.string()))]
        hashes = np.concatenate([h for h, _ in blocks] or [np.zeros(0, np.uint64)])
        sizes = np.concatenate([np.diff(o) for _, o in blocks] or [np.zeros(0, np.int64)])
        vocabulary, words = np.unique(hashes, return_inverse=True)
        return Items(np.array(ids, object), vocabulary, words.astype(np.int64) + 1,
                     np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), window)

    def suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, start and length of every window: the suffixes to look up."""
        sizes = np.diff(self.offsets)
        length = np.minimum(sizes, self.window)
        count = np.where(sizes > 0, sizes - length + 1, 0)
        item = np.repeat(np.arange(len(sizes)), count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return item, start, length[item]

    def matches(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of (document, item, item word, document word, words) of a block of documents."""
        none = np.zeros((0, 5), np.int64)
        item, start, length = self.suffixes()
        if not len(item) or not len(hashes):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        words = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        # How many item words follow each position within its document.
        stops = np.flatnonzero(np.concatenate([(words == 0) | np.diff(document, prepend=-1).astype(bool), [True]]))
        places = np.arange(len(words))
        after = np.searchsorted(stops, places, "right")
        run = np.where(words == 0, 0, stops[after] - places)
        suffixes = np.flatnonzero(run >= length.min())
        if not len(suffixes):
            return none
        array = windows(words, suffixes, np.minimum(run[suffixes], self.window), self.window)
        order = np.argsort(array, kind="stable")
        array, suffixes = array[order], suffixes[order]
        wanted = windows(self.words, self.offsets[item] + start, length, self.window)
        low = np.searchsorted(array, wanted, "left")
        high = np.searchsorted(array, above(wanted, length, self.window), "left")
        found = high - low
        hit = np.repeat(np.arange(len(item)), found)
        place = suffixes[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[hit]]
        return longest(document[place], item[hit], start[hit], place - offsets[document[place]], length[hit])


def windows(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The words from each start as byte strings that sort like the word numbers."""
    keys = np.zeros((len(starts), window), ">u4")
    for i in range(window):
        inside = lengths > i
        keys[inside, i] = words[starts[inside] + i]
    return keys.view(f"S{4 * window}").ravel()


def above(keys: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """For each key, one that sorts after everything that begins with its words."""
    top = np.frombuffer(keys.tobytes(), ">u4").reshape(-1, window).copy()
    top[np.arange(window) >= lengths[:, None]] = 0xFFFFFFFF
    top[np.arange(len(top)), lengths - 1] += (lengths == window)
    return top.view(f"S{4 * window}").ravel()


def longest(document: np.ndarray, item: np.ndarray, item_word: np.ndarray, doc_word: np.ndarray,
            length: np.ndarray) -> np.ndarray:
    """Join matches that continue each other, word by word, in both texts."""
    order = np.lexsort((doc_word, doc_word - item_word, item, document))
    rows = np.stack([document, item, item_word, doc_word, length], axis=1)[order]
    if not len(rows):
        return rows
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, 0] != rows[:-1, 0]) | (rows[1:, 1] != rows[:-1, 1]) | (
        rows[1:, 2] != rows[:-1, 2] + 1) | (rows[1:, 3] != rows[:-1, 3] + 1)
    first = np.flatnonzero(new)
    joined = rows[first]
    last = np.append(first[1:], len(rows)) - 1
    joined[:, 4] += rows[last, 3] - joined[:, 3]
    return joined


def hit_words(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many words of each document lie in any match."""
    edge = np.zeros(offsets[-1] + 1, np.int64)
    start = offsets[found[:, 0]] + found[:, 3]
    np.add.at(edge, start, 1)
    np.add.at(edge, start + found[:, 4], -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return np.diff(covered[offsets])


def search(texts: pa.Array, items: Items) -> pa.Array:
    """Word count, hit words and longest matches of each text."""
    n_words, n_hit, sizes, rows = [], [], [], []
    for data, starts in byte_blocks(texts):
        hashes, offsets = hashed_words(data, starts)
        found = items.matches(hashes, offsets)
        n_words.append(np.diff(offsets))
        n_hit.append(hit_words(found, offsets))
        sizes.append(np.bincount(found[:, 0], minlength=len(offsets) - 1))
        rows.append(found[:, 1:])
    joined = np.concatenate(rows or [np.zeros((0, 4), np.int64)])
    matches = pa.StructArray.from_arrays(
        [pa.array(items.ids[joined[:, 0]], pa.string())]
        + [pa.array(joined[:, i], pa.int32()) for i in (1, 2, 3)],
        ["item_id", "item_word", "doc_word", "words"])
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes or [np.zeros(0, np.int64)]))])
    empty = np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n_words or [empty])), pa.array(np.concatenate(n_hit or [empty])),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)], ["n_words", "n_hit", "matches"])


def item_blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[Items]:
    """The items in blocks of bounded size, at least one; one is in memory at a time."""
    ids, texts, size, full = [], [], 0, 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
        if size >= block_bytes:
            yield Items.of(ids, texts, window)
            ids, texts, size, full = [], [], 0, full + 1
    if ids or not full:
        yield Items.of(ids, texts, window)


def look_up(shared: Broadcast[Items]):
    """A column function that searches texts for one block of items."""

    @F.arrow_udf(RESULT)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield search(texts, shared.value)

    return found.asNondeterministic()


def covered_words(matches: Column) -> Column:
    """How many document words an array of matches covers, overlaps counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_word"].alias("start"), (m["doc_word"] + m["words"]).alias("end"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("words")),
        lambda a: a["words"])


def add_matches(docs: DataFrame, items: DataFrame, name: str = "found", window: int = 10,
                text: str = "text", block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit and the longest matches."""
    first, *_ = blocks = [*map(docs.sparkSession.sparkContext.broadcast, item_blocks(items, window, block_bytes))]
    docs = docs.withColumn(name, look_up(first)(F.col(text)))
    more = f"{name}__more"
    for block in blocks[1:]:
        ensure_checkpoint_dir(docs.sparkSession)
        both = F.concat(F.col(name)["matches"], F.col(more)["matches"])
        docs = docs.checkpoint().withColumn(more, look_up(block)(F.col(text))).withColumn(name, F.struct(
            F.col(name)["n_words"].alias("n_words"), covered_words(both).alias("n_hit"),
            both.alias("matches"))).drop(more)
    return docs


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window of words with any item."""
    name = "benchmark__matches"
    return add_matches(docs, items, name, window).where(F.col(name)["n_hit"] == 0).drop(name)
