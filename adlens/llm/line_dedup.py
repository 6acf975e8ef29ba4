"""Remove passages that repeat across documents, by hashing lines.

A passage may stand inside a line or be wrapped differently, so texts are first
laid out in lines of their own: runs of 26 words (for passages of 50), starting
where the words themselves decide. Of every 25 neighbouring starts, that whose
line has the smallest digest is taken. Any 50 words thus hold a whole line, and
equal words hold equal lines, wherever they stand. Only where a text repeats a few
words over and over are lines left out that would find nothing more.

Digests are grouped over all documents, and the line that ranks first, by
document id and then place, is the one that stays. Neighbouring lines that
repeat one stretch of an earlier text form a run. A run is compared word by word
with that text and grows as far as the words agree on both sides. It goes if
it then holds at least ``min_words`` words. Shorter repeats are left alone. What was removed
is kept as character offsets into the original text.

A line shared by a third of all documents is counted with partial aggregates,
and the join that marks its occurrences is split by adaptive execution. Only the
ends of runs carry words from text to text. No task ever holds all occurrences
of a line.

Defined cases: words are separated by ASCII white space and compared without
the case of A-Z. Null texts stay null and empty ones empty. Rows without an id
rank last. Rows with equal id and text are one document and get the same result.
A passage that repeats within a text goes too, but for its first place. Other
columns pass through, except one with the name given to the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.texts import ROW_KEYS, byte_blocks, hashed_runs, row_keys, row_rank
from adlens.session import fresh_path

SPANS = "array<struct<start:int,end:int>>"
MIN_WORDS = 50
FIRST_KEYS = ["first__key", "first__check"]


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each word of some UTF-8 texts, its first byte, and which bytes are in words."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    low = data | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    hashes, first = hashed_runs(low, inside, offsets)
    return hashes, first, inside


def needed(starts: np.ndarray, digests: np.ndarray, line: int) -> np.ndarray:
    """Which lines to keep where a text repeats a few words over and over.

    There one line recurs every few words. Away from both ends of such a stretch
    each of them agrees with the line's first occurrence in the same way, so one
    in every ``line`` words covers what all of them would. A first occurrence
    begins its stretch, and so always stays.
    """
    gaps = np.diff(starts)
    inner = np.zeros(len(starts), bool)
    inner[1:-1] = (digests[:-2] == digests[1:-1]) & (digests[1:-1] == digests[2:]) & (gaps[:-1] == gaps[1:])
    begin = np.maximum.accumulate(np.where(inner, 0, starts))
    end = np.minimum.accumulate(np.where(inner, starts[-1:], starts)[::-1])[::-1]
    deep = inner & (starts - begin >= 2 * line) & (end - starts >= 2 * line)
    part = (starts - begin) // line
    return ~deep | (part != np.roll(part, 1))


def line_starts(words: np.ndarray, offsets: np.ndarray, line: int, among: int) -> tuple[np.ndarray, np.ndarray]:
    """Words at which lines of ``line`` words start, and the lines' digests.

    ``among`` neighbouring starts give at least one line, but for those that
    ``needed`` leaves out. It must not exceed
    ``line`` - 1, which keeps neighbouring texts apart.
    """
    count = len(words)
    if count < line:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    digests = np.zeros(count - line + 1, np.uint64)
    for place in range(line):
        digests = digests * np.uint64(0x9E3779B97F4A7C15) + words[place:count - line + 1 + place]
    digests ^= digests >> np.uint64(31)
    digests *= np.uint64(0xBF58476D1CE4E5B9)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    left = np.repeat(offsets[1:], np.diff(offsets))[:len(digests)] - np.arange(len(digests))
    digests[left < line] = top
    # The smallest of each stretch, then for each line the largest of the stretches that hold it.
    padded = np.concatenate([np.full(among - 1, top), digests, np.full(among - 1, top)])
    smallest = np.lib.stride_tricks.sliding_window_view(padded, among).min(axis=1)
    best = np.lib.stride_tricks.sliding_window_view(smallest, among).max(axis=1)
    starts = np.flatnonzero((best == digests) & (digests != top))
    kept = starts[needed(starts, digests[starts], line)]
    return kept, digests[kept]


def lines_of(line: int, among: int):
    """A column of a text's lines: the word where each starts, and its digest."""

    @F.arrow_udf("array<struct<place:int,digest:long>>")
    def lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, places, digests = [np.zeros(1, np.int64)], [], []
            for data, rows in byte_blocks(texts):
                words, first, _ = spaced_words(data, rows)
                offsets = np.searchsorted(first, rows)
                starts, found = line_starts(words, offsets, line, among)
                text = np.searchsorted(offsets, starts, "right") - 1
                sizes.append(np.bincount(text, minlength=len(rows) - 1))
                places.append(starts - offsets[text])
                digests.append(found.view(np.int64))
            columns = [pa.array(np.concatenate(c or [np.zeros(0, np.int64)]), k)
                       for c, k in ((places, pa.int32()), (digests, pa.int64()))]
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                           pa.StructArray.from_arrays(columns, ["place", "digest"]))

    return lines


def text_words(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """32 bits of each word of one text, and the characters where it starts and ends."""
    data = np.frombuffer(text.as_py().encode(), np.uint8)
    words, first, inside = spaced_words(data, np.array([0, len(data)]))
    after = np.append(np.flatnonzero(~inside), len(data))
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return (words >> np.uint64(32)).astype(np.uint32), chars[first], chars[after[np.searchsorted(after, first)]]


def around(line: int, more: int):
    """A column of the words at and around some places of a text: ``more`` before and after each line."""

    @F.arrow_udf("array<struct<place:int,before:int,words:binary>>")
    def context(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("place", pa.int32()), ("before", pa.int32()), ("words", pa.binary())]))
        for texts, places in batches:
            rows = []
            for text, wanted in zip(texts, places.to_pylist()):
                words = text_words(text)[0]
                rows.append([{"place": p, "before": min(p, more), "words": words[max(0, p - more):p + line + more].tobytes()}
                             for p in wanted])
            yield pa.array(rows, kind)

    return context


def agreeing(own: np.ndarray, place: int, before: int, other: np.ndarray, line: int) -> tuple[int, int] | None:
    """The words around a line that equal those around its first occurrence."""
    start = place - min(place, before)
    other = other[before - (place - start):]
    own = own[start:start + len(other)]
    differ = np.flatnonzero(own != other[:len(own)])
    at = place - start
    low, high = np.searchsorted(differ, [at, at + line])
    if low != high:  # equal digests of different lines
        return None
    return (start + (int(differ[low - 1]) + 1 if low else 0),
            start + (int(differ[high]) if high < len(differ) else len(own)))


def repeated_words(words: np.ndarray, ends: list[dict], line: int, min_words: int) -> list[list[int]]:
    """Word ranges of the repeated runs that are long enough, joined where they touch."""
    runs: dict[int, list[int]] = {}
    for end in ends:
        other = np.frombuffer(end["words"], np.uint32)
        for at in end["at"]:
            if found := agreeing(words, at["place"], end["before"], other, line):
                run = runs.setdefault(at["run"], [*found])
                run[:] = min(run[0], found[0]), max(run[1], found[1])
    joined: list[list[int]] = []
    for start, end in sorted(r for r in runs.values() if r[1] - r[0] >= min_words):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return joined


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the spans, and without the white space character after each."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end + 1
    kept.append(text[at:])
    joined = "".join(kept)
    # A span at the end of the text takes the character before it instead.
    return joined[:-1] if at > len(text) and joined[-1:].isspace() else joined


def cutter(line: int, min_words: int):
    """A column function: the text without its repeated passages, and their offsets."""

    @F.arrow_udf(f"text string, removed {SPANS}")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ends in batches:
            out, spans = [], []
            for text, own in zip(texts, ends):
                gone = []
                if own.is_valid and text.is_valid:
                    words, first, last = text_words(text)
                    gone = [(int(first[s]), int(last[e - 1])) for s, e in repeated_words(words, own.as_py(), line, min_words)]
                out.append(without(text.as_py(), gone) if gone else text.as_py())
                spans.append([{"start": s, "end": e} for s, e in gone])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(spans, pa.list_(span))],
                                             ["text", "removed"])

    return cut


def run_ends(repeated: DataFrame, line: int) -> DataFrame:
    """The first and last line of each run, which is numbered within its text."""
    in_text = Window.partitionBy(*ROW_KEYS).orderBy("place")

    def continues(step: Column) -> Column:
        """Whether the line one ``step`` away repeats the same stretch of the same text."""
        near = (F.abs(step["place"] - F.col("place")) <= line) & (
            step["place"] - step["first__place"] == F.col("place") - F.col("first__place"))
        for key in FIRST_KEYS:
            near &= step[key] == F.col(key)
        return F.coalesce(near, F.lit(False))

    row = F.struct("place", "first__place", *FIRST_KEYS)
    return (repeated.withColumns({"goes": continues(F.lag(row).over(in_text)), "on": continues(F.lead(row).over(in_text))})
            .withColumn("run", F.sum((~F.col("goes")).cast("int")).over(in_text))
            .where("NOT goes OR NOT on").drop("goes", "on"))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, removed: str = "removed") -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and their offsets in ``removed``."""
    spark = docs.sparkSession
    line = min_words // 2 + 1
    more = min_words - line
    path, first_path, ends_path, context_path = (
        fresh_path(spark, name) for name in ("lines", "first-lines", "run-ends", "line-contexts"))
    (docs.select("doc_id", *row_keys(), F.explode(lines_of(line, more)("text")).alias("line"))
     .select("doc_id", *ROW_KEYS, "line.*").write.parquet(path))
    lines = spark.read.parquet(path)
    rank = row_rank(*ROW_KEYS, "place")
    (lines.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("times"))
     .where("times > 1").select("digest", "first").write.parquet(first_path))
    # Stored first places and contexts give their joins an exchange on both sides,
    # so a line that very many documents share can be split.
    first = [F.col("first")[k].alias(name) for k, name in zip([*ROW_KEYS, "place"], [*FIRST_KEYS, "first__place"])]
    repeated = (lines.join(spark.read.parquet(first_path), "digest").where(rank > F.col("first"))
                .select(*ROW_KEYS, "place", *first).dropDuplicates([*ROW_KEYS, "place"]))
    # A text that repeats one line many times needs the words around it only once.
    (run_ends(repeated, line).groupBy(*ROW_KEYS, *FIRST_KEYS, "first__place")
     .agg(F.collect_list(F.struct("run", "place")).alias("at")).write.parquet(ends_path))
    ends = spark.read.parquet(ends_path)
    texts = docs.select("text", *[k.alias(name) for k, name in zip(row_keys(), FIRST_KEYS)])
    wanted = ends.groupBy(*FIRST_KEYS).agg(F.collect_set("first__place").alias("places"))
    (texts.join(wanted, FIRST_KEYS).select(*FIRST_KEYS, F.explode(around(line, more)("text", "places")).alias("found"))
     .select(*FIRST_KEYS, F.col("found.place").alias("first__place"), "found.before", "found.words")
     .dropDuplicates([*FIRST_KEYS, "first__place"]).write.parquet(context_path))
    found = (ends.join(spark.read.parquet(context_path), [*FIRST_KEYS, "first__place"]).groupBy(*ROW_KEYS)
             .agg(F.collect_list(F.struct("at", "before", "words")).alias("repeated__ends")))
    columns = [F.col("cut__text.text").alias("text") if c == "text" else F.col(f"`{c}`")
               for c in docs.columns if c != removed]
    return (docs.withColumns(dict(zip(ROW_KEYS, row_keys()))).join(found, ROW_KEYS, "left")
            .withColumn("cut__text", cutter(line, min_words)("text", "repeated__ends"))
            .select(*columns, F.col("cut__text.removed").alias(removed)))


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated passages; a document with nothing left goes too."""
    cut = remove_repeats(docs, min_words, "removed__spans")
    emptied = (F.size("removed__spans") > 0) & ~F.col("text").rlike(r"(?U)\S")
    return cut.where(~F.coalesce(emptied, F.lit(False))).select(*[f"`{c}`" for c in docs.columns])
