"""Shared helpers: text batches as numpy arrays, labelled samples, row identity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are worked through in blocks of about this many bytes, so the memory of
# a task does not depend on how many texts Spark hands over at once.
BLOCK_BYTES = 2_000_000


def byte_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row offsets of each block of whole texts; null reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hashed_runs(data: np.ndarray, inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each run of bytes marked ``inside``, and where it starts; no run crosses rows."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    starts[heads] = inside[heads]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), first
    # Bytes outside runs add nothing; inside, each adds its value times a power
    # that depends on its place in the run.
    places = np.arange(len(data))
    place = places - np.maximum.accumulate(np.where(starts, places, 0))
    powers = np.cumprod(np.full(max(1, int(place[inside].max()) + 1), 0x9E3779B97F4A7C15, np.uint64))
    terms = np.where(inside, (data.astype(np.uint64) + np.uint64(1)) * powers[np.where(inside, place, 0)],
                     np.uint64(0))
    hashes = np.add.reduceat(terms, first)
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0xBF58476D1CE4E5B9), first


def char_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points and row offsets (in characters) of each block of whole texts."""
    for data, offsets in byte_blocks(texts):
        heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        yield chars, heads[offsets]


@lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def spread(key: Column | str, salt: str) -> Column:
    """A repeatable number in [0, 1) for a key, for drawing samples."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(1 << 30)) / F.lit(float(1 << 30))


def labelled_sample(keys: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of (doc_id, label), shared evenly between the labels.

    ``weight`` restores the labels' true shares. Rows without an id or label
    are left out. The draw depends on the ids alone, so it is repeatable.
    """
    rows = keys.select("doc_id", F.col(label).alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.lit(1.0)
    for value, count in counts.items():
        share = F.when(F.col("label") == value, min(1.0, max_rows / len(counts) / count)).otherwise(share)
    return (rows.withColumn("share", share)
            .where(spread("doc_id", "sample") < F.col("share"))
            .select("doc_id", "label", (1.0 / F.col("share")).alias("weight")))


def held_out(part: int, parts: int) -> Column:
    """True for documents set aside for testing: crc32 of the id's text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part,
                      F.lit(False))


# Two hashes of a row's id and text, never null; together they tell rows apart.
ROW_KEYS = ["row__key", "row__check"]


def row_keys() -> list[Column]:
    return [F.xxhash64("doc_id", "text").alias(ROW_KEYS[0]), F.hash("doc_id", "text").alias(ROW_KEYS[1])]


def row_rank(*more: str) -> Column:
    """Sorts rows by id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), *more)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal keys are never split."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        new = np.zeros(len(table), bool)
        new[0] = True
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        last = int(np.flatnonzero(new)[-1])
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
    if held:
        yield held
