"""Align the tokens of two tokenizers, and count which token pairs go together.

Both tokenizers cut the same bytes: a space and the text. Where tokens of both
end, the text is cut into groups, and two tokens are linked if their bytes
overlap.

All documents of a block are merged in lockstep. One vector holds every
document's pointer to its next A token, another one those to the B tokens. Each
step emits a link per document, notes a cut where both tokens end, and moves on
the pointer (or both) whose token ends first. Finished documents leave the
vectors. A long document starts at several of its cuts at once, so the number of
steps does not grow with its length.

How often a pair is linked over the whole corpus is summed per block, then over
all blocks. The sums return to the blocks that hold the pair, and only there
meet the documents, so no task ever holds the pairs of the corpus.

Defined cases: texts that are null or empty, and those that a tokenizer changes
(its tokens' bytes differ from the text's), have no tokens and only zeros.
Repeated rows are aligned and counted each time.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.session import fresh_path

CACHED_WORDS = 200_000
# Texts are aligned in blocks of about this many bytes.
BLOCK_BYTES = 2_000_000
# A long document is entered about every so many A tokens.
LANE_TOKENS = 1024
# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
AFTER_BLANK = re.compile(f"[{BLANKS}] ")
# From a space to the next one that follows no blank.
CHUNKS = re.compile(f" (?:[^ ]|(?<=[{BLANKS}]) )*")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Token ids of both tokenizers, one cached lookup per blank-separated chunk of text.

    Neither tokenizer joins a space to what stands before it, so a text's ids
    are those of its chunks in turn.
    """

    def __init__(self, byte_level_path: str, pieces_path: str) -> None:
        alphabet = byte_alphabet()
        tokenizer = Tokenizer.from_file(byte_level_path)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(alphabet[c] for c in token): number
                 for token, number in tokenizer.get_vocab(with_added_tokens=True).items() if token not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{pieces_path}: pieces that go on after a space are not supported")
        self.a_bytes = self.table({number: token for token, number in ranks.items()})
        self.b_bytes = self.table({i: b"" if self.b.is_control(i) or self.b.is_unknown(i) else
                                   bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else
                                   piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)})
        self.known: dict[str, tuple[bytes, bytes]] = {}

    @staticmethod
    def table(tokens: dict[int, bytes]) -> pa.Array:
        return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())

    def ids(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Both tokenizers' ids of each text, as 32-bit numbers."""
        chunks = [[c[1:] for c in CHUNKS.findall(" " + t)] if t.startswith(" ") or AFTER_BLANK.search(t)
                  else t.split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list(set().union(*chunks).difference(self.known))
        for chunk, b in zip(new, self.b.encode(new, num_threads=1)):
            # An empty chunk is a lone space, to which the second tokenizer adds none.
            b = b if chunk else [self.b.piece_to_id("▁")]
            self.known[chunk] = (array("i", self.a.encode_ordinary(" " + chunk)).tobytes(), array("i", b).tobytes())
        found = [list(zip(*map(self.known.__getitem__, c))) for c in chunks]
        return [b"".join(f[0]) for f in found], [b"".join(f[1]) for f in found]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level_path: str, pieces_path: str) -> TokenizerPair:
    """Kept for the tasks that a worker runs one after another."""
    return TokenizerPair(byte_level_path, pieces_path)


def joined(table: pa.Array, numbers: np.ndarray) -> tuple[np.ndarray, pa.Buffer]:
    """The table's strings at ``numbers``, one after another: where each starts and ends, and the bytes."""
    if not len(numbers):
        return np.zeros(1, np.int64), pa.py_buffer(b"")
    found = table.take(pa.array(numbers))
    return np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1], found.buffers()[2]


@dataclass
class Tokens:
    """One tokenizer's tokens of a block: ids, where each ends in bytes, and documents' first tokens."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(found: list[bytes], table: pa.Array, texts: list[bytes]) -> tuple[Tokens, np.ndarray]:
        """The tokens, and whether each document's give its text."""
        ids = np.frombuffer(b"".join(found), np.int32)
        offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int64)
        ends, data = joined(table, ids)
        at = ends[offsets].tolist()
        same = [data[s:e].to_pybytes() == t for s, e, t in zip(at[:-1], at[1:], texts)]
        return Tokens(ids, ends[1:], offsets), np.array(same, bool)


def merge(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links of a block as (A token, B token, cut after both), in order."""
    start_a, start_b = entries(a, b)
    stop_a, stop_b = np.append(start_a[1:], len(a.ids)), np.append(start_b[1:], len(b.ids))
    room = np.maximum(stop_a - start_a + stop_b - start_b, 0)
    place = np.cumsum(room) - room
    link_a = np.full(room.sum(), -1, np.int64)
    link_b, cut = link_a.copy(), np.zeros(len(link_a), bool)
    at_a, at_b, stop = start_a, start_b, stop_a
    while len(at_a):
        end_a, end_b = a.ends[at_a], b.ends[at_b]
        link_a[place], link_b[place], cut[place] = at_a, at_b, end_a == end_b
        at_a, at_b, place = at_a + (end_a <= end_b), at_b + (end_b <= end_a), place + 1
        # The last tokens of both end together, so the A pointer alone tells who is done.
        going = at_a < stop
        if not going.all():
            at_a, at_b, place, stop = at_a[going], at_b[going], place[going], stop[going]
    made = link_a >= 0
    return link_a[made], link_b[made], cut[made]


def entries(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Tokens at which merging may start: documents' first ones, and cuts within long documents."""
    full = np.flatnonzero(np.diff(a.offsets))
    later = np.arange(LANE_TOKENS, len(a.ids), LANE_TOKENS)
    before = a.ends[later - 1]
    match = np.searchsorted(b.ends, before)
    cuts = b.ends[np.minimum(match, len(b.ends) - 1)] == before if len(later) else np.zeros(0, bool)
    start_a = np.concatenate([a.offsets[full], later[cuts]])
    start_b = np.concatenate([b.offsets[full], match[cuts] + 1])
    start_a, first = np.unique(start_a, return_index=True)
    return start_a, start_b[first]


@lru_cache(maxsize=1)
def written_ids(size: int) -> pa.Array:
    """Each id in decimal, followed by each of the signs that can come after it."""
    return pa.array([f"{i}{sign}" for i in range(size) for sign in ",|;"], pa.large_string())


def group_digests(a: Tokens, b: Tokens, link_a: np.ndarray, link_b: np.ndarray, cut: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    ends_a, ends_b = link_a[cut] + 1, link_b[cut] + 1
    codes = np.zeros(len(a.ids) + len(b.ids), np.int64)
    for ids, ends, others, last in ((a.ids, ends_a, np.append(0, ends_b)[:-1], 1), (b.ids, ends_b, ends_a, 2)):
        sign = np.zeros(len(ids), np.int64)
        sign[ends - 1] = last
        codes[np.arange(len(ids)) + np.repeat(others, np.diff(ends, prepend=0))] = ids.astype(np.int64) * 3 + sign
    ends, data = joined(written_ids(1 << 17), codes)
    at = ends[a.offsets + b.offsets].tolist()
    return [hashlib.sha256(data[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(at[:-1], at[1:])]


def aligned_block(texts: pa.Array, pair: TokenizerPair, keep_links: bool) -> dict[str, pa.Array]:
    """Columns for each text of a block, and the block's token pairs in the first row."""
    plain = pc.fill_null(texts, "").to_pylist()
    found_a, found_b = pair.ids(plain)
    raw = [b" " + t.encode() for t in plain]
    a, same_a = Tokens.of(found_a, pair.a_bytes, raw)
    b, same_b = Tokens.of(found_b, pair.b_bytes, raw)
    used = same_a & same_b & (np.array([len(r) for r in raw]) > 1)
    if not used.all():
        a, _ = Tokens.of([f if u else b"" for f, u in zip(found_a, used)], pair.a_bytes, raw)
        b, _ = Tokens.of([f if u else b"" for f, u in zip(found_b, used)], pair.b_bytes, raw)
    link_a, link_b, cut = merge(a, b)
    first = np.searchsorted(link_a, a.offsets)
    cuts = np.concatenate([[0], np.cumsum(cut)])[first]
    document = np.repeat(np.arange(len(plain)), np.diff(first))
    both, place = np.unique(a.ids[link_a].astype(np.int64) << 32 | b.ids[link_b], return_inverse=True)
    own, times = np.unique(document * max(1, len(both)) + place, return_counts=True)
    starts = np.searchsorted(own, np.arange(len(plain) + 1) * max(1, len(both)))
    links = pa.StructArray.from_arrays([pa.array(both >> 32, pa.int32()), pa.array(both & 0xFFFFFFFF, pa.int32()),
                                        pa.array(np.bincount(place, minlength=len(both)), pa.int64())], ["a", "b", "links"])
    pairs = pa.ListArray.from_arrays(pa.array([0] + [len(both)] * len(plain), pa.int32()), links)
    columns = {
        "n_a": pa.array(np.diff(a.offsets)), "n_b": pa.array(np.diff(b.offsets)),
        "n_groups": pa.array(np.diff(cuts)), "n_links": pa.array(np.diff(first)),
        "groups_sha256": pa.array(group_digests(a, b, link_a, link_b, cut), pa.string()),
        "places": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(own % max(1, len(both)), pa.int32())),
        "times": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(times, pa.int32())),
        "pairs": pairs,
    }
    if keep_links:
        token = [x - y for x, y in ((link_a, a.offsets[document]), (link_b, b.offsets[document]))]
        byte = np.where(cut, a.ends[link_a] - np.append(0, a.ends)[a.offsets[document]], -1)
        columns["links"] = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(token[0], pa.int32()), pa.array(token[1], pa.int32()), pa.array(byte, pa.int64())],
            ["a", "b", "cut"]))
    return columns


ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, places array<int>, "
           "times array<int>, pairs array<struct<a:int,b:int,links:long>>")
LINKS = "array<struct<a:int,b:int,cut:long>>"


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, keep_links: bool = False) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text); rows of one ``block`` share a list of token pairs.

    With ``keep_links``, column ``links`` lists the linked tokens of each
    document by number, and where a cut follows, its byte offset (else -1).
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, block long, {ALIGNED}" + f", links {LINKS}" * keep_links

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = tokenizer_pair(byte_level_path, pieces_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)))
            row = 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(sizes, sizes[row] + BLOCK_BYTES, "right")) - 1)
                columns = aligned_block(batch.column(1)[row:end], pair, keep_links)
                rows = min(end, batch.num_rows) - row
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(np.full(rows, block)), *columns.values()],
                                                 ["doc_id", "block", *columns])
                row, block = end, block + 1

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): links of each token pair over all documents; best: no A token has more with b."""
    counts = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b")
              .agg(F.sum("pair.links").alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def add_pair_counts(aligned: DataFrame) -> DataFrame:
    """Per document of a stored alignment: its figures, n_best and count_sum."""
    spark = aligned.sparkSession
    path = fresh_path(spark, "token-pairs")
    pair_counts(aligned).write.parquet(path)
    own = aligned.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.a", "pair.b")
    listed = own.join(spark.read.parquet(path), ["a", "b"]).select(
        F.col("block").alias("pairs_block"), "place", "count", "best")
    figures = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]

    def add(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        places, times = (documents[c].combine_chunks() for c in ("places", "times"))
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        place = pairs["place"].to_numpy()
        count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        at, often = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        ends = np.append(0, np.cumsum(pc.list_value_length(places).to_numpy()))
        totals = [np.diff(np.append(0, np.cumsum(values[at] * often))[ends]) for values in (best, count)]
        return documents.select(figures).append_column("n_best", pa.array(totals[0])).append_column(
            "count_sum", pa.array(totals[1])).append_column("groups_sha256", documents["groups_sha256"])

    schema = (f"doc_id {dict(aligned.dtypes)['doc_id']}, n_a long, n_b long, n_groups long, n_links long, "
              "n_best long, count_sum long, groups_sha256 string")
    documents = aligned.select("block", *figures, "groups_sha256", "places", "times")
    return documents.groupBy("block").cogroup(listed.groupBy("pairs_block")).applyInArrow(add, schema)


def token_alignment(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Align all documents, store that, and add how usual their token pairs are."""
    path = fresh_path(docs.sparkSession, "aligned")
    align_documents(docs, byte_level_path, pieces_path).write.parquet(path)
    return add_pair_counts(docs.sparkSession.read.parquet(path))
