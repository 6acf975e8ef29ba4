"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths, which is what block-diagonal attention costs).
Pieces are placed longest first. Of the open sequences with room for a piece
under every capacity, the one whose remaining capacities fit it best is
taken: the smallest weighted norm of what would remain, or the largest
weighted dot product with the piece's demands.

At scale the pieces are dealt evenly into groups of a few thousand sequences.
Each group is packed in one task; only lengths cross the shuffle, never texts.
Each group can waste at most about one sequence, which keeps the total within a
fraction of a percent of one global packing.

Defined cases: a null text is an empty one and holds just the end token.
Documents over the capacity are cut, shorter ones never are. Repeated rows are
packed as often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.texts import BLOCK_BYTES
from adlens.session import fresh_path

SEQUENCES_PER_GROUP = 2000
# What the tokenizer takes for one word (the file's own split pattern), or the end of a line.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\n")
PIECES = ("piece int, start long, length long, ids_crc32 long")


class WordTokenizer:
    """Token ids of whole texts, where each different word of a block is encoded once.

    The tokenizer drops white space and never joins words, so a text's ids are
    those of its words in turn. Plain Latin words take a faster route to the
    same ids: their merges are run by ``tiktoken`` over the file's vocabulary,
    with a space for the end of the word, for all of them in one call. All
    other words are encoded by the tokenizer itself.
    """

    plain = r"^[\x21-\x7EÀ-ÖØ-öø-ÿ]+$"

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = word_merges(self.tokenizer, self.special)
        self.line_end, = self.merges.encode_ordinary("\n ")

    def plain_words(self, words: pa.Array) -> pa.Array:
        """The ids of plain words, which are encoded as one text with a word a line."""
        text = unicodedata.normalize("NFC", "\n".join([*words.to_pylist(), ""])).lower()
        ids = np.array(self.merges.encode_ordinary(" ".join(WORDS.findall(text)) + " "), "<u4")
        ends = np.flatnonzero(ids == self.line_end)
        offsets = 4 * np.append(0, ends - np.arange(len(ends)))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids[ids != self.line_end])])

    def words(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        plain = pc.match_substring_regex(words, self.plain)
        for token in self.special:
            plain = pc.and_not(plain, pc.match_substring(words, token))
        others = [np.array(self.tokenizer.encode(w.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()
                  for w in words.filter(pc.invert(plain)).cast(pa.large_binary()).to_pylist()]
        found = pa.concat_arrays([self.plain_words(words.filter(plain)), pa.array(others, pa.large_binary())])
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        return found.take(pa.array(place))

    def texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null reads as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        block = np.cumsum(pc.binary_length(texts).to_numpy()) // BLOCK_BYTES
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(block)) + 1):
            if len(rows):
                split = pc.ascii_split_whitespace(texts.slice(rows[0], len(rows)))
                words = split.flatten().dictionary_encode()
                ids = self.words(words.dictionary).take(words.indices)
                starts = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1]
                data = memoryview(ids.buffers()[2] or b"")
                bounds = starts[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))].tolist()
                for start, end in zip(bounds, bounds[1:]):
                    yield bytes(data[start:end])

    def ids(self, text: bytes) -> bytes:
        """The ids of one text."""
        return next(self.texts(pa.array([text.decode("utf-8", "replace")])))


def word_merges(tokenizer: Tokenizer, special: list[str]) -> tiktoken.Encoding:
    """The vocabulary as byte merges, where a trailing space stands for the word's end."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {}
    for token, rank in tokenizer.get_vocab(with_added_tokens=True).items():
        if token not in special:
            word = token.removesuffix("</w>")
            ranks[bytes(byte_of[c] for c in word) + b" " * (word != token)] = rank
    return tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_token: int = 1,
           keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document, cut at ``capacity``."""
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, {PIECES}" + ", ids binary" * keep_ids
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            rows, found = [], []
            for row, text_ids in enumerate(tokenizer.texts(batch.column(1))):
                ids = text_ids + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    found.append((piece, at // 4, len(part) // 4, zlib.crc32(part)) + (part,) * keep_ids)
            columns = list(zip(*found)) or [()] * (4 + keep_ids)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["piece", "start", "length", "ids_crc32", "ids"][:len(columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64()))]
                + [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int, max_docs: int, max_cost: float,
             weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, under all three capacities.

    ``weights`` are those of tokens, documents and attention cost. ``rule`` is
    ``norm`` (least remaining capacity) or ``dot`` (remaining capacity most
    like the piece's demands).
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = np.array([capacity, max_docs, max_cost], float)
    share = np.sqrt(np.array(weights)) / full
    left = np.empty((3, 1024))
    ids = np.empty(1024, np.int64)
    open_now = made = 0
    smallest = lengths.min() if len(lengths) else 0
    for at in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[at], 1.0, float(lengths[at]) ** 2])
        rest = left[:, :open_now] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            if rule == "norm":
                best = fits[((rest[:, fits] * share[:, None]) ** 2).sum(axis=0).argmin()]
            else:
                best = fits[((need * share ** 2) @ left[:, fits]).argmax()]
        else:
            if open_now == left.shape[1]:
                left = np.concatenate([left, np.empty_like(left)], axis=1)
                ids = np.concatenate([ids, np.empty_like(ids)])
            best = open_now
            left[:, best], ids[best] = full, made
            open_now, made = open_now + 1, made + 1
        sequence[at], offset[at] = ids[best], capacity - left[0, best]
        left[:, best] -= need
        if left[0, best] < smallest or left[1, best] < 1:  # no piece can join any more
            open_now -= 1
            left[:, best], ids[best] = left[:, open_now], ids[open_now]
    return sequence, offset


def pack(cut: DataFrame, capacity: int = 4096, max_docs: int | None = None,
         max_cost: float | None = None, rule: str = "norm") -> DataFrame:
    """Add (sequence_id, offset) to stored pieces.

    ``cut`` is read twice, so pass a stored table. Limits left out never bind.
    """
    total = cut.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / capacity / SEQUENCES_PER_GROUP))
    schema = cut.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long"))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity, max_docs or capacity,
                                    max_cost or float(capacity) ** 2, rule=rule)
        number = int(group["packing_group"].iloc[0])
        return group.drop(columns="packing_group").assign(
            sequence_id=(number << 32) + sequence, offset=offset)

    # The place in the stored table tells repeated rows apart, so they spread too.
    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups))
    return (cut.withColumn("packing_group", dealt).groupBy("packing_group")
            .applyInPandas(place, schema.schema))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Tokenise, cut and pack ``docs``; the pieces are stored once in between."""
    path = fresh_path(docs.sparkSession, "pieces")
    pieces(docs, tokenizer_path, capacity).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)
