"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits a text into the vocabulary pieces with the best
total score. Here an Aho-Corasick automaton lists every vocabulary piece in a
word, and dynamic programming carries only the best score and the number of
pieces up to each character. Ties go the tokenizer's way: pieces are tried by
start, and a later one must be strictly better. A character that no piece
covers costs the lowest score less ten; neighbouring ones are one unknown
token, or one token per byte with byte fallback.

No vocabulary piece continues over the start of a word (a piece may only begin
with the word mark, or consist of marks). Words are therefore counted on their
own, and repeated words are counted once per task.

Defined cases: null, empty and blank texts have no tokens. White space counts
as one blank, as in the tokenizer's normaliser. Repeated rows get equal
counts; other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000


@dataclass
class UnigramCounter:
    """Counts the tokens of texts for pieces and their scores."""

    pieces: dict[str, float]
    byte_fallback: bool = True

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(self.pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word, its mark included."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        covered = [False] * len(word)
        for end, (size, score) in self.automaton.iter(word):
            ending[end].append((size, score))
            if size == 1:
                covered[end] = True
        # Per place: best score, tokens so far, and whether an unknown token ends here.
        best = [(0.0, 0, False)]
        for end, found in enumerate(ending):
            top = None
            for size, score in sorted(found, reverse=True):  # by start: the longest first
                before = best[end + 1 - size]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
            if not covered[end]:
                before = best[end]
                if top is None or before[0] + self.unknown > top[0]:
                    cost = len(word[end].encode()) if self.byte_fallback else int(not before[2])
                    top = (before[0] + self.unknown, before[1] + cost, True)
            best.append(top)
        return best[-1][1]

    def count(self, text: str) -> int:
        total = 0
        known = self.known
        for word in text.split():
            tokens = known.get(word)
            if tokens is None:
                tokens = known[word] = self.word(MARK + word)
            total += tokens
        if len(known) > CACHED_WORDS:
            known.clear()
        return total


def stored_vocabulary(model_path: str) -> dict[str, float]:
    """Pieces and scores of a stored vocabulary.

    Left out are control and byte pieces, and runs of blanks, which no text
    with single blanks can hold.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
                    or MARK in model.id_to_piece(i)[1:])}


def add_token_count(docs: DataFrame, pieces: dict[str, float], name: str = "n_tokens",
                    text: str = "text", byte_fallback: bool = True) -> DataFrame:
    """``docs`` with the number of tokens of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramCounter(shared.value, byte_fallback)
        for texts in batches:
            yield pa.array([counter.count(t.as_py()) for t in pc.fill_null(texts, "")], pa.int64())

    return docs.withColumn(name, tokens(F.col(text)))
