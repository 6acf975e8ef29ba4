"""Repeated passages are found wherever they stand, and only those of the stated length."""

from __future__ import annotations

import numpy as np
import pytest

from adlens.llm import line_dedup
from tests.llm.test_corpus_operators import made_up

PLACES = {
    "a line of its own": "{own}\n{passage}\n{more}",
    "inside a line": "{own} {passage} {more}",
    "at the end of a line": "{own} {passage}\n{more}",
    "a sentence of its own": "{own}. {passage}. {more}",
}


def rare(seed: int, words: int) -> str:
    """Made-up text in which no run of words recurs."""
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, 10**9, words))


@pytest.mark.parametrize("place", PLACES)
@pytest.mark.parametrize("words", [51, 70, 300])
def test_passages_are_caught_in_every_place(spark, place, words):
    texts = {}
    for i in range(12):
        passage = rare(i, words)
        texts[2 * i] = f"{rare(100 + i, 3 * i)} {passage.upper()} {rare(200 + i, 40)}"
        texts[2 * i + 1] = PLACES[place].format(own=rare(300 + i, 17 + i), passage="\n".join(passage.split(" ", 20)), more=rare(400 + i, 60))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in line_dedup.remove_repeats(docs).collect():
        if row.doc_id % 2 == 0:
            assert row.text == texts[row.doc_id] and row.removed == []
        else:
            (start, end), = row.removed
            gone, passage = texts[row.doc_id][start:end].split(), rare(row.doc_id // 2, words).split()
            # A sentence's full stop makes another word of its last one.
            assert gone == passage[:len(gone)] and len(gone) >= words - 1
            assert not set(gone[:words - 1]) & set(row.text.split())


def test_short_repeats_stay_and_repeats_within_a_text_go(spark):
    short, long = rare(1, 49), rare(2, 60)
    rows = [(1, f"{rare(3, 30)} {short} {rare(4, 30)}"), (2, f"{rare(5, 30)} {short} {rare(6, 30)}"),
            (3, f"{long}\n{rare(7, 9)}\n{long}\nend"), (4, "same line here\n" * 200)]
    got = {r.doc_id: r for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[2].text == rows[1][1]
    assert got[3].text == f"{long}\n{rare(7, 9)}\nend"
    assert 3 <= len(got[4].text.split()) < 10


def test_words_repeated_over_and_over_need_few_lines(spark):
    rows = [(0, f"{rare(1, 30)} {'over again ' * 2000}{rare(2, 30)}"), (1, f"{rare(3, 40)} {'over again ' * 1500}{rare(4, 50)}"),
            (2, "again over " * 900)]
    data = np.frombuffer(rows[0][1].encode(), np.uint8)
    words, _, _ = line_dedup.spaced_words(data, np.array([0, len(data)]))
    starts, digests = line_dedup.line_starts(words, np.array([0, len(words)]), 26, 24)
    assert len(starts) < 300 and np.diff(starts).max() < 50 and len(set(digests)) < 20
    left = {r.doc_id: r.text.split() for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, own in ((0, 60), (1, 90), (2, 0)):
        assert sum(word.startswith("w") for word in left[doc]) == own and len(left[doc]) < own + 60


def test_odd_rows_keep_their_texts(spark):
    rows = [(None, made_up(1, 80), "kept"), (1, made_up(1, 80), "kept"), (2, None, "kept"), (3, "", "kept"), (4, " \n", "kept"),
            (5, made_up(5, 90), "kept"), (5, made_up(5, 90), "kept")]
    got = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, place string")).collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.place) for r in got))) == sorted(
        map(str, [(None, "", "kept"), *rows[1:]]))
