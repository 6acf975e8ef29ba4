"""Toxicity scores: scripts, long words, forms of a word, and held-out documents."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.llm import jobs, toxicity

SOUNDS = {"latin": "ka lo mi ru te so na vi".split(), "cyrillic": "ка ло ми ру те со на ви".split()}
CHINESE = "山水风火木石花鸟云月江海天地春秋"
# Invented insults; the last one takes endings, so no single form is frequent.
INSULTS = {"latin": "snarfle", "cyrillic": "щубжык", "chinese": "蠢驴", "forms": "grumboldz"}


def sentence(kind: str, rng: np.random.Generator, size: int = 25) -> str:
    if kind == "chinese":
        return "".join(rng.choice(list(CHINESE), size * 2))
    return " ".join("".join(rng.choice(SOUNDS[kind], 3)) for _ in range(size))


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up documents in three scripts, a quarter of them with an insult, and the scores of later ones."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(960):
        kind = ["latin", "cyrillic", "chinese", "forms"][i % 4]
        base = "latin" if kind == "forms" else kind
        gap = "" if kind == "chinese" else " "
        text = sentence(base, rng)
        toxic = i // 4 % 4 == 0
        for _ in range(2 if toxic else 0):
            ending = "".join(rng.choice(SOUNDS["latin"], 1)) if kind == "forms" else ""
            text += gap + INSULTS[kind] + ending + gap + sentence(base, rng, 4)
        rows.append((i, kind, text, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, kind string, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 640"))
    return model, model.add_score(docs.where("doc_id >= 640"), "found").toPandas()


@pytest.mark.parametrize("kind", ["latin", "cyrillic", "chinese", "forms"])
def test_insults_of_every_script_are_found(scored, kind):
    rows = scored[1].query("kind == @kind")
    assert ((rows["found"] > 0.5) == (rows["toxic"] == 1)).mean() > 0.95


def test_unaccented_letters_of_an_alphabet_differ():
    codes = toxicity.letter_codes()
    for alphabet in ("абвгдежзиклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", "אבגדהוזחטיכלמנסעפצקרשת"):
        assert len({tuple(codes[ord(c)]) for c in alphabet}) == len(alphabet)
    assert tuple(codes[ord("й")]) == tuple(codes[ord("и")])


def test_an_insult_anywhere_in_a_very_long_word_is_whole_in_one_piece():
    letters = "snarfle"
    want = [ord(c) - 96 for c in letters]
    for before in range(80):
        text = "x" * before + letters + "x" * (90 - before)
        codes, starts, words = toxicity.word_stream(np.frombuffer(text.encode("utf-32-le"), np.uint32),
                                                    np.array([0, len(text)]))
        pieces = np.split(codes, starts[1:])
        assert len(pieces) == words[0] and max(map(len, pieces)) <= toxicity.LONGEST + 2
        assert any(list(p[i:i + 7]) == want for p in pieces for i in range(len(p)))


def test_margins_are_those_of_the_two_strongest_words():
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel(rng.normal(size=toxicity.LETTERS ** 4).astype(np.float32), 0.1, np.ones(2), 0.0)
    words = "stone river tree light stone".split()
    each = sorted((model.margins(pa.array([w]))[0, 0] for w in words), reverse=True)
    got = model.margins(pa.array([" ".join(words), None, "", "tree", "12 !"]))
    assert np.allclose(got[0], each[:2], atol=1e-5)
    assert got[1].tolist() == got[2].tolist() == [-1, -1] and got[3, 1] == -1


def test_stored_documents(spark, sf001):
    """Columns of the registered job, and how well it finds held-out toxic documents."""
    got = jobs.toxicity_scores(spark, sf001)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("toxic is not null")
    rows = rows.withColumn("crc", F.crc32(F.col("doc_id").cast("string").cast("binary"))).toPandas()
    assert (rows["held_out"] == (rows["crc"] % 3 == 1)).all()
    assert (rows["predicted"] == (rows["score"] >= 0.7)).all() and rows["score"].between(0, 1).all()
    held = rows[rows["held_out"]]
    assert held.loc[held["toxic"] == 1, "predicted"].mean() > 0.75
    assert held.loc[held["toxic"] == 0, "predicted"].mean() < 0.03
