"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weighted character 1- to 3-grams of the lower-cased
letters, hashed into a fixed number of buckets. The weights are trained with
follow-the-regularised-leader (per-coordinate steps, L1 and L2 penalties), and
the logits are divided by a temperature fitted on rows kept out of training.

Term frequencies are relative to the text's length, so a score is a mean of
per-gram weights. A text is therefore read once, in blocks, however long it is.

Defined cases: a null text, or one without letters, is ``und`` with score 0.
Without any training rows every text is ``und``. Repeated rows get equal
predictions; other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import char_blocks, labelled_sample, lower_letters
from adlens.session import ensure_checkpoint_dir

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Brings mean gram weights to the size of usual logits.
SCALE = 30.0
UNKNOWN = "und"


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block: hashed 1- to 3-grams as rows of three buckets, and row offsets.

    Runs of other characters count as one word gap.
    """
    letters = lower_letters()
    for chars, offsets in char_blocks(texts):
        low = letters[chars]
        keep = low > 0
        gap = np.concatenate([[False], keep])[:len(keep)]
        gap[offsets[:-1][offsets[:-1] < len(low)]] = False  # a text starts without one
        keep |= gap
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        low = low[keep]
        offsets = kept_before[offsets]
        first = np.zeros(len(low), bool)
        first[offsets[:-1][offsets[:-1] < len(low)]] = True
        one = np.concatenate([[0], low[:-1]]).astype(np.uint32)
        one[first] = 0
        two = np.concatenate([[0], one[:-1]]).astype(np.uint32)
        two[first] = 0
        pair = low * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA77)
        rows = np.stack([low * np.uint32(0xC2B2AE3D), pair ^ np.uint32(0x27D4EB2F),
                         (pair + two * np.uint32(0x165667B1)) * np.uint32(0x9E3779B1)], axis=1)
        rows ^= rows >> np.uint32(15)
        rows *= np.uint32(0x2C1B3C6D)
        yield rows >> np.uint32(32 - BUCKET_BITS), offsets


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for rows, offsets in grams(batch.column(0)):
                for start, end in zip(offsets[:-1], offsets[1:]):
                    seen = np.zeros(BUCKETS, bool)
                    seen[rows[start:end].ravel()] = True
                    found[:-1] += seen
                    found[-1] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])],
                                         ["bucket", "texts"])

    table = (docs.select("text").mapInArrow(count, "bucket int, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    found = np.zeros(BUCKETS + 1, np.int64)
    found[table["bucket"].to_numpy(np.int64)] = table["texts"].to_numpy(np.int64)
    return found[:-1], int(found[-1])


@dataclass
class LanguageModel:
    """Languages and, per bucket, their weights (IDF and temperature included)."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for rows, offsets in grams(texts):
            sizes = np.diff(offsets)
            sums = np.zeros((len(sizes), len(self.languages)), np.float64)
            full = np.flatnonzero(sizes)
            if len(full) and self.languages:
                each = self.weights[rows[:, 0]] + self.weights[rows[:, 1]] + self.weights[rows[:, 2]]
                sums[full] = np.add.reduceat(each, offsets[:-1][full], axis=0, dtype=np.float64)
                sums[full] /= sizes[full, None]
                chances = softmax(sums + self.bias)
                best = chances.argmax(axis=1)
                names += [self.languages[b] if n else UNKNOWN for b, n in zip(best, sizes)]
                scores.append(np.where(sizes > 0, chances.max(axis=1), 0.0))
            else:
                names += [UNKNOWN] * len(sizes)
                scores.append(np.zeros(len(sizes)))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))],
            ["language", "score"])

    def add_language(self, docs: DataFrame, name: str, text: str = "text") -> DataFrame:
        """``docs`` with a struct column ``name`` of (language, score)."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("language string, score double")
        def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield shared.value.predict(texts)

        return docs.withColumn(name, language.asNondeterministic()(F.col(text)))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_regularised_leader(
        rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 4,
        alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights (buckets + 1, classes) learned from (buckets, values, class) rows; the last is the bias."""
    z = np.zeros((BUCKETS + 1, classes))
    n = np.zeros_like(z)

    def weights(at: np.ndarray) -> np.ndarray:
        zs, ns = z[at], n[at]
        penalty = np.where(at == BUCKETS, 0.0, l1)[:, None]
        w = -(zs - np.sign(zs) * penalty) / ((beta + np.sqrt(ns)) / alpha + l2)
        return np.where(np.abs(zs) > penalty, w, 0.0)

    rng = np.random.default_rng(7)
    for _ in range(passes):
        for row in rng.permutation(len(rows)):
            buckets, values, answer = rows[row]
            at = np.append(buckets, BUCKETS)
            x = np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[answer] -= 1.0
            gradient = x[:, None] * error
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(np.arange(BUCKETS + 1))


def fit_temperature(logits: np.ndarray, answers: np.ndarray) -> float:
    """The temperature with the least log loss; 1 without rows."""
    if not len(logits):
        return 1.0
    tried = np.geomspace(0.1, 10.0, 81)
    loss = [-np.log(softmax(logits / t)[np.arange(len(answers)), answers] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_languages(docs: DataFrame, max_rows: int = 4000) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; those without text or language are left out.

    Document frequencies cover every row. The weights come from about
    ``max_rows`` whole texts, shared evenly between the languages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    frequencies, texts = document_frequencies(docs)
    idf = np.log((1.0 + texts) / (1.0 + frequencies)) + 1.0
    drawn = labelled_sample(docs, "lang", max_rows).select("doc_id", "label")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows, offsets in grams(batch.column(1)):
                buckets, shares = [], []
                for start, end in zip(offsets[:-1], offsets[1:]):
                    found, counts = np.unique(rows[start:end], return_counts=True)
                    buckets.append(found.astype(np.int32))
                    shares.append((counts / max(1, end - start)).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(buckets)), pa.array(buckets, pa.list_(pa.int32())),
                     pa.array(shares, pa.list_(pa.float32()))], ["label", "buckets", "shares"])
                at += len(buckets)

    table: pd.DataFrame = (
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text")
        .mapInArrow(features, "label string, buckets array<int>, shares array<float>").toPandas())
    table = table[table["buckets"].map(len) > 0]
    languages = sorted(table["label"].unique())
    rows = [(b, s * idf[b] * (SCALE / 3), languages.index(label))
            for label, b, s in zip(table["label"], table["buckets"], table["shares"])]
    kept_out, training = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    if len(languages) < 2 or not training:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages)), np.float32),
                             np.zeros(len(languages)))
    learned = follow_the_regularised_leader(training, len(languages))
    logits = np.array([x @ learned[b] + learned[-1] for b, x, _ in kept_out])
    temperature = fit_temperature(logits, np.array([answer for _, _, answer in kept_out]))
    weights = learned[:-1] * idf[:, None] * (SCALE / 3 / temperature)
    return LanguageModel(languages, weights.astype(np.float32), learned[-1] / temperature)
