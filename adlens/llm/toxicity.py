"""Toxicity scores from a subsequence-kernel support vector machine.

The kernel of two strings compares all their subsequences of four letters,
each weighted less the more letters it skips (Lodhi et al., "Text
Classification using String Kernels", JMLR 2002). An insult with gaps or
inserted characters therefore stays close to the plain word. Gaps are limited
to two letters.

Learning goes through Nyström landmarks: strings from the training sentences
whose kernel values, whitened, are the features of a linear support vector
machine. Landmarks and weights then fold into one table with a weight per
subsequence. That gives exactly the machine's decision for any string, and a
text costs ten table look-ups per letter however many landmarks there are.

Labels come for whole documents, but single words make them toxic. Each word of
a labelled sentence is an example. Those tied to the toxic label by a
likelihood-ratio test are the first positive ones; words of toxic documents that
the machine finds close to them, such as inflected forms and compounds, then
join them, and it learns again. Words of clean documents are negative. A
document scores by its two most toxic words, as clean documents may quote one.
How much each of the two counts is learned from the labelled documents.

Before matching, letters lose case and accents, digits that stand for letters
are read as those, signs inside words are dropped, and letters spelled one by
one with blanks between them are joined. Scripts without blanks between words are
read in pairs of neighbouring signs.

Defined cases: null, empty and letterless texts get the score of a text
without any toxic word. Without labels of both kinds every score is the
smoothed share of label 1. Words over 32 letters are read in pieces of 32, each
overlapping the next by half.
Repeated rows get equal scores; other columns pass through untouched.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import char_blocks, labelled_sample, lower_letters, spread
from adlens.session import ensure_checkpoint_dir

LETTERS = 32
GAP_PENALTY = 0.7
# Places of the other three letters of a subsequence, at most two of them skipped over.
SHAPES = [s for s in combinations(range(1, 6), 3)]
LONGEST = 32
STEP = LONGEST // 2
# What a misjudged word costs the support vector machine, times the root of its count.
COST = 3.0
# Words of toxic documents with a higher margin than this join the positive examples.
NEAR = -0.4
NO_WORD = -1.0
SENTENCE_END = r"[.!?]+\s+|[\n。！？]+"
# Signs of scripts that put no blanks between words: kana and Chinese characters.
UNSPACED = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))
DIGITS = dict(zip("013457", "oieast"))


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Per code point two codes; the first is 0 for white space, 1 to 31 for a letter, 255 for a sign to drop.

    a to z are 1 to 26, without accents, and have 255 as their second code. A
    letter of another script is one of 155 pairs, so neighbours in an alphabet differ.
    """
    low = lower_letters()
    table = np.full((len(low), 2), 255, np.uint8)
    for code in np.flatnonzero(low):
        base = unicodedata.normalize("NFD", chr(low[code]))[0]
        if "a" <= base <= "z":
            table[code, 0] = ord(base) - 96
        else:
            table[code] = 27 + ord(base) // 31 % 5, 1 + ord(base) % 31
    for digit, letter in DIGITS.items():
        table[ord(digit), 0] = ord(letter) - 96
    for code in range(len(table)):
        if chr(code).isspace():
            table[code] = 0, 255
    return table


def sign_pairs(unspaced: np.ndarray, codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and text numbers with each run of ``unspaced`` signs written as its pairs of neighbours."""
    before = np.zeros(len(text), bool)
    before[1:] = unspaced[1:] & unspaced[:-1] & (text[1:] == text[:-1])
    after = np.append(before[1:], False)
    copies = np.where(after, 4, np.where(before, 0, 1))  # a blank, both signs, a blank
    source = np.repeat(np.arange(len(text)), copies)
    place = np.arange(len(source)) - np.repeat(np.cumsum(copies) - copies, copies)
    blank = after[source] & (place % 3 == 0)
    codes = codes[source + (place == 2)]
    codes[blank] = 0, 255
    return codes, text[source]


def word_stream(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words as one run of codes, each framed by a 0 on either side.

    Returns the codes, where each word starts (at its leading 0), and how many
    words each text has.
    """
    codes = letter_codes()[chars]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kept = codes[:, 0] != 255
    codes, text, chars = codes[kept], text[kept], chars[kept]
    unspaced = np.zeros(len(chars), bool)
    for low, high in UNSPACED:
        unspaced |= (chars >= low) & (chars <= high)
    if unspaced.any():
        codes, text = sign_pairs(unspaced, codes, text)
    letter = codes[:, 0] > 0
    word = np.cumsum(~letter | (np.diff(text, prepend=-1) != 0))[letter]
    codes, text = codes[letter], text[letter]
    if not len(codes):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sizes = np.diff(np.append(first, len(codes)))
    # Letters spelled out one by one belong to one word.
    single = (sizes == 1) & (np.diff(text[first], prepend=-1) == 0)
    joined = single.copy()
    joined[1:] &= sizes[:-1] == 1
    first = first[~joined]
    sizes = np.diff(np.append(first, len(codes)))
    parts = np.maximum(1, -(-(sizes - STEP) // STEP))
    piece = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    ends = np.repeat(first + sizes, parts)
    first = np.repeat(first, parts) + piece * STEP
    sizes = np.minimum(LONGEST, ends - first)
    number = np.repeat(np.arange(len(first)), sizes)
    both = codes[np.arange(len(number)) + (first - np.cumsum(sizes) + sizes)[number]]
    used = both != 255
    number = np.repeat(number, used.sum(axis=1))
    framed = np.zeros(len(number) + 2 * len(first), np.uint8)
    framed[np.arange(len(number)) + 2 * number + 1] = both[used]
    lengths = np.bincount(number, minlength=len(first)) + 2
    return framed, np.cumsum(lengths) - lengths, np.bincount(text[first], minlength=len(offsets) - 1)


def subsequences(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape: the places where it fits in a word, the subsequences there, their weight."""
    sizes = np.diff(np.append(starts, len(codes)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))  # letters to the word's end
    wide = codes.astype(np.int32)
    fits: dict[int, np.ndarray] = {}
    for shape in SHAPES:
        span = shape[-1]
        if span not in fits:
            fits[span] = np.flatnonzero(left > span)
        at = fits[span]
        found = wide[at]
        for step in shape:
            found = found * LETTERS + wide[at + step]
        yield at, found, GAP_PENALTY ** (span - 3)


def word_sizes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The factor that keeps long words from outweighing short ones in the kernel."""
    return np.sqrt(np.diff(np.append(starts, len(codes))).astype(np.float32))


def kernel_rows(words: list[str]) -> np.ndarray:
    """Each word's weighted subsequences as (word, subsequence, weight) columns."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    codes, starts, pieces = word_stream(chars, np.cumsum([0, *map(len, words)]))
    owner = np.repeat(np.arange(len(words)), pieces)
    scale = word_sizes(codes, starts)
    rows = [np.zeros((3, 0))]
    for at, found, weight in subsequences(codes, starts):
        piece = np.searchsorted(starts, at, "right") - 1
        rows.append(np.stack([owner[piece], found, weight / scale[piece]]))
    return np.concatenate(rows, axis=1)


def kernel(rows: np.ndarray, words: int, landmarks: np.ndarray, marks: int) -> np.ndarray:
    """Kernel values between words and landmarks, both as ``kernel_rows``."""
    # Only the landmarks' own subsequences can match, so only those get a row.
    known, place = np.unique(landmarks[1], return_inverse=True)
    table = np.zeros((len(known), marks), np.float32)
    np.add.at(table, (place, landmarks[0].astype(np.int64)), landmarks[2])
    values = np.zeros((words, marks))
    at = np.minimum(np.searchsorted(known, rows[1]), len(known) - 1)
    shared = np.flatnonzero(known[at] == rows[1])
    shared = shared[np.argsort(rows[0, shared], kind="stable")]
    word = rows[0, shared].astype(np.int64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    each = table[at[shared]] * rows[2, shared, None].astype(np.float32)
    if len(first):
        values[word[first]] = np.add.reduceat(each, first, axis=0)
    return values


def fit_machine(features: np.ndarray, signs: np.ndarray, costs: np.ndarray,
                steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss (Newton steps)."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(steps):
        own = x[active] * costs[active, None]
        w = np.linalg.solve(penalty + own.T @ x[active], own.T @ signs[active])
        now = signs * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """A weight per subsequence, the bias, and the line from a text's two highest margins to log odds."""

    table: np.ndarray
    bias: float
    slopes: np.ndarray
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The machine's decisions for each text's two most toxic words; -1 for a missing word."""
        out = [np.zeros((0, 2))]
        for chars, offsets in char_blocks(texts):
            codes, starts, words = word_stream(chars, offsets)
            best = np.full((len(words), 2), NO_WORD)
            if len(starts):
                sums = np.zeros(len(codes), np.float32)
                for at, found, weight in subsequences(codes, starts):
                    sums[at] += self.table[found] * np.float32(weight)
                each = np.add.reduceat(sums, starts) / word_sizes(codes, starts) + self.bias
                full = np.flatnonzero(words)
                first = (np.cumsum(words) - words)[full]
                best[full, 0] = np.maximum.reduceat(each, first)
                # Take each text's strongest word out once to find the next one.
                text = np.repeat(np.arange(len(words)), words)
                top = np.flatnonzero(each == best[text, 0].astype(each.dtype))
                each[top[np.diff(text[top], prepend=-1) != 0]] = NO_WORD
                best[full, 1] = np.maximum.reduceat(each, first)
            out.append(np.maximum(best, NO_WORD))
        return np.concatenate(out)

    def add_margins(self, docs: DataFrame, name: str, text: str = "text") -> DataFrame:
        """``docs`` with ``margins`` as an array in column ``name``."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = shared.value.margins(texts)
                yield pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * 2, found.ravel())

        return docs.withColumn(name, both(F.col(text)))

    def add_score(self, docs: DataFrame, name: str, text: str = "text") -> DataFrame:
        """``docs`` with the probability of being toxic in column ``name``."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                model = shared.value
                odds = model.margins(texts) @ model.slopes + model.offset
                yield pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))), pa.float64())

        return docs.withColumn(name, score(F.col(text)))


def constant_model(ones: float, rows: float) -> ToxicityModel:
    share = (ones + 0.5) / (rows + 1.0)
    return ToxicityModel(np.zeros(LETTERS ** 4, np.float32), 0.0, np.zeros(2), float(np.log(share / (1 - share))))


def distinct_sentences(rows: DataFrame) -> DataFrame:
    """(doc_id, label, words) of each sentence, without those that nearly equal an earlier one of their label.

    Sentences are nearly equal if they share three of their four lowest hashes
    of neighbouring words. A set phrase alone does not make them so.
    """
    signs = "".join(rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in UNSPACED)
    paired = F.regexp_replace(F.lower("sentence"), f"([{signs}])(?=([{signs}]))", " $1$2 ")
    split = F.filter(F.split(paired, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 1)
    sentences = (rows.select("doc_id", "label", F.posexplode(F.split("text", SENTENCE_END)).alias("place", "sentence"))
                 .select("doc_id", "label", F.struct("doc_id", "place").alias("at"), split.alias("words"))
                 .where(F.size("words") > 0))
    pairs = F.transform(F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, size(words))").alias("b")),
                        lambda p: F.xxhash64(p["a"], p["b"]))
    lowest = F.slice(F.array_sort(F.array_distinct(pairs)), 1, 4)
    keys = F.when(F.size("lowest") < 4, F.array(F.xxhash64("words"))).otherwise(
        F.transform("lowest", lambda h: F.xxhash64(F.array_remove("lowest", h))))
    sentences = sentences.withColumn("lowest", lowest).withColumn("keys", keys).drop("lowest").checkpoint()
    keyed = sentences.select("label", "at", F.explode("keys").alias("key"))
    first = keyed.groupBy("label", "key").agg(F.min("at").alias("first"))
    copies = keyed.join(first, ["label", "key"]).where("at > first").select("at").distinct()
    return sentences.join(copies, "at", "left_anti").select("doc_id", "label", "words")


def unexplained(held: DataFrame, words: list[str], documents: int) -> list[str]:
    """Those of ``words``, strongest first, that do not merely stand beside stronger ones.

    A word that recurs in toxic documents by chance, such as one of their language
    or topic, comes in few of them, and always beside the insults that made them
    toxic. A word is kept if it is in at least a third as many toxic documents as
    the strongest, or if it tells documents toxic that no stronger word does.
    ``held`` has the words of the labelled sample, so few rows are collected.
    """
    if not words:
        return []
    both = held.select("doc_id", "label", F.explode(F.array_intersect("words", F.lit(words))).alias("word"))
    holders: dict[str, dict] = {}
    for row in both.toLocalIterator():
        holders.setdefault(row["word"], {})[row["doc_id"]] = row["label"]
    toxic = {doc for own in holders.values() for doc, label in own.items() if label}
    share = max(1, len(toxic)) / documents
    kept, seen, most = [], set(), sum(holders.get(words[0], {}).values())
    for word in words:
        labels = [label for doc, label in holders.get(word, {}).items() if doc not in seen]
        t, c = sum(labels), len(labels) - sum(labels)
        ratio = 2 * sum(n * math.log(n / ((t + c) * part)) for n, part in ((t, share), (c, 1 - share)) if n)
        new = t > (t + c) * share and ratio > 2 * math.log(len(words)) + 2
        if new or 3 * sum(holders.get(word, {}).values()) >= most:
            kept.append(word)
            seen.update(holders.get(word, {}))
    return kept


def training_words(rows: DataFrame, max_words: int, marks: int = 384) -> tuple[dict[str, int], dict[str, int]]:
    """Words tied to the toxic label or close to such words, and words of clean documents.

    Each word comes with the number of documents that hold it in a sentence of
    their own, so copies add no evidence.
    """
    held = distinct_sentences(rows).groupBy("doc_id", "label").agg(
        F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")).checkpoint()
    counts = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return {}, {}
    words = (held.select("label", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).checkpoint())

    def part(seen: F.Column, share: F.Column) -> F.Column:
        return F.when(seen > 0, seen * F.log(seen / share)).otherwise(0.0)

    every = toxic + clean
    both = F.col("t") + F.col("c")
    ratio = 2 * (part(F.col("t"), both * toxic / every) + part(F.col("c"), both * clean / every))
    # High enough that chance passes about one of all the words tested.
    bound = 2 * math.log(max(2, words.count())) + 2
    tied = (words.where(F.col("t") / toxic > 4 * F.col("c") / clean).withColumn("ratio", ratio)
            .where(F.col("ratio") > bound).orderBy(F.desc("ratio"), "word").limit(max_words // 8))
    others = words.where("c > 0").orderBy(F.desc("c"), "word").limit(max_words // 4).unionByName(
        words.where("c > 0").orderBy(spread("word", "clean"), "word").limit(max_words // 2))
    positive = {r["word"]: r["t"] for r in tied.collect()}
    positive = {w: positive[w] for w in unexplained(held, [*positive], every)}
    negative = {r["word"]: r["c"] for r in others.collect()}
    # Forms of a learned word are each too rare to pass the test, but resemble it.
    leaning = words.where((F.col("t") > 1) & (F.col("t") / toxic > 2 * F.col("c") / clean))
    for _ in range(2 if positive else 0):
        machine = fit_words(positive, {w: n for w, n in negative.items() if w not in positive}, marks)
        close = (machine.add_margins(leaning, "margins", "word").where(F.col("margins")[0] > NEAR)
                 .orderBy(F.desc("t"), "word").limit(max_words // 8).collect())
        positive = {r["word"]: r["t"] for r in close} or positive
    return positive, {w: n for w, n in negative.items() if w not in positive}


def fit_words(tied: dict[str, int], others: dict[str, int], marks: int) -> ToxicityModel:
    """A machine that tells the words ``tied`` to the toxic label from ``others``; its scores are not calibrated."""
    positive, negative = list(tied), list(others)
    words = positive + negative
    # Landmarks: the most frequent toxic words, and clean words spread over the rest.
    half = marks // 2
    chosen = positive[:half] + negative[::max(1, len(negative) // half)][:half]
    landmarks = kernel_rows(chosen)
    values, vectors = np.linalg.eigh(kernel(landmarks, len(chosen), landmarks, len(chosen)))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    blocks = [words[i:i + 1000] for i in range(0, len(words), 1000)]
    features = np.concatenate([kernel(kernel_rows(b), len(b), landmarks, len(chosen)) @ whiten for b in blocks])
    signs = np.where(np.arange(len(words)) < len(positive), 1.0, -1.0)
    costs = COST * np.sqrt(np.array([*tied.values(), *others.values()], float))
    weights, bias = fit_machine(features, signs, costs)
    table = np.zeros(LETTERS ** 4, np.float32)
    np.add.at(table, landmarks[1].astype(np.int64), landmarks[2] * (whiten @ weights)[landmarks[0].astype(np.int64)])
    return ToxicityModel(table, bias, np.array([1.0, 0.0]), 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 8000,
                 max_words: int = 8000, marks: int = 384) -> ToxicityModel:
    """Learn from ``labels`` (doc_id and a 0/1 label) and the sentences of ``docs``.

    About ``max_rows`` labelled documents are used, half of each label where
    there are enough, and at most ``max_words`` distinct words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = labelled_sample(labels, label, max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "text", F.col("label").cast("int").alias("label"), "weight").checkpoint()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return constant_model(toxic, toxic + clean)
    tied, others = training_words(rows, max_words, marks)
    if not tied:
        return constant_model(toxic, toxic + clean)
    model = fit_words(tied, others, marks)
    scored = model.add_margins(rows, "margins").select("label", "weight", "margins").toPandas()
    model.slopes, model.offset = fit_line(np.stack(scored["margins"].to_numpy()),
                                          *(scored[c].to_numpy(float) for c in ("label", "weight")))
    return model


def fit_line(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset from two margins to log odds: a ridge-penalised logistic fit.

    The second margin has the higher penalty, so the strongest word decides
    where it suffices. No slope is negative: a toxic word never lowers a score.
    """
    slopes, offset = logistic(margins, labels, weights, np.array([1e-2, 1e-1]))
    if slopes.min() < 0:
        kept = int(slopes.argmax())
        one, offset = logistic(margins[:, [kept]], labels, weights, np.array([1e-2]))
        slopes = np.zeros(2)
        slopes[kept] = max(0.0, one[0])
    return slopes, offset


def logistic(x: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: np.ndarray) -> tuple[np.ndarray, float]:
    x = np.column_stack([x, np.ones(len(x))])
    weights = weights / weights.mean()
    ridge = np.append(ridge, 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weights * (p - labels)) + ridge * w
        curve = (x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])
