"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from adlens.llm import decontaminate, language_id, line_dedup, neighbours, packing
from adlens.llm import quality_rules, sharding, simhash_dedup, token_counts, toxicity

SCHEMA = "doc_id long, text string, first string, score double"
WORDS = "sun moon river stone cloud tree bird house road light wind fire snow leaf sand wave hill lake star field".split()


def made_up(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: null, empty, blank, very long and repeated texts, a missing id, clashing columns."""
    long_text = made_up(1, 30_000)
    rows = [(1, made_up(2, 60)), (2, None), (3, ""), (4, " \n\t "), (5, long_text), (6, made_up(2, 60)),
            (7, "éàü ß 日本語 ٣"), (8, made_up(2, 60) + " extra"), (None, made_up(3, 20)), (9, "x"), (9, "x")]
    return spark.createDataFrame([(i, t, "kept", 0.5) for i, t in rows], SCHEMA)


def empty(docs):
    return docs.where("false")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_matches_equal_a_window_by_window_search(spark, odd_docs):
    passage = words_of(made_up(1, 30_000))[500:540]
    texts = [" ".join(passage), "X!", made_up(2, 60).upper(), "", None, "nowhere to be found at all"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    for block_bytes in (10, decontaminate.ITEM_BLOCK_BYTES):
        got = decontaminate.add_matches(odd_docs, items, block_bytes=block_bytes).collect()
        assert len(got) == 11 and got[0]["first"] == "kept"
        for row in got:
            doc, hit, found = words_of(row.text), set(), set()
            for number, text in enumerate(texts):
                item = words_of(text)
                size = min(10, len(item))
                windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
                for i in range(len(doc) - size + 1 if windows else 0):
                    if tuple(doc[i:i + size]) in windows:
                        hit |= set(range(i, i + size))
                        found.add(str(number))
            assert (row.found.n_words, row.found.n_hit) == (len(doc), len(hit))
            assert {m.item_id for m in row.found.matches} == found
    assert decontaminate.add_matches(empty(odd_docs), items).count() == 0
    assert decontaminate.add_matches(odd_docs, empty(items)).where("found.n_hit > 0").count() == 0
    longest = max((m for r in got if r.doc_id == 5 for m in r.found.matches), key=lambda m: m.words)
    assert (longest.doc_word, longest.words) == (500, 40)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    units = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(u.encode(), 42) for u in units]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(odd_docs):
    rows = [(r.doc_id, plain_simhash(r.text)) for r in odd_docs.collect()]
    group = {i: i for i in range(len(rows))}
    for a, b in combinations(range(len(rows)), 2):
        if (rows[a][1] ^ rows[b][1]).bit_count() <= 3:
            old, new = group[b], group[a]
            group = {k: new if v == old else v for k, v in group.items()}
    want = sorted((str(i), f, str(min((rows[k][0] for k in group if group[k] == group[n] and rows[k][0] is not None),
                                      default=None))) for n, (i, f) in enumerate(rows))
    got = simhash_dedup.near_duplicate_groups(odd_docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in got) == want
    kept = simhash_dedup.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(group.values()))
    assert simhash_dedup.near_duplicate_groups(empty(odd_docs)).count() == 0


def test_long_lists_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(5)
    near = {int(sum(1 << int(b) for b in rng.choice(20, rng.integers(0, 5), replace=False))) for _ in range(400)}
    prints = spark.createDataFrame([(p,) for p in near], "fingerprint long")
    edges = [(r.src, r.dst) for r in simhash_dedup.links(prints).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in edges)

    def parts(pairs):
        name = {p: p for p in near}

        def root(p):
            while name[p] != p:
                p = name[p]
            return p
        for a, b in pairs:
            name[max(root(a), root(b))] = min(root(a), root(b))
        return {p: root(p) for p in near}

    assert parts(edges) == parts((a, b) for a, b in combinations(near, 2) if (a ^ b).bit_count() <= 3)


def test_repeated_passages_stay_with_the_first_document(spark):
    passage = made_up(8, 30) + "\n" + made_up(9, 30)
    rows = [(3, f"third\n{passage}\nend"), (1, f"{passage.upper()}"), (2, f"short\n{made_up(8, 30)}"),
            (4, None), (5, ""), (None, passage), (6, "short\nclean")]
    docs = spark.createDataFrame([(i, t, "kept", 0.5) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in line_dedup.remove_repeats(docs).collect()}
    assert got[1].text == passage.upper() and got[3].text == "third\nend" and got[None].text == ""
    assert [tuple(s) for s in got[3].removed] == [(6, 6 + len(passage))]
    assert got[2].text == f"short\n{made_up(8, 30)}"  # 30 words are too few to go
    assert got[4].text is None and got[5].text == "" and got[6].text == "short\nclean"
    assert line_dedup.drop_repeats(docs).count() == 6
    assert line_dedup.remove_repeats(empty(docs)).count() == 0


def test_repeated_passage_runs_on_across_blank_lines(spark):
    passage = "\n\n".join(made_up(seed, 30) for seed in (31, 32, 33))
    rows = [(1, passage), (2, f"own start\n\n{passage}\n \nown end"), (3, f"\n{passage}\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeats(docs).collect()}
    assert got[1].text == passage and got[2].text == "own start\n\n \nown end"
    assert [tuple(s) for s in got[2].removed] == [(11, 11 + len(passage))]
    assert {r.doc_id for r in line_dedup.drop_repeats(docs).collect()} == {1, 2}


def test_shards_are_even_and_edits_move_little(spark, odd_docs):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    got = sharding.place_records(docs, 7, 512).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() < 1.01 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    odd = sharding.place_records(odd_docs, 3).collect()
    assert len(odd) == 11
    assert {(r.size, r.text_crc32) for r in odd if r.doc_id == 7} == {
        (16 + len("éàü ß 日本語 ٣".encode()), zlib.crc32("éàü ß 日本語 ٣".encode()))}
    assert {r.size for r in odd if r.doc_id in (2, 3)} == {16}
    assert sharding.place_records(empty(odd_docs), 3).count() == 0
    records = docs.select(sharding.virtual_slot("doc_id", 512).alias("slot"), (F.octet_length("text") + 16).alias("size"))
    used = sharding.slot_sizes(records, 512)
    one = sharding.edit_map(used, 7)
    grown = sharding.edit_map(used, 8, one).select("slot", F.col("shard").alias("now"), F.col("version").alias("next"))
    both = one.join(grown, "slot").toPandas()
    assert set(both["next"]) == {2} and set(both["now"]) == set(range(8))
    assert (both["now"] != both["shard"]).mean() < 0.2


def test_packing_round_trip(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    cut = packing.pieces(odd_docs, path, capacity=512, keep_ids=True).toPandas()
    ids = {}
    for row in cut.sort_values("start").itertuples():
        if row.doc_id == row.doc_id and row.doc_id != 9:
            ids.setdefault(int(row.doc_id), []).extend(np.frombuffer(row.ids, "<u4").tolist())
        assert row.ids_crc32 == zlib.crc32(row.ids)
    for row in odd_docs.where("doc_id != 9").collect():
        assert ids[row.doc_id] == plain.encode(row.text or "", add_special_tokens=False).ids + [1]
    placed = packing.pack_documents(odd_docs, path, 512).toPandas()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= 512
    assert placed["sequence_id"].nunique() <= placed["length"].sum() / 512 + 2
    assert packing.pack_documents(empty(odd_docs), path).count() == 0


@pytest.mark.parametrize("text", ["It's THE end.", "<|endoftext|> a", "naïve Œuvre Σίσυφος ǅ", "a_b--c 12 ½ x", "İstanbul é"])
def test_fast_word_route_gives_the_tokenizers_ids(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = np.frombuffer(packing.WordTokenizer(path).ids(text.encode()), "<u4").tolist()
    assert got == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("block_bytes", [50, 16_000_000])
def test_new_words_of_a_block_are_encoded_in_one_call(monkeypatch, block_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "BLOCK_BYTES", block_bytes)
    tokenizer, plain, calls = packing.WordTokenizer(path), Tokenizer.from_file(path), []

    class Counted:
        def encode_ordinary(self, text, merges=tokenizer.merges):
            calls.append(text)
            return merges.encode_ordinary(text)

    tokenizer.merges = Counted()
    texts = [made_up(1, 300), None, "", " \n\t ", "It's 日本語,\nit's <|endoftext|>\x0b½ x. ", made_up(2, 300) + "!", "x"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.texts(pa.array(["cut off", *texts]).slice(1))]
    assert got == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert len(calls) <= (len(texts) if block_bytes == 50 else 1)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    sequence, _ = packing.best_fit(lengths, 100, 3, 6000.0, rule=rule)
    for number in set(sequence):
        own = lengths[sequence == number]
        assert own.sum() <= 100 and len(own) <= 3 and ((own ** 2).sum() <= 6000 or len(own) == 1)


def test_token_counts_equal_the_tokenizer(spark, odd_docs):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -3.0, "ba": -3.0, "aba": -5.0, "bb": -4.0, "▁ab": -6.0}
    vocabulary = [("<unk>", 0.0), *pieces.items()]
    counter = token_counts.UnigramCounter(pieces, byte_fallback=False)
    model = Tokenizer(models.Unigram([("<unk>", -3.0), *vocabulary[1:]], unk_id=0, byte_fallback=False))
    rng = np.random.default_rng(3)
    for _ in range(500):
        word = "".join(rng.choice(list("abbac"), rng.integers(1, 9)))
        assert counter.count(word) == len(model.encode("▁" + word).ids), word
    got = {r.doc_id: r.n_tokens for r in token_counts.add_token_count(odd_docs, pieces).collect()}
    assert got[2] == got[3] == got[4] == 0 and got[9] > 0
    assert token_counts.add_token_count(empty(odd_docs), pieces).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))]
    rows = [*enumerate(vectors), (300, vectors[0]), (301, vectors[0]), (302, None), (303, [0.0] * 8),
            (304, [float("nan")] * 8), (305, [None] * 8), (306, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.array([*vectors, vectors[0], vectors[0]])
    hits = []
    for query in range(0, 302, 20):
        score = whole @ whole[query]
        best = sorted((i for i in range(302) if i != query), key=lambda i: (-score[i], i))[:5]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [score[r.vec_id] for r in own])
        hits.append(len(set(best) & {r.vec_id for r in own}) / 5)
    assert np.mean(hits) >= 0.9
    assert neighbours.nearest(empty(table), F.col("vec_id") % 20 == 0).count() == 0


def test_one_very_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 6)) @ rng.normal(size=(6, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 40 == 0, k=10, width=40).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for query, got in found.items():
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.argsort(-score)[:10]
        assert (7 in got) == (7 in best)
        hits.append(len(set(best) & set(got)) / 10)
    assert len(hits) == 50 and np.mean(hits) >= 0.9


def held_out_accuracy(scored, label, cut=0.5):
    rows = scored.where("doc_id >= 300").collect()
    return np.mean([(r.found >= cut) == (r[label] == 1) for r in rows])


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up sentences: every third one shouts, every fourth one holds an invented insult."""
    insults = ["grumbolt", "snarfle", "blecktor"]
    rows = []
    for i in range(400):
        text = made_up(100 + i, 30)
        if i % 4 == 0:
            text += f" {insults[i % 3]} {made_up(900 + i, 2)} {insults[i // 4 % 3]}"
        rows.append((i, text.upper() + "!!!" if i % 3 == 0 else text, int(i % 3 != 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_classifiers_on_held_out_rows(labelled, odd_docs):
    known = labelled.where("doc_id < 300")
    rules = quality_rules.fit_rules(labelled, known, "quality")
    assert held_out_accuracy(rules.add_score(labelled, "found"), "quality") > 0.95
    machine = toxicity.fit_toxicity(labelled, known)
    assert held_out_accuracy(machine.add_score(labelled, "found"), "toxic") > 0.95
    spelled = labelled.limit(1).select(F.explode(F.array(*map(F.lit, [
        "you s n a r f l e", "you snar-fle", "gruumbolt", "sun moon"]))).alias("text"))
    assert [r.found > 0.5 for r in machine.add_score(spelled, "found").collect()] == [True, True, True, False]
    for model in (rules, machine):
        scores = [r.found for r in model.add_score(odd_docs, "found").collect()]
        assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)
        assert model.add_score(empty(odd_docs), "found").count() == 0
    for fit in (lambda d, k: quality_rules.fit_rules(d, k, "quality"), toxicity.fit_toxicity):
        assert fit(labelled, empty(known)).add_score(labelled, "found").where("found = 0.5").count() == 400


def test_set_phrases_are_learned_and_copies_are_not(spark):
    # Made-up sentences: an invented insult always after the same word, and another word in near copies only.
    copied = made_up(70, 40)
    rows = [(i, made_up(2000 + i, 30) + (" total snarfle " + made_up(3000 + i, 5) if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(300)]
    rows += [(300 + i, f"{copied} wimbrock {made_up(71, 9)} {WORDS[i % 20]}", 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_toxicity(docs, docs)
    asked = spark.createDataFrame([("sun moon total snarfle",), ("sun snarfle",), ("sun moon wimbrock",)], "text string")
    scores = [r.found for r in machine.add_score(asked, "found").collect()]
    assert min(scores[:2]) > 0.5 and scores[2] < min(scores[:2])
    strong, _ = toxicity.training_words(docs.withColumnRenamed("toxic", "label"), 8000)
    assert "snarfle" in strong and "wimbrock" not in strong


def test_languages_on_held_out_rows(spark, odd_docs):
    sounds = {"aa": ["kala", "tuuli", "vesi", "maa"], "bb": ["chrz", "szcz", "brzo", "krz"]}  # made-up languages
    rng = np.random.default_rng(4)
    rows = [(i, " ".join("".join(rng.choice(sounds[lang], 2)) for _ in range(20)), lang)
            for i in range(200) for lang in [["aa", "bb"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 150"))
    wrong = model.add_language(docs, "found").where("doc_id >= 150 and found.language != lang").count()
    assert wrong == 0
    got = {r.doc_id: r.found for r in model.add_language(odd_docs, "found").collect()}
    assert [got[i].language for i in (2, 3, 4)] == ["und"] * 3 and all(0 <= f.score <= 1 for f in got.values())
    assert {r.found.language for r in language_id.fit_languages(empty(docs)).add_language(docs, "found").collect()} == {"und"}


def test_text_without_letters_has_no_language_whatever_comes_before():
    model = language_id.LanguageModel(["aa", "bb"], np.ones((language_id.BUCKETS, 2), np.float32), np.array([1.0, 0.0]))
    got = model.predict(pa.array(["abc", "123", "", "abc", " abc", "?"])).to_pylist()
    assert [r["language"] for r in got] == ["aa", "und", "und", "aa", "aa", "und"]
    assert [r["score"] == 0 for r in got] == [False, True, True, False, False, True]
    sizes = [np.diff(offsets).tolist() for _, offsets in language_id.grams(pa.array(["abc", " abc", "1"]))]
    assert sizes == [[3, 3, 0]]
