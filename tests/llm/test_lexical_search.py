"""Treap search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from adlens.llm import jobs, lexical_search
from tests.llm.test_corpus_operators import made_up

ITEMS = [(0, "sun moon moon RIVER"), (1, None), (2, "??"), (3, "nowhere"), (4, "Été 12 sun"), (5, made_up(1, 60)),
         (5, "another text with the same id: star"), (None, "field"), (7, "cloud"), (7, "cloud")]


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def rank_all(docs, items, k=20):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_all, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in set(items):
        scored = []
        for doc, own in counts:
            m = 75 + 25 * sum(own.values()) * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text))
            scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scored)[:k], 1) if s < 0]
    return sorted(map(str, rows))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("search"))
    docs = [(i, made_up(i % 150, 5 + i * 7 % 90)) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "été ÉTÉ 12"), (403, made_up(3, 9000)), (None, "sun moon field"), (404, "field"), (404, "field")]
    spark.createDataFrame([(*d, "kept", 3) for d in docs], "doc_id long, text string, terms string, size int").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(*i, "kept") for i in ITEMS], "item_id long, text string, doc_id string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def test_ranks_equal_scoring_everything(spark, base):
    folder, docs = base
    got = sorted(str(tuple(r)) for r in jobs.benchmark_sources(spark, folder).collect())
    assert got == rank_all(docs, ITEMS)


def test_items_in_several_blocks_get_the_same_ranks(spark, base):
    folder, docs = base
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")]
    got = sorted(str(tuple(r)) for r in lexical_search.search_items(*tables, k=7, block_bytes=150, grid_documents=50).collect())
    assert got == rank_all(docs, ITEMS, 7)
    assert lexical_search.search_items(tables[0].where("false"), tables[1]).count() == 0
    assert lexical_search.search_items(tables[0], tables[1].where("false")).count() == 0


@pytest.mark.parametrize("ranges", [1, 5, 256])
def test_best_first_descent_finds_the_best_columns(ranges):
    rng = np.random.default_rng(2)
    grid = np.where(rng.random((37, 300)) < 0.2, rng.integers(1, 5, (37, 300)), 0)
    treap = lexical_search.ImpactTreap.of(*np.nonzero(grid), grid[np.nonzero(grid)])
    for _ in range(20):
        rows, weights = rng.choice(37, 6, replace=False), rng.integers(1, 9, 6)
        score = weights @ grid[rows]
        want = sorted(range(300), key=lambda c: (-score[c], c))[:10]
        found, scores = treap.best(rows, weights, 10, 1, ranges)
        assert found.tolist() == want and scores.tolist() == score[want].tolist()


def test_a_cell_of_the_treap_bounds_all_impacts_below():
    rng = np.random.default_rng(1)
    places = np.unique(rng.integers(0, 60 * 90, 700))
    impacts = rng.integers(1, 1000, len(places))
    treap = lexical_search.ImpactTreap.of(places // 90, places % 90, impacts)
    assert treap.peak[-1] == impacts.max() and treap.quarters.max() <= 15
    for cell in np.flatnonzero(treap.quarters):
        parts = bin(treap.quarters[cell]).count("1")
        assert treap.peak[cell] == treap.peak[treap.first[cell]:treap.first[cell] + parts].max()
