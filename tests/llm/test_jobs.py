"""The columns that corpus jobs return, against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from adlens.llm import jobs

WORDS = "sun moon river stone cloud tree bird house road light wind fire snow leaf sand wave".split()


def made_up(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


PASSAGE = made_up(1, 14)
TEXTS = {1: f"Before. {PASSAGE.upper()}! After it", 2: None, 3: "", 4: " \n", 5: made_up(2, 400), 6: made_up(2, 400),
         7: "éa 日本語 Rare-words", 8: " ".join(PASSAGE.split()[:9]), 9: made_up(2, 400) + " end", 10: "rare words 7"}
# Item 'b' sorts after 'a10' and 'a9'; 'few' is shorter than a window; the last three have no words.
ITEMS = {"b": PASSAGE, "a9": PASSAGE + " more", "a10": made_up(2, 30), "few": "RARE words", "none": None, "no": "", "no2": "?!"}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*TEXTS.items()], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*ITEMS.items()], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def rows_by_id(found) -> dict:
    rows = [r.asDict() for r in found.collect()]
    assert sorted(r["doc_id"] for r in rows) == sorted(TEXTS)
    return {r.pop("doc_id"): r for r in rows}


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_hits(spark, base):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    want = {}
    for doc, text in TEXTS.items():
        own, hit, items = words(text), set(), set()
        for item, passage in ITEMS.items():
            theirs = words(passage)
            size = min(10, len(theirs))
            windows = [theirs[i:i + size] for i in range(len(theirs) - size + 1)] if theirs else []
            at = [i for i in range(len(own)) if own[i:i + size] in windows]
            hit.update(j for i in at for j in range(i, i + size))
            items |= {item} if at else set()
        want[doc] = {"n_words": len(own), "n_hit": len(hit), "n_items": len(items), "contaminated": bool(hit),
                     "items_sha256": hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()}
    assert {w["n_items"] for w in want.values()} == {0, 1, 2}
    assert rows_by_id(jobs.benchmark_hits(spark, base)) == want


def test_balanced_shards(spark, base):
    found = rows_by_id(jobs.balanced_shards(spark, base))
    for shard in {r["shard"] for r in found.values()}:
        places = sorted(r["slot"] for r in found.values() if r["shard"] == shard)
        assert places == list(range(len(places)))
    for doc, row in found.items():
        data = (TEXTS[doc] or "").encode()
        assert (row["size"], row["law"], row["grown_shard"]) == (len(data) + 16, "bytes", None)
        assert row["text_crc32"] == zlib.crc32(data) and 0 <= row["shard"] < 40


def test_near_duplicates(spark, base):
    prints = {}
    for doc, text in TEXTS.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        bits = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        prints[doc] = sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = rows_by_id(jobs.near_duplicates(spark, base))
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in found.items()} == {
        d: (f"{prints[d]:016x}", group[d]) for d in prints}
    assert group[3] == 2 and group[6] == 5
