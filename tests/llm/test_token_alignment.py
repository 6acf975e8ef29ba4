"""Lockstep alignment against a token-by-token one with the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from adlens.llm import jobs, token_alignment
from tests.llm.test_corpus_operators import made_up

TEXTS = [made_up(1, 3000), None, "", " ", "a", "It's  the   end. \n  of\tit \n", "日本語 and ▁ marks", "plain <|endoftext|> </s> text",
         made_up(2, 50), made_up(2, 50), "naïve\x1c!\x1c Œuvre 12 345 --- ½ ...", "x" * 3000, "　 wide  ", "trailing ", "\n \na  b"]


def tokens(text):
    """Ids and byte ranges of both tokenizers, or none where a tokenizer changes the text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_alphabet()
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    parts = [[bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
             [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], []
    found = []
    for own, pieces in zip(ids, parts):
        end, rows = 0, []
        for i, piece in zip(own, pieces):
            rows.append((i, end, end + len(piece)))
            end += len(piece)
        found.append(rows)
    return found


def plain_links(a, b):
    return [(x, y) for x in range(len(a)) for y in range(len(b)) if a[x][1] < b[y][2] and b[y][1] < a[x][2]]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "kept", 7) for i, t in enumerate(TEXTS)] + [(None, "no id", "kept", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int").write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("block_bytes", [100, token_alignment.BLOCK_BYTES])
def test_figures_equal_a_token_by_token_alignment(spark, base, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    texts = {**dict(enumerate(TEXTS)), None: "no id"}
    found = {i: tokens(t) for i, t in texts.items()}
    links = {i: plain_links(*f) for i, f in found.items()}
    count = Counter((found[i][0][x][0], found[i][1][y][0]) for i, own in links.items() for x, y in own)
    highest = {}
    for (_, y), n in count.items():
        highest[y] = max(n, highest.get(y, 0))
    want = {}
    for i, (a, b) in found.items():
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [["|".join(",".join(str(t) for t, s, e in side if low <= s and e <= high) for side in (a, b))]
                  for low, high in zip([0, *cuts], cuts)]
        pairs = [(a[x][0], b[y][0]) for x, y in links[i]]
        written = ";".join(g[0] for g in groups)
        want[i] = (len(a), len(b), len(groups), len(pairs), sum(count[p] == highest[p[1]] for p in pairs),
                   sum(count[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if a else "")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.aligned_tokens(spark, base).collect()}
    assert got == want
    assert sum(w[0] > 0 for w in want.values()) >= 10


def test_links_and_cuts_are_those_of_overlapping_bytes(spark, base):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base}/documents.parquet").where("doc_id IN (5, 8, 10)")
    rows = token_alignment.align_documents(docs, os.path.join(folder, "byte_bpe_50k.json"),
                                           os.path.join(folder, "piece_bpe_32k.model"), keep_links=True).collect()
    for row in rows:
        a, b = tokens(TEXTS[row.doc_id])
        assert [(link.a, link.b) for link in row.links] == plain_links(a, b)
        assert [link.cut for link in row.links if link.cut >= 0] == sorted({e for *_, e in a} & {e for *_, e in b})


def test_no_documents_align_to_none(spark, base):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base}/documents.parquet").where("false")
    assert token_alignment.token_alignment(docs, os.path.join(folder, "byte_bpe_50k.json"),
                                           os.path.join(folder, "piece_bpe_32k.model")).count() == 0
