"""Archives are written and read back byte for byte, odd rows and oversized payloads included."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from adlens.llm import jobs, warc

LONG = "é<p>\r\n\r\nWARC/1.1\r\n" * 4000
# Made-up pages: copies, null and empty texts, a missing id, a repeated row and odd addresses.
PAGES = [(5, "http://a.example/x y\r\nz", "same"), (2, "http://b.example/é?q=1", "same"), (9, None, LONG),
         (3, "c", LONG), (4, "d", None), (1, "e", ""), (None, "f", "same"), (7, "g", "own"), (8, "h", "twice"),
         (8, "h", "twice")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    rows = [(*p, "kept", 1) for p in PAGES]
    spark.createDataFrame(rows, "page_id long, url string, html string, key string, sha1 int").write.parquet(
        f"{folder}/pages.parquet")
    return folder


def test_every_page_is_listed_with_its_payload_and_first_copy(spark, base):
    got = sorted(map(str, (tuple(r) for r in jobs.archived_pages(spark, base).collect())))
    want = []
    for page, _, html in PAGES:
        copies = [p for p, _, h in PAGES if (h or "") == (html or "") and p is not None]
        again = page != min(copies)
        want.append((page, len((html or "").encode()), digest(html), "revisit" if again else "response",
                     min(copies) if again else None))
    assert got == sorted(map(str, want))


def test_payloads_come_back_in_chunks_with_running_digests(spark, tmp_path):
    rows = spark.createDataFrame(PAGES, "key long, address string, payload string")
    chunks = warc.record_chunks(rows.where("key != 8"), min_revisit_bytes=10, chunk_bytes=1000)
    listed = warc.write_archives(chunks, str(tmp_path), archive_bytes=200)
    assert listed.agg({"records": "sum"}).first()[0] == 7
    read = {}
    for row in warc.read_archives(listed, chunk_bytes=700).orderBy("key", "chunk").collect():
        data = read.get(row.key, b"") + row.data
        assert len(row.data) <= 700 and row.bytes == len(data)
        assert row.digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        read[row.key] = data
        if row.key == "5":
            assert row.address == "http://a.example/x%20y%0D%0Az"
    texts = {str(k): (t or "").encode() for k, _, t in PAGES if k not in (None, 8, 9)}
    assert read == texts | {"9": b""}  # short payloads are never revisits, the long one is stored once


def test_damaged_archives_are_named(spark, tmp_path):
    path = f"{tmp_path}/cut.warc.gz"
    with gzip.open(path, "wb") as out:
        out.write(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="cut.warc.gz: ends inside the record of urn:uuid:1"):
        warc.read_archives(spark.createDataFrame([(path,)], "archive string")).collect()


def test_no_pages_make_no_archives(spark, base):
    none = spark.read.parquet(f"{base}/pages.parquet").where("false").selectExpr("page_id AS key", "url AS address", "html AS payload")
    listed = warc.write_archives(warc.record_chunks(none), f"{base}/none")
    assert listed.count() == 0 and warc.archived_records(listed).count() == 0
