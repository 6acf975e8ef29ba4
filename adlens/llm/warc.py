"""WARC archives as a table of record chunks.

A record's payload is a run of rows (record, chunk number, bytes), so a payload
of any size passes through a task in pieces of about a megabyte. Each row also
carries the number of payload bytes so far and their SHA-1 digest, which the
last row therefore has for the whole payload.

Writing: every task streams the chunks of its records into compressed archives
of about a gigabyte. Archives get new names, and only those of tasks that ended
well are listed, so a lost executor leaves at worst an unlisted file. Of records
with equal payloads the one with the smallest key holds the payload. The others
become revisit records that refer to it.

Reading: one task per archive, header by header and chunk by chunk.

Defined cases: a null payload is an empty one. Rows without a key are archived
too and read back without one; among equal payloads they come last. Rows that
repeat the smallest key are all stored in full. A row without an address gets
its record's identifier as address, and characters that an address can't hold
are percent-encoded. A damaged archive raises an error that names it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import join_hubs
from adlens.session import fresh_path

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
# Rows of a batch handed back to Spark hold at least this many bytes together.
BATCH_BYTES = 8 << 20
MOST_TASKS = 100_000
URN = "urn:record"
ADDRESS_CHARACTERS = "!#$%&'()*+,-./:;=?@[]_~"

CHUNKS = pa.schema([
    ("archive", pa.string()), ("record_type", pa.string()), ("key", pa.string()), ("address", pa.string()),
    ("refers_to", pa.string()), ("declared_digest", pa.string()), ("declared_bytes", pa.int64()),
    ("chunk", pa.int32()), ("data", pa.binary()), ("bytes", pa.int64()), ("digest", pa.string()),
    ("last", pa.bool_())])
CHUNKS_DDL = ("archive string, record_type string, key string, address string, refers_to string, "
              "declared_digest string, declared_bytes long, chunk int, data binary, bytes long, "
              "digest string, last boolean")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_uri(key: str | None) -> str:
    return URN if key is None else f"{URN}:{quote(key, safe='')}"


def record_key(uri: str | None) -> str | None:
    """The key in a record identifier; those of other writers are keys themselves."""
    if uri is None or uri.strip("<>") == URN:
        return None
    return unquote(uri.strip("<>").removeprefix(f"{URN}:"))


def opened(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record_chunks(records: DataFrame, min_revisit_bytes: int = 0,
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows to archive, chunk by chunk, from ``records`` (key, address, payload).

    Payloads of at least ``min_revisit_bytes`` are stored once.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    whole = records.select("key", F.col("address").cast("string"), payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")})
    first = (whole.where(F.col("bytes") >= min_revisit_bytes).groupBy("sha1")
             .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("times"))
             .where("times > 1 AND first IS NOT NULL").select("sha1", "first"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("key"))
    rows = join_hubs(whole, first, "sha1", "left").select(
        F.col("key").cast("string"), "address", "sha1", "bytes", F.when(again, F.col("first")).cast("string").alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"))
    last = F.when(F.col("payload").isNull() | (F.col("bytes") == 0), 0).otherwise(
        F.floor((F.col("bytes") - 1) / chunk_bytes)).cast("int")
    return (rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))
            .select("key", "address", "sha1", "bytes", "refers_to", "chunk",
                    F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data")))


class ArchiveWriter:
    """One compressed archive; every record is a gzip member of its own."""

    def __init__(self, folder: str, date: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, path = opened(self.path)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)
        self.date, self.records, self.member = date, 0, None

    def start(self, row: dict) -> None:
        self.end()
        uri = record_uri(row["key"])
        revisit = row["refers_to"] is not None
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
        fields = {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<{uri}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": uri if row["address"] is None else quote(row["address"], safe=ADDRESS_CHARACTERS),
            "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(row['sha1']))}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + (0 if revisit else row["bytes"]),
        }
        if revisit:
            fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Refers-To": f"<{record_uri(row['refers_to'])}>"}
        self.member = zlib.compressobj(6, zlib.DEFLATED, 31)
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http
        self.write(head.encode())
        self.records += 1

    def write(self, data: bytes | memoryview) -> None:
        self.out.write(self.member.compress(data))

    def end(self) -> None:
        if self.member:
            self.write(b"\r\n\r\n")
            self.out.write(self.member.flush())
            self.member = None

    def close(self) -> dict:
        self.end()
        size = self.out.tell()
        self.out.close()
        return {"archive": self.path, "records": self.records, "bytes": size}


def write_archives(chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write record chunks to archives in ``folder``; returns the stored list of them.

    The chunks of a record must follow each other, as ``record_chunks`` gives them.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            data = batch.column("data")
            for at, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
                if row["chunk"] == 0:
                    if writer and writer.out.tell() >= archive_bytes:
                        done.append(writer.close())
                        writer = None
                    writer = writer or ArchiveWriter(folder, date)
                    writer.start(row)
                if data[at].is_valid:
                    writer.write(memoryview(data[at].as_buffer()))
        if writer:
            done.append(writer.close())
        schema = pa.schema([("archive", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
        yield pa.RecordBatch.from_pylist(done, schema)

    spark = chunks.sparkSession
    listed = fresh_path(spark, "archives")
    chunks.mapInArrow(write, "archive string, records long, bytes long").write.parquet(listed)
    return spark.read.parquet(listed)


def header_fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Fields up to the next empty line, their names in lower case, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def chunks_of(stream: BinaryIO, archive: str, chunk_bytes: int) -> Iterator[dict]:
    """The rows of an archive's records, one chunk in memory at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{archive}: no record where one should start")
        fields, _ = header_fields(stream)
        left = int(fields["content-length"])
        declared = None
        if fields.get("content-type", "").startswith("application/http") and left:
            http, size = header_fields(stream)
            left -= size
            declared = int(http["content-length"]) if "content-length" in http else None
        row = {"archive": archive, "record_type": fields.get("warc-type"),
               "key": record_key(fields.get("warc-record-id")), "address": fields.get("warc-target-uri"),
               "refers_to": record_key(fields.get("warc-refers-to")), "declared_bytes": declared,
               "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
        digest, read, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"{archive}: ends inside the record of {row['key']}")
            left -= len(data)
            read += len(data)
            digest.update(data)
            yield row | {"chunk": chunk, "data": data, "bytes": read, "digest": base32(digest.digest()),
                         "last": not left}
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The record chunks of every archive listed in column ``archive``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = opened(archive)
                with store.open_input_stream(path, compression=None, buffer_size=CHUNK_BYTES) as source:
                    stream = gzip.GzipFile(fileobj=source) if path.endswith(".gz") else io.BufferedReader(source)
                    rows, size = [], 0
                    for row in chunks_of(stream, archive, chunk_bytes):
                        rows.append(row)
                        size += len(row["data"]) + 200
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    tasks = min(max(1, archives.count()), MOST_TASKS)
    return archives.select("archive").repartitionByRange(tasks, "archive").mapInArrow(read, CHUNKS_DDL)


def archived_records(archives: DataFrame) -> DataFrame:
    """One row per record: key, payload_bytes, payload_digest, record_type, refers_to, address.

    Size and digest of stored payloads are those of the bytes read; a revisit
    record states those of the payload it refers to.
    """
    stored = F.col("record_type") != "revisit"
    return read_archives(archives).where("last").select(
        "key", F.when(stored, F.col("bytes")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type", "refers_to", "address")
