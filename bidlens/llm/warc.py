"""WARC archives written and read as tables of payload chunks.

A record is never held whole: its payload travels as rows of one chunk each,
numbered per record, from the table into the archive and from the archive back
into a table.  The reader carries a running SHA-1 from chunk to chunk; the last
chunk of a record has the digest and size of its full payload.

Records with equal payloads are stored once.  The one with the smallest id is a
``response``; the others are ``revisit`` records that name it and hold no
payload.

Archives are written through the file system that their folder's URI names.
Every task writes a file of its own with a new name and reports it; only files
of finished tasks enter the manifest, so a lost or repeated task leaves no
half-written or doubled records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.workspace import materialize, scratch_path, spread

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, chunk_no long, data binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean"
)
RECORD_URI = "urn:page:"


def stored_once(spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Rows to archive: ``page_id, url, payload, payload_bytes, sha1, first_id``.

    ``first_id`` is the smallest ``page_id`` with the same payload when the
    payload has at least ``min_revisit_bytes`` bytes, else the row's own.  A
    null ``html`` is an empty payload.  Only digests that occur more than once are
    looked up.  They are written out first, so Spark knows whether they are few
    enough to broadcast; if not, a payload shared by a large part of the rows is split.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = spread(pages.select("page_id", "url", "html")).select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    first = materialize(
        spark,
        rows.groupBy(F.col("sha1").alias("first_sha1"))
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1).drop("copies"),
        "warc-first",
    )
    joined = rows.join(first, rows["sha1"] == first["first_sha1"], "left").drop("first_sha1")
    size = F.octet_length("payload").cast("long")
    return joined.withColumn("payload_bytes", size).withColumn(
        "first_id", F.when(size >= min_revisit_bytes, F.coalesce("first_id", "page_id")).otherwise(F.col("page_id"))
    )


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per payload chunk, in order; a revisit or empty payload has a single empty chunk."""
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    last = F.greatest(F.ceil(F.octet_length("body") / F.lit(chunk_bytes)), F.lit(1)) - 1
    start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    return (
        records.select("page_id", "url", "payload_bytes", "sha1", body.alias("body"),
                       F.when(revisit, F.col("first_id")).alias("refers_to"), revisit.alias("revisit"))
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select("page_id", "url", "payload_bytes", "sha1", "refers_to", "revisit", "chunk_no",
                F.substring(F.col("body"), start, F.lit(chunk_bytes)).alias("data"))
    )


def _record_head(row: dict, captured_at: str) -> bytes:
    """WARC header and HTTP header of a record, up to its payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    ).encode()
    length = len(http) + (0 if row["revisit"] else row["payload_bytes"])
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if row['revisit'] else 'response'}",
        f"WARC-Record-ID: <{RECORD_URI}{'' if row['page_id'] is None else row['page_id']}>",
        f"WARC-Date: {captured_at}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {length}",
    ]
    if row["url"] is not None:
        fields.append("WARC-Target-URI: " + row["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if row["revisit"]:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: <{RECORD_URI}{row['refers_to']}>")
    return ("\r\n".join(fields) + "\r\n\r\n").encode() + http


def write_archives(
    spark: SparkSession, chunks: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write chunk rows to gzipped WARC files under ``folder``; the stored manifest ``(path, records)``.

    Each record is a gzip member of its own.  Chunks of a record must be
    adjacent and in order within their partition, as :func:`payload_chunks`
    gives them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, out, member, records = posixpath.join(root, f"{uuid.uuid4().hex}.warc.gz"), None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                if row["chunk_no"] == 0:
                    if member is not None:
                        member.write(b"\r\n\r\n")
                        member.close()
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0, filename="")
                    member.write(_record_head(row, captured_at))
                    records += 1
                member.write(row["data"])
        if out is not None:
            member.write(b"\r\n\r\n")
            member.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    return materialize(spark, chunks.mapInArrow(write, "path string, records long"), "warc-manifest")


def _header(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case; empty at the end of the stream."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page_number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").removeprefix(RECORD_URI)
    return int(digits) if digits else None


def record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of :data:`CHUNK_SCHEMA` from one open, decompressed archive, reading ``chunk_bytes`` at a time."""
    while warc := _header(stream):
        http = _header(stream)
        size, revisit = int(http["content-length"]), warc["warc-type"] == "revisit"
        about = (_page_number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
                 _page_number(warc.get("warc-refers-to")))
        if revisit:
            yield (*about, 0, b"", size, warc["warc-payload-digest"].removeprefix("sha1:"), True)
        else:
            digest, done, number = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(chunk_bytes, size - done))
                if not data and done < size:
                    raise EOFError(f"record {about[0]} ends after {done} of {size} bytes")
                digest.update(data)
                done += len(data)
                yield (*about, number, data, done, base64.b32encode(digest.digest()).decode(), done == size)
                number += 1
                if done == size:
                    break
        stream.readline()
        stream.readline()


def read_archives(manifest: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the archives in ``manifest`` as chunk rows (:data:`CHUNK_SCHEMA`), a task per file."""
    names = [x.strip().split()[0] for x in CHUNK_SCHEMA.split(",")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(),
             pa.bool_()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in record_chunks(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[5])
                        if held >= 4 * chunk_bytes or len(rows) >= 5000:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    files = max(1, manifest.count())
    return manifest.select("path").repartition(files).mapInArrow(read, CHUNK_SCHEMA)


def archive_round_trip(
    spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and read them back as chunk rows.

    Every row gives one record, repeated rows included: rows that share both
    the payload and the smallest id are all responses.  A row with a null id
    revisits the smallest id of its payload, if there is one.  Other columns
    are ignored.
    """
    folder = scratch_path(spark, "warc")
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    chunks = payload_chunks(stored_once(spark, pages, min_revisit_bytes), chunk_bytes)
    return read_archives(write_archives(spark, chunks, uri), uri, chunk_bytes)


def record_summary(chunks: DataFrame) -> DataFrame:
    """One row per record from its last chunk: size, digest, type and the record it refers to."""
    return chunks.where("is_last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to", "url",
    )
