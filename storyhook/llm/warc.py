"""Web archives without repeated payloads.

Only headers (record id, payload digest and size) are shuffled to find out
which record holds a payload and which ones revisit it. The archives are then
written in one pass: a response record carries its payload, a revisit record
carries fresh headers that refer to the response.

Archives are gzip-compressed WARC/1.1 files. Spark's text writer produces
them: the blank line that ends every WARC record is its line separator.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE, REVISIT = "response", "revisit"
BLANK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:record:"
RECORD_SCHEMA = "record_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32, as WARC headers write it."""
    sha1 = F.sha1(payload)
    # Ten hexadecimal digits are 40 bits, that is eight base32 digits.
    digits = [F.lpad(F.conv(F.substring(sha1, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Tell responses from revisits.

    ``headers`` has ``record_id, payload_bytes, payload_digest``. Of records
    with equal payloads the one with the largest id is the response; payloads
    under ``min_bytes`` are always stored. Adds ``record_type`` and
    ``refers_to``.
    """
    key = ["payload_digest", "payload_bytes"]
    originals = headers.where(F.col("payload_bytes") >= min_bytes).groupBy(*key).agg(F.max("record_id").alias("original"))
    revisits = F.col("original").isNotNull() & (F.col("record_id") != F.col("original"))
    return headers.join(originals, key, "left").select(
        "record_id",
        *key,
        F.when(revisits, REVISIT).otherwise(RESPONSE).alias("record_type"),
        F.when(revisits, F.col("original")).alias("refers_to"),
    )


def _record_text(written_at: str) -> Column:
    """One WARC record without its closing blank line."""
    revisit = F.col("record_type") == REVISIT
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(BLANK),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    # A line break inside a URL would end its header.
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    about = F.when(
        revisit,
        F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <{ID_PREFIX}"), F.col("refers_to").cast("string"), F.lit(">\r\n")),
    ).otherwise("")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.col("record_type"),
        F.lit(f"\r\nWARC-Record-ID: <{ID_PREFIX}"),
        F.col("record_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "),
        url,
        F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.lit("\r\n"),
        about,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(BLANK),
        block,
    )


def write_archives(records: DataFrame, path: str, written_at: str, min_bytes: int = 0) -> None:
    """Write ``records`` (``record_id, url, payload``) as deduplicated archives
    into the new folder ``path``. A null payload is stored as an empty one;
    ids must be present and unique, since revisits refer to them. Each task
    writes one archive, so Spark's partition size settings bound its size."""
    full = records.select("record_id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    headers = full.select(
        "record_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
    )
    resolved = full.join(resolve_revisits(headers, min_bytes), "record_id")
    resolved.select(_record_text(written_at).alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[bytes, bytes]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}


def _head(f: io.BufferedIOBase) -> bytes:
    """Lines up to the next blank one; empty at the end of the file."""
    lines = []
    while (line := f.readline()) not in (b"", b"\r\n"):
        lines.append(line)
    return b"".join(lines)


def read_records(f: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed archive, one at a time."""
    record_id = lambda v: int(v.strip(b"<>").removeprefix(ID_PREFIX.encode()))
    while head := _head(f):
        h = _fields(head)
        http, _, payload = f.read(int(h[b"content-length"])).partition(b"\r\n\r\n")
        f.read(len(BLANK))
        kind = h[b"warc-type"].decode()
        stored = kind == RESPONSE
        yield {
            "record_id": record_id(h[b"warc-record-id"]),
            "url": h[b"warc-target-uri"].decode(),
            "record_type": kind,
            "payload_bytes": len(payload) if stored else int(_fields(http)[b"content-length"]),
            "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode() if stored else h[b"warc-payload-digest"].decode().removeprefix("sha1:"),
            "refers_to": None if stored else record_id(h[b"warc-refers-to"]),
            "payload": payload if stored else None,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read archives back, one row per record. Digest and size of a response
    are computed from the payload found in the file; a revisit's come from
    its headers. Without ``payloads`` that column is null."""
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
        )
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for r in read_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    if not payloads:
                        r["payload"] = None
                    rows.append(r)
                    held += len(r["payload"] or b"") + 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA).select(*names)
