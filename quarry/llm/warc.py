"""Write web captures as WARC archives and assemble them again.

Each capture is a transaction of three records: the request, the response (or, where its
payload is stored already, a revisit record that refers to the stored one) and metadata.
The request and the metadata name the response they belong to in ``WARC-Concurrent-To``.
Reading joins the records of a transaction through that identifier.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ordering import saved

#: Payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1000

RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, http_length long, block binary"
)
#: Bytes of records handed to Spark at a time.
BATCH_BYTES = 8 << 20


def record_id(key: Column, kind: int) -> Column:
    """A URN made from a 64-bit row key, so that the same capture always has the same id.

    It is a version 8 UUID with the key's 16 hexadecimal digits and the record kind.
    """
    digits = F.lpad(F.hex(key.cast("long")), 16, "0")
    return F.lower(
        F.concat(
            F.lit("<urn:uuid:"), F.substring(digits, 1, 8), F.lit("-"), F.substring(digits, 9, 4),
            F.lit(f"-800{kind}-8000-00000000"), F.substring(digits, 13, 4), F.lit(">"),
        )
    )


def row_key(urn: Column) -> Column:
    """The row key in an id of ``record_id``."""
    digits = F.concat(F.substring(urn, 11, 8), F.substring(urn, 20, 4), F.substring(urn, 43, 4))
    high, low = F.conv(F.substring(digits, 1, 8), 16, 10), F.conv(F.substring(digits, 9, 8), 16, 10)
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """A record as bytes; headers with a null value are left out. The writer adds its end."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(F.concat_ws("", F.lit("WARC/1.1\r\n"), *lines, length), "UTF-8"), block)


def write_captures(captures: DataFrame, folder: str, key: str, url: str, payload: str) -> None:
    """Write a transaction for each row of ``captures`` to gzip-compressed archives in ``folder``.

    ``payload`` is text (written in UTF-8) or binary; null is empty. Among rows with equal
    payloads of at least ``LEAST_REVISIT_BYTES`` bytes, the one with the largest key
    becomes the response, and the others revisit it. ``key`` must be a whole number that
    tells the rows apart.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = captures.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("body"))
    digests = captures.select(F.col(key).cast("long").alias("key"), F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    stored = (
        digests.where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("key").alias("first_key"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("stored_digest"), "first_key")
    )
    # Read back from files, its size is known: if it is small, the pages are not shuffled.
    stored = saved(stored, "stored-payloads")
    rows = rows.withColumn("digest", F.sha1("body"))
    rows = rows.join(stored, F.col("digest") == F.col("stored_digest"), "left")
    revisits = F.coalesce(F.col("first_key") != F.col("key"), F.lit(False))
    own, date = record_id(F.col("key"), 0), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    # A header line can't hold a line break.
    target = F.regexp_replace("url", r"[\r\n]+", " ")
    head = F.encode(
        F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
            F.octet_length("body").cast("string"), F.lit("\r\n\r\n"),
        ),
        "UTF-8",
    )
    response = _record(
        {
            "WARC-Type": F.when(revisits, "revisit").otherwise("response"), "WARC-Record-ID": own, "WARC-Date": date,
            "WARC-Target-URI": target, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.when(revisits, record_id(F.col("first_key"), 0)),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(revisits, head).otherwise(F.concat(head, "body")),
    )
    request = _record(
        {
            "WARC-Type": F.lit("request"), "WARC-Record-ID": record_id(F.col("key"), 1), "WARC-Date": date,
            "WARC-Target-URI": target, "WARC-Concurrent-To": own,
            "Content-Type": F.lit("application/http; msgtype=request"),
        },
        F.encode(F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")), "UTF-8"),
    )
    metadata = _record(
        {
            "WARC-Type": F.lit("metadata"), "WARC-Record-ID": record_id(F.col("key"), 2), "WARC-Date": date,
            "WARC-Target-URI": target, "WARC-Concurrent-To": own, "Content-Type": F.lit("application/warc-fields"),
        },
        F.encode(F.concat(F.lit("captureKey: "), F.col("key").cast("string"), F.lit("\r\n")), "UTF-8"),
    )
    # Every record ends in two line breaks, which the text writer puts after each value.
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    transaction = F.concat(request, end, response, end, metadata)
    # Archives are read back whole, so the files are kept near the advisory partition size.
    rows.select(transaction.cast("string").alias("value")).hint("rebalance").write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip"
    ).text(folder)


def _parse(archive: io.BufferedIOBase) -> Iterator[tuple]:
    while line := archive.readline():
        if not line.strip():
            continue
        headers: dict[str, str] = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = archive.read(int(headers.get("content-length", 0)))
        length = None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            for field in head.split(b"\r\n")[1:]:
                name, _, value = field.partition(b":")
                if name.strip().lower() == b"content-length" and value.strip().isdigit():
                    length = int(value)
        digest = headers.get("warc-payload-digest")
        yield (
            headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-concurrent-to"),
            headers.get("warc-refers-to"), headers.get("warc-target-uri"), digest and digest.partition(":")[2], length, block,
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the WARC archives (plain or gzip) in ``folder``.

    ``block`` is the record's payload, without HTTP headers; ``http_length`` is the length
    that they state. Each archive is read by one task and must fit in its memory.
    """
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "payload_digest")]
        + [("http_length", pa.int64()), ("block", pa.binary())]
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                archive = gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
                rows, size = [], 0
                for row in _parse(archive):
                    rows.append(row)
                    size += len(row[-1]) + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    return files.mapInArrow(records, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each capture: structs ``response``, ``request`` and ``metadata``.

    Records meet through their concurrent-to identifier. ``response`` may be a revisit
    record. A capture whose request or metadata is missing has null there; requests and
    metadata without a response are left out. Of several requests, one is kept.
    """
    fields = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    kind = F.when(F.col("type") == "revisit", "response").otherwise(F.col("type"))
    rows = records.select(F.coalesce("concurrent_to", "record_id").alias("capture_id"), kind.alias("kind"), fields.alias("record"))
    parts = [F.first(F.when(F.col("kind") == k, F.col("record")), True).alias(k) for k in ("response", "request", "metadata")]
    return rows.groupBy("capture_id").agg(*parts).where("response is not null")
