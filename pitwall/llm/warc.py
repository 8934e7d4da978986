"""WARC archives of web pages in which repeated payloads are stored once.

The headers of all captures meet on their payload digest; the first capture of a payload becomes the
response record and the others become revisit records that name it. Records are written with new
headers as gzipped WARC 1.1 files by Spark's text writer, whose line separator is the blank line that
ends a record. Reading parses each archive record by record and joins revisits to their responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: Records per archive file at most; readers hold one compressed file in memory.
FILE_RECORDS = 20_000
_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 base32 digits; five hexadecimal digits make four of base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _HEX_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: Column) -> Column:
    name = F.md5(F.concat(F.lit("page:"), page_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def resolve(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """`pages` (page_id, url, html) with payload, payload_bytes, payload_digest, record_type and refers_to.

    A null html is an empty payload. Of captures with equal payloads of at least `least_bytes`, those with
    the lowest page_id are responses and the others revisit it; smaller payloads are all responses, and so
    are payloads that only rows without page_id have.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    captures = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
                .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": _base32_sha1(F.col("payload"))}))
    firsts = (captures.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).filter("copies > 1").drop("copies"))
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    return (captures.join(firsts, ["payload_digest", "payload_bytes"], "left")
            .withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to": F.when(revisit, F.col("first_id"))})
            .drop("first_id"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per row of `pages` under `path`, as gzipped WARC files."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(END))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", _record_id(F.col("refers_to"))),
        line("Page-ID", F.col("page_id").cast("string")),
        line("Refers-To-Page-ID", F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), (F.octet_length("http") + F.octet_length("body")).cast("string"),
        F.lit(END), F.col("http"), F.col("body"))
    (resolve(pages, least_bytes).withColumns({"http": http, "body": body}).select(record.alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive stream."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record should start here: {version[:40]!r}")
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, archive.read(int(headers["Content-Length"]))
        archive.read(len(END))


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _parsed(batches, payloads: bool):
    number = lambda x: None if x is None else int(x)
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for headers, block in records(gzip.open(io.BytesIO(content.as_py()))):
                payload, kind = block.partition(END.encode())[2], headers["WARC-Type"]
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
                rows.append((number(headers.get("Page-ID")), headers.get("WARC-Target-URI"), payload if payloads and kind == "response" else None,
                             len(payload) if kind == "response" else None, digest, kind, number(headers.get("Refers-To-Page-ID"))))
                held += len(payload) * payloads
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record under `path`; revisits take payload_bytes, and payload if asked for, from their response."""
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
             .mapInArrow(lambda batches: _parsed(batches, payloads),
                         "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"))
    found = found if payloads else found.drop("payload")
    revisits = found.filter("record_type = 'revisit'")
    wanted = ["payload", "payload_bytes"] if payloads else ["payload_bytes"]
    originals = (found.filter("record_type = 'response'").join(revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
                 .dropDuplicates(["page_id", "payload_digest"]).select(F.col("page_id").alias("refers_to"), "payload_digest", *wanted))
    resolved = revisits.drop(*wanted).join(originals, ["refers_to", "payload_digest"])
    return found.filter("record_type = 'response'").unionByName(resolved.select(*found.columns))
