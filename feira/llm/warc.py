"""Web archives written and read as a table of chunks, so that no record has to fit in memory.

A record is a series of rows (record, chunk number, data), each with the digest of the payload up to
its end. In the archive a record of several chunks is segmented, as the WARC format provides for
oversized payloads. Archives are gzipped text files whose parts end in an empty line, so Spark's own
reader and writer move them on any file system, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import shared_dir
from feira.sources.tables import table_path

CHUNK_BYTES = 1 << 20
LEAST_REVISIT_BYTES = 1000
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8" + END

CHUNKS = "record string, chunk long, type string, url string, refers_to string, bytes long, sha1 string, last boolean, data binary"


_SCHEMA = pa.schema([("record", pa.string()), ("chunk", pa.int64()), ("type", pa.string()), ("url", pa.string()),
                     ("refers_to", pa.string()), ("bytes", pa.int64()), ("sha1", pa.string()), ("last", pa.bool_()),
                     ("data", pa.binary())])


def _gathered(rows: Iterator[tuple], size: int) -> Iterator[pa.RecordBatch]:
    """Chunk rows in batches of at least ``size`` bytes of data."""
    held, filled = [], 0
    for row in rows:
        held.append(row)
        filled += len(row[-1]) + 200
        if filled >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)
            held, filled = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Cut payloads into chunks; a revisit has one without data."""
    for batch in batches:
        for record, kind, url, refers_to, total, digest, payload in zip(*batch.columns):
            head = [record.as_py(), kind.as_py(), url.as_py(), refers_to.as_py()]
            if head[1] == "revisit":
                yield head[0], 0, *head[1:], total.as_py(), digest.as_py(), True, b""
                continue
            data, running = memoryview(payload.as_buffer()), sha1()
            for chunk, at in enumerate(range(0, max(len(data), 1), size)):
                part = bytes(data[at:at + size])
                running.update(part)
                yield head[0], chunk, *head[1:], at + len(part), running.hexdigest(), at + size >= len(data), part


def _digest_field(hexadecimal: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def _record_text(row: tuple) -> bytes:
    """One archive record; the writer adds the empty line that ends it."""
    record, chunk, kind, url, refers_to, length, digest, last, data = row
    fields = {"WARC-Type": "continuation" if chunk else kind, "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Record-ID": f"<urn:page:{record}>" if not chunk else f"<urn:page:{record}:{chunk + 1}>"}
    if not chunk:
        fields |= {"WARC-Target-URI": url, "Content-Type": "application/http; msgtype=response"}
        data = HTTP.encode() + data
    if last:
        fields |= {"WARC-Payload-Digest": _digest_field(digest), "X-Payload-Length": length}
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    if chunk or not last:
        fields["WARC-Segment-Number"] = chunk + 1
    if chunk:
        fields["WARC-Segment-Origin-ID"] = f"<urn:page:{record}>"
        if last:
            fields["WARC-Segment-Total-Length"] = length + len(HTTP)
    fields["Content-Length"] = len(data)
    return ("WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items()) + END).encode() + data


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([_record_text(row) for row in zip(*(c.to_pylist() for c in batch.columns))],
                                                   pa.binary())], names=["value"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    """Fields and block of each archive record, from the parts between empty lines."""
    end, fields, held, size = END.encode(), None, [], 0
    for batch in batches:
        for part in batch.column(0):
            part = part.as_py()
            if fields is None:
                if not part.strip(b"\r\n"):
                    continue
                lines = part.lstrip(b"\r\n").decode().split("\r\n")
                fields, held, size = dict(line.split(": ", 1) for line in lines[1:]), [], 0
                continue
            held += [part, end]
            size += len(part) + len(end)
            if size >= int(fields["Content-Length"]):       # what is left can only be line ends
                yield fields, b"".join(held)[:int(fields["Content-Length"])]
                fields = None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Chunk rows with digests taken anew from what was read; a damaged payload raises an error."""
    name = lambda field: field and field.removeprefix("<urn:page:").removesuffix(">")
    for fields, data in _blocks(batches):
        kind, chunk = fields["WARC-Type"], int(fields.get("WARC-Segment-Number", 1)) - 1
        if kind != "continuation":
            head = name(fields["WARC-Record-ID"]), kind, fields["WARC-Target-URI"], name(fields.get("WARC-Refers-To"))
            data, running, length = data[len(HTTP):], sha1(), 0
        running.update(data)
        length += len(data)
        digest, last = running.hexdigest(), "WARC-Payload-Digest" in fields
        if kind == "revisit":
            length, digest = int(fields["X-Payload-Length"]), base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
        elif last and fields["WARC-Payload-Digest"] != _digest_field(digest):
            raise ValueError(f"record {head[0]}: the payload does not match its digest")
        yield head[0], chunk, *head[1:], length, digest, last, data


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record per row to new archives below ``path``.

    Of records with equal payloads of at least 1000 bytes the one with the largest id is a
    response, and the others refer to it. A null page is an empty payload. A null id is written as an empty name and never
    referred to; rows that repeat the largest id are all responses.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b"").cast("binary"))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), payload.alias("data"), F.sha1(payload).alias("sha1"),
                        F.octet_length(payload).cast("long").alias("bytes"),
                        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"))
    copies = (rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("sha1", "bytes")
              .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisit = F.coalesce(~F.col("id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    typed = rows.join(copies, ["sha1", "bytes"], "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record"),
        F.when(revisit, "revisit").otherwise("response").alias("type"), "url",
        F.when(revisit, F.col("original").cast("string")).alias("refers_to"), "bytes", "sha1",
        F.when(revisit, F.lit(b"").cast("binary")).otherwise(F.col("data")).alias("data"))
    (typed.mapInArrow(lambda b: _gathered(_cut(b, chunk_bytes), chunk_bytes), CHUNKS)
     .mapInArrow(_texts, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives' chunk table: record, chunk, type, url, refers_to, bytes and sha1 so far, last, data."""
    parts = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    return parts.mapInArrow(lambda b: _gathered(_read(b), CHUNK_BYTES), CHUNKS)


def page_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all fetched pages and list the records that the archives hold."""
    path = shared_dir(spark, f"archives-{uuid.uuid4().hex}")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return (read_archives(spark, path).where("last")
            .select(F.expr("try_cast(record as long)").alias("page_id"), F.col("bytes").alias("payload_bytes"),
                    F.col("sha1").alias("payload_digest"), F.col("type").alias("record_type"),
                    F.col("refers_to").cast("long").alias("refers_to")))
