"""Web archives without repeated payloads.

Page headers are shuffled by payload digest to find, for each repeated payload,
its original response; every later page becomes a revisit record that refers to
it. Archives are written by Spark's own text writer: the end of a WARC record
serves as its line separator, so no page passes through Python on the way out.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxedges.session import Workspace, ship_code

RECORD_END = "\r\n\r\n"
RECORD_URN = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NULL_KEY = -(1 << 63)


def resolve_revisits(headers: DataFrame, ws: Workspace, min_bytes: int = 100) -> DataFrame:
    """``headers`` (page_id, payload_digest, payload_bytes) with ``refers_to``.

    Of the pages that share a payload of at least ``min_bytes``, the one with the
    smallest page_id is the response and has a null ``refers_to``; the others name
    it. Rows that repeat that page_id are responses too. A null page_id is never
    an original if another page has the payload.
    """
    # Written before the join, so that Spark can split the headers of a very common payload.
    first = ws.write(headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                     .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
                     .where("pages > 1").drop("pages"), "originals")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return headers.join(first, "payload_digest", "left").withColumn("refers_to", refers).drop("original")


def write_archives(pages: DataFrame, path: str, archive_mb: int = 32, min_bytes: int = 100,
                   date: dt.datetime | None = None, ws: Workspace | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC 1.1 files of about ``archive_mb`` below ``path``.

    A null html counts as an empty payload, a null url as an empty one. ``path``
    must not exist yet; it is a folder that Spark can write, on shared storage.
    """
    ws = ws or Workspace(pages.sparkSession)
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("html")).withColumns({
        "payload_digest": F.sha2(F.col("html").cast("binary"), 256), "id_key": F.coalesce("page_id", F.lit(NULL_KEY))})
    headers = ws.write(rows.select("id_key", "page_id", "payload_digest", F.octet_length("html").cast("long")
                                   .alias("payload_bytes")), "page_headers")
    total = headers.agg(F.sum("payload_bytes")).first()[0] or 0
    files = 1 + total // (archive_mb * 1_000_000)
    resolved = (resolve_revisits(headers, ws, min_bytes).select("id_key", "payload_digest", "refers_to")
                .dropDuplicates(["id_key", "payload_digest"]))
    joined = rows.repartition(files, "id_key", "payload_digest").join(resolved, ["id_key", "payload_digest"])

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("html").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(f"<{RECORD_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.lit(stamp)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]+", "%20")),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.lit(f"<{RECORD_URN}"), F.col("refers_to").cast("string"), F.lit(">")),
                                 line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"))
    (joined.withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of each record of one uncompressed WARC stream."""
    while first := stream.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the gzipped or plain archives below ``path``.

    Columns: page_id, url, record_type, payload_bytes, payload_digest, refers_to,
    payload. Digest and length of a response are taken from the payload itself,
    not from its headers; a revisit takes the length of the response it refers to.
    ``payload`` is null unless asked for, and for revisits. Archives of other writers name records in
    their own ways; then page_id is null.
    """
    ship_code(spark)
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix(RECORD_URN)
        return int(number) if re.fullmatch(r"-?[0-9]{1,19}", number) else None

    def rows_of(content: bytes):
        stream = io.BytesIO(content)
        if content[:2] == b"\x1f\x8b":
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
        for headers, block in parse_records(stream):
            kind = headers["warc-type"]
            if kind not in ("response", "revisit"):
                continue
            _, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            own = kind == "response"
            digest = hashlib.sha256(payload).hexdigest() if own else headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
            yield (page(headers.get("warc-record-id")), headers.get("warc-target-uri"), kind, len(payload) if own else None,
                   digest, page(headers.get("warc-refers-to")), payload if own and payloads else None)

    def work(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in rows_of(content.as_py()):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    records = files.mapInArrow(work, "page_id long, url string, record_type string, payload_bytes long, "
                                     "payload_digest string, refers_to long, payload binary")
    return records


def restore_revisits(records: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """``read_archives`` rows, each revisit with the payload length (and payload) of its original response."""
    ws = ws or Workspace(records.sparkSession)
    named = records.where("refers_to is not null").select("refers_to", "payload_digest").distinct()
    # Written before the join, so that Spark can split the revisits of a very common page.
    original = ws.write(records.where("record_type = 'response' and page_id is not null")
                .select(F.col("page_id").alias("refers_to"), F.col("payload_digest"),
                        F.col("payload_bytes").alias("original_bytes"), F.col("payload").alias("original"))
                .join(named, ["refers_to", "payload_digest"], "left_semi").dropDuplicates(["refers_to", "payload_digest"]), "revisited")
    return (records.join(original, ["refers_to", "payload_digest"], "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes"))
            .withColumn("payload", F.coalesce("payload", "original")).select(records.columns))
