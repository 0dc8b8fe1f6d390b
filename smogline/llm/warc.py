"""Web archives (WARC 1.0): writing pages as records and reading them back.

A page whose payload another page already brings is written as a revisit.
Responses are framed in HTTP chunks; a long one is cut into segments, a first
record and its continuations.  Reading groups continuations by the identifier
of the first record, orders them by segment number, verifies their total length
and decodes the chunks.

Archives are written and read by Spark's own sources, so they can lie in any
store that the cluster reaches.  A task reads one archive file at a time.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.llm.common import stored

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
RECORDS_PER_FILE = 2_000
_END = b"\r\n"
_PAGE = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives label payloads: each ten
    hexadecimal digits are eight digits of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, url, html) with ``payload``, its ``digest``, ``copy``, which
    numbers rows of the same id and payload from 1, and ``refers_to``: for a payload of ``least_bytes`` or more that several pages
    have, the largest of their ids; null on that page itself.  A null page is empty."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload")))
    first = pages.groupBy("digest", "page_id").agg(F.count("*").alias("n")).groupBy("digest").agg(F.max("page_id").alias("first"), F.max("n").alias("most"))
    first = stored(first, "payloads")
    again = (F.octet_length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    # A merge join at every size: its cost then grows with the pages.
    planned = pages.join(first.hint("merge"), "digest").withColumn("refers_to", F.when(again, F.col("first"))).drop("first")
    if first.where("most > 1").isEmpty():
        return planned.withColumn("copy", F.lit(1)).drop("most")
    # Only payloads that one page has twice are numbered, which shuffles them again.
    numbered = planned.where("most > 1").withColumn("copy", F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url")))
    return planned.where("most = 1").withColumn("copy", F.lit(1)).unionByName(numbered).drop("most")


def _record(headers: dict, block: bytes) -> bytes:
    lines = [b"WARC/1.0", *[f"{k}: {v}".encode() for k, v in headers.items() if v is not None], b"Content-Length: %d" % len(block)]
    return _END.join(lines) + 2 * _END + block


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, copy: int = 1) -> list[bytes]:
    """The records of one page, without the empty lines between records.  Each
    ``copy`` of a page has its own identifier; others refer to the first."""
    name = f"<{_PAGE}{'' if page_id is None else page_id}:{digest}{'' if copy == 1 else f':copy-{copy}'}>"
    uri = None if url is None else " ".join(url.split())
    common = {"WARC-Target-URI": uri, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        return [_record({"WARC-Type": "revisit", "WARC-Record-ID": name, "WARC-Refers-To": f"<{_PAGE}{refers_to}:{digest}>"} | common, block)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    first = {"WARC-Type": "response", "WARC-Record-ID": name}
    if len(block) <= SEGMENT_BYTES:
        return [_record(first | common, block)]
    cuts = range(0, len(block), SEGMENT_BYTES)
    out = []
    for k, begin in enumerate(cuts, 1):
        own = first | common if k == 1 else {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{k}>", "WARC-Segment-Origin-ID": name}
        own |= {"WARC-Segment-Number": k, "WARC-Segment-Total-Length": len(block) if k == len(cuts) else None}
        out.append(_record(own, block[begin : begin + SEGMENT_BYTES]))
    return out


def write_archives(planned: DataFrame, path: str) -> None:
    """Write planned records as compressed archive files in the folder ``path``."""

    @F.arrow_udf("array<binary>")
    def records(*columns: pa.Array) -> pa.Array:
        return pa.array([page_records(*row) for row in zip(*[c.to_pylist() for c in columns])], pa.list_(pa.binary()))

    rows = planned.select(F.explode(records("page_id", "url", "payload", "digest", "refers_to", "copy")).alias("record"))
    # Records end in two empty lines, which the writer puts between its rows.
    rows.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict, bytes]]:
    """(headers in lower case, block) of each record of an archive file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        version, *lines = data[at:end].decode("utf-8", "replace").lstrip("\r\n").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        begin = end + 4
        at = begin + int(headers["content-length"])
        if at > len(data):
            raise ValueError("the archive ends within a record")
        yield headers, data[begin:at]
        at += 4


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, with chunked framing taken off."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("the body ends within a chunk")
        at = end + 2 + size + 2


_FIELDS = "record_id string, record_type string, refers_to string, digest string, segment int, total_length long, block binary"


def _records(spark: SparkSession, path: str) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in _FIELDS.split(", ")]
        for content in (c for batch in batches for c in batch["content"]):
            rows = []
            for h, block in parse_records(content):
                segment, total = h.get("warc-segment-number"), h.get("warc-segment-total-length")
                digest = h.get("warc-payload-digest")
                rows.append((h.get("warc-segment-origin-id", h["warc-record-id"]), h["warc-type"], h.get("warc-refers-to"), digest and digest.rpartition(":")[2], segment and int(segment), total and int(total), block))
                if len(rows) == 500:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(read, _FIELDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, digest, payload, payload_bytes) of each response and revisit.

    A revisit has no payload of its own, but names its size.  A response whose
    segments are incomplete has a null payload."""
    records = _records(spark, path)
    # A record that was written twice has each segment twice.
    parts = records.where("segment is not null").dropDuplicates(["record_id", "segment"])
    joined = parts.groupBy("record_id").agg(
        F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
        F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"),
        F.max("total_length").alias("total_length"),
        F.max("segment").alias("last"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    blocks = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    whole = (F.size("parts") == F.col("last")) & (F.octet_length(blocks) == F.col("total_length"))
    joined = joined.withColumn("block", F.when(whole, blocks))
    columns = ["record_id", "record_type", "refers_to", "digest", "block"]
    found = records.where("segment is null and record_type in ('response', 'revisit')").select(columns).union(joined.select(columns))

    @F.arrow_udf("binary")
    def body(blocks: pa.Array) -> pa.Array:
        return pa.array([None if b is None else http_payload(b) for b in blocks.to_pylist()], pa.binary())

    revisit = F.col("record_type") == "revisit"
    named = F.regexp_extract(F.col("block").cast("string"), r"(?i)\r\ncontent-length: *(\d+)", 1).cast("long")
    return found.withColumn("payload", body("block")).select(
        "record_id", "record_type", "refers_to", "digest",
        F.when(~revisit, F.col("payload")).alias("payload"),
        F.when(revisit, named).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
    )


def page_of(record_id: Column) -> Column:
    """The page id that a record's identifier carries."""
    return F.regexp_extract(record_id, rf"{_PAGE}(-?\d*):", 1).try_cast("long")
