"""Write web pages as WARC archives and read archives back.

Spark's text reader and writer handle the files: a record ends with two line
breaks, and every record starts with the version line.  So archives may lie in
any store that Spark reads, and a task holds one record at a time, not a file.
A record larger than the segment size is split; its continuations may land in
other files and are put together by origin identifier when read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.storage import stored

VERSION = b"WARC/1.1\r\n"
#: Rows that a task hands over at once.
_ROWS = 64


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = [payload[i:i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        start = end + 2
        if body[start + size:start + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        parts.append(body[start:start + size])
        at = start + size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return VERSION + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def _records_of(page: dict, chunk_bytes: int, segment_bytes: int) -> Iterator[bytes]:
    payload = page["payload"] or b""
    uri = page["url"] and "".join(page["url"].split())
    about = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "WARC-Payload-Digest": "sha1:" + payload_digest(payload)}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if page["refers_to"] is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{page['record_uri']}>", "WARC-Refers-To": f"<{page['refers_to']}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **about}, head)
        return
    block = head + chunked(payload, chunk_bytes)
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", "WARC-Record-ID": f"<{page['record_uri']}>", **about}, block)
        return
    for n, at in enumerate(range(0, len(block), segment_bytes), 1):
        last = at + segment_bytes >= len(block)
        own = {"WARC-Record-ID": f"<{page['record_uri']}>"} if n == 1 else {
            "WARC-Record-ID": f"<{page['record_uri']}/segment/{n}>", "WARC-Segment-Origin-ID": f"<{page['record_uri']}>"}
        yield _record({"WARC-Type": "continuation" if n > 1 else "response", **own, **about, "WARC-Segment-Number": n,
                       "WARC-Segment-Total-Length": len(block) if last else None}, block[at:at + segment_bytes])


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, chunk_bytes: int = 8192,
                   segment_bytes: int = 1 << 20) -> None:
    """Write a response for each page, or a revisit where another page has the same payload.

    `pages` has `id` (integer), `record_uri`, `url` and `payload` (text or bytes;
    null counts as empty).  Of equal payloads of at least `min_revisit_bytes`, the
    page with the largest id holds the response.  White space in a url is dropped.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    pages = pages.select("id", "record_uri", "url", payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    holders = stored(pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("content")
                     .agg(F.max_by(F.struct("id", "record_uri"), "id").alias("holder"), F.count("*").alias("copies"))
                     .where("copies > 1").select("content", "holder.*")
                     .toDF("content", "holder_id", "holder_uri"), "archive-holders")
    refers = F.when(F.col("id") < F.col("holder_id"), F.col("holder_uri"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(i, _ROWS).to_pylist()
                yield pa.record_batch({"record": pa.array([r for p in rows for r in _records_of(p, chunk_bytes, segment_bytes)], pa.binary())})

    (pages.join(holders, "content", "left").select("record_uri", "url", "payload", refers.alias("refers_to"))
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


_HEADERS = {"record_uri": "warc-record-id", "type": "warc-type", "url": "warc-target-uri", "digest": "warc-payload-digest",
            "refers_to": "warc-refers-to", "origin": "warc-segment-origin-id", "segment": "warc-segment-number",
            "total": "warc-segment-total-length"}


def _parsed(pieces: Iterator[bytes]) -> Iterator[dict]:
    """Records from the text between version lines; a payload may hold such a line itself."""
    held = b""
    for piece in pieces:
        held = held + VERSION + piece if held else piece
        head, _, block = held.partition(b"\r\n\r\n")
        if not block and not head.strip():
            held = b""
            continue
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
        length = int(fields.get("content-length", 0))
        if len(block) < length:
            continue
        held = b""
        found = {name: fields.get(header) for name, header in _HEADERS.items()}
        for uri in ("record_uri", "refers_to", "origin"):
            found[uri] = found[uri] and found[uri].strip("<>")
        yield found | {"block": block[:length]}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, with `block` put together from its segments.

    Segments of one record may lie in different files.  They are ordered by
    segment number; `complete` says whether all are there and have the stated
    total length.  A segment that occurs twice counts once.
    """
    # Compressed files aren't split, so a task sees the lines of a file in order.
    lines = spark.read.option("lineSep", VERSION.decode()).text(path).select(F.col("value").cast("binary"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((n, pa.string()) for n in _HEADERS), ("block", pa.binary()), ("place", pa.string())])
        rows, task = [], TaskContext.get().partitionId()
        for n, record in enumerate(_parsed(x for b in batches for x in b.column(0).to_pylist())):
            rows.append(record | {"place": f"{task}-{n}"})
            if len(rows) == _ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    parsed = lines.mapInArrow(records, ", ".join(f"{n} string" for n in _HEADERS) + ", block binary, place string")
    # Whole records are groups of their own, also where two have the same identifier.
    whole = F.when(F.col("segment").isNull(), F.col("place"))
    number = F.coalesce(F.col("segment").cast("int"), F.lit(1))
    first = {n: F.max(F.when(number == 1, F.col(n))).alias(n) for n in ("type", "url", "digest", "refers_to")}
    grouped = (parsed.groupBy(F.coalesce("origin", "record_uri").alias("record_uri"), whole.alias("whole"))
               .agg(*first.values(), F.max(F.col("total").cast("long")).alias("total"),
                    F.sort_array(F.collect_set(F.struct(number.alias("n"), F.col("block").alias("block")))).alias("segments")))
    block = F.aggregate("segments", F.lit(b""), lambda joined, s: F.concat(joined, s["block"]))
    numbers = F.transform("segments", lambda s: s["n"])
    return (grouped.withColumn("block", block)
            .withColumn("complete", (numbers == F.sequence(F.lit(1), F.size("segments"))) & (
                F.col("whole").isNotNull() | F.coalesce(F.col("total") == F.octet_length("block"), F.lit(False))))
            .drop("whole", "total", "segments"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The payloads of an archive's responses, and its revisits without one.

    Columns: `record_uri`, `type`, `url`, `digest` (as stated), `refers_to`,
    `payload`, and `intact`: whether the record is complete, its framing holds and
    its payload has the stated digest.  A broken record keeps what can be read.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, intact = [], []
            for r in batch.to_pylist():
                head, _, body = (r["block"] or b"").partition(b"\r\n\r\n")
                good = r["complete"]
                if r["type"] != "revisit" and b"transfer-encoding: chunked" in head.lower():
                    try:
                        body = unchunked(body)
                    except ValueError:
                        good = False
                payload = None if r["type"] == "revisit" else body
                stated = (r["digest"] or "").removeprefix("sha1:")
                payloads.append(payload)
                intact.append(good and (payload is None or not stated or payload_digest(payload) == stated))
            columns = [batch.column(n) for n in ("record_uri", "type", "url")]
            digests = pa.array([d and d.removeprefix("sha1:") for d in batch.column("digest").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, digests, batch.column("refers_to"), pa.array(payloads, pa.binary()),
                                              pa.array(intact, pa.bool_())],
                                             names=["record_uri", "type", "url", "digest", "refers_to", "payload", "intact"])

    return read_records(spark, path).select("record_uri", "type", "url", "digest", "refers_to", "block", "complete").mapInArrow(
        decode, "record_uri string, type string, url string, digest string, refers_to string, payload binary, intact boolean")
