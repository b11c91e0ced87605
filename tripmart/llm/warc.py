"""Web archives (WARC 1.1): writing pages as records, and reading them back whole.

Long records are cut into segments: a first one and continuation records that name it as their
origin. Reading groups them by that origin, puts them in order, checks the total length and undoes the chunked
transfer coding of the HTTP response. A page whose content an earlier page already has is
written as a revisit that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import map_batches

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_URL_SAFE = "%/:=&?~#+!$,;'@()*[]"
_BATCH_BYTES = 8_000_000
_PAGES_SCHEMA = (
    "page_id long, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long, complete boolean"
)
_SEGMENTS_SCHEMA = "origin string, number int, total long, payload_digest string, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{digest}>"


def page_of(record: str) -> int | None:
    number = record.split(":")[2]
    return int(number) if number else None


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """A record without the blank lines that end it."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode() + block


def chunked(payload: bytes, chunk_bytes: int = 8192) -> bytes:
    """The payload in chunked transfer coding."""
    parts = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; ValueError if it is cut off."""
    parts, place = [], 0
    while True:
        line_end = body.index(b"\r\n", place)
        size = int(body[place:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        place = line_end + 2 + size + 2
        if place > len(body):
            raise ValueError("chunk is cut off")
        parts.append(body[line_end + 2 : place - 2])


def page_records(
    page_id: int | None, url: str | None, payload: bytes, first_page: int | None, written: str, segment_bytes: int
) -> list[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    digest = payload_digest(payload)
    own = record_id(page_id, digest)
    headers = {
        "WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": written,
        "WARC-Target-URI": None if url is None else quote(url, safe=_URL_SAFE),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
    }
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first_page is not None:
        headers |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(first_page, digest)}
        return [_record(headers, answer + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = answer + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(segments) == 1:
        return [_record(headers, block)]
    records = [_record(headers | {"WARC-Segment-Number": 1}, segments[0])]
    for number, segment in enumerate(segments[1:], 2):
        total = len(block) if number == len(segments) else None
        headers = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{number}>", "WARC-Date": written,
            "WARC-Segment-Number": number, "WARC-Segment-Origin-ID": own, "WARC-Segment-Total-Length": total,
        }
        records.append(_record(headers, segment))
    return records


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 32_768, records_per_file: int = 20_000) -> None:
    """Write a record for every page to gzip-compressed archives in a new folder.

    ``pages`` needs page_id, url and html. Of pages with the same html, that with the smallest page_id is
    the response and the others revisit it; null html counts as empty. Spark writes the files, so
    the folder can be in any store that it reaches.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Which pages revisit which is found without their content, which then moves once, evenly by page.
    digests = pages.select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id > first_page").select("page_id", "digest", "first_page").distinct()
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records: list[bytes] = []
            size = 0
            for page_id, url, html, first in zip(*(batch.column(i) for i in range(4))):
                own = page_records(page_id.as_py(), url.as_py(), html.as_py().encode(), first.as_py(), written, segment_bytes)
                records += own
                size += sum(map(len, own))
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
                    records, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = map_batches(
        pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "first_page"), run, "record binary"
    )
    (
        records.select(F.col("record").cast("string"))
        .write.option("lineSep", _END.decode()).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an archive, compressed or not, read in one pass."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the archive ends within a record")
        yield headers, block


def _http(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(_END)
    fields = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _response(origin: str, digest: str, block: bytes | None) -> tuple:
    """A row of a response; without payload if segments lack or the content doesn't match its digest."""
    payload = None
    if block is not None:
        headers, payload = _http(block)
        try:
            payload = unchunked(payload) if headers.get("transfer-encoding") == "chunked" else payload
        except ValueError:
            payload = None
    if payload is None or payload_digest(payload) != digest:
        return page_of(origin), "response", None, None, digest, None, False
    return page_of(origin), "response", payload, len(payload), digest, None, True


def _batches(rows: Iterator[tuple], schema: str, binary: int) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    names, types = zip(*(part.split() for part in schema.split(", ")))
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[binary] or b"") + 100
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*held), types)], list(names))
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*held), types)], list(names))


def _whole_rows(content: bytes) -> Iterator[tuple]:
    for headers, block in read_records(content):
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if headers["warc-type"] == "revisit":
            length = int(_http(block)[0]["content-length"])
            yield page_of(headers["warc-record-id"]), "revisit", None, length, digest, page_of(headers["warc-refers-to"]), True
        elif headers["warc-type"] == "response" and "warc-segment-number" not in headers:
            yield _response(headers["warc-record-id"], digest, block)


def _segment_rows(content: bytes) -> Iterator[tuple]:
    for headers, block in read_records(content):
        if "warc-segment-number" in headers:
            total = headers.get("warc-segment-total-length")
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
            origin = headers.get("warc-segment-origin-id", headers["warc-record-id"])
            yield origin, int(headers["warc-segment-number"]), total and int(total), digest, block


def joined_segments(numbers: list[int], blocks: list[bytes], total: int | None) -> bytes | None:
    """The whole block, or null if a segment or the end lacks or the length differs from the total."""
    by_number = dict(zip(numbers, blocks))
    if total is None or sorted(by_number) != list(range(1, len(by_number) + 1)):
        return None
    block = b"".join(by_number[number] for number in sorted(by_number))
    return block if len(block) == total else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of a folder's archives.

    Returns page_id, record_type (response or revisit), payload (null for revisits), payload_bytes,
    payload_digest (bare base32 SHA-1), refers_to (the page a revisit refers to) and complete. A response
    that lacks a segment or doesn't match its length or digest has no payload and is not complete.
    Pages written more than once are returned as often. Segments meet by record, so a task holds one
    record's content at a time.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _batches(_whole_rows(content.as_py()), _PAGES_SCHEMA, 2)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _batches(_segment_rows(content.as_py()), _SEGMENTS_SCHEMA, 4)

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                _response(row["origin"], row["digest"], joined_segments([s["number"] for s in row["segments"]], [s["block"] for s in row["segments"]], row["total"]))
                for row in batch.to_pylist()
                for _ in range(sum(s["number"] == 1 for s in row["segments"]) or 1)
            )
            yield from _batches(rows, _PAGES_SCHEMA, 2)

    by_origin = (
        map_batches(files, segments, _SEGMENTS_SCHEMA)
        .groupBy("origin")
        .agg(F.max("total").alias("total"), F.max("payload_digest").alias("digest"), F.collect_list(F.struct("number", "block")).alias("segments"))
    )
    return map_batches(files, whole, _PAGES_SCHEMA).unionByName(map_batches(by_origin, reassemble, _PAGES_SCHEMA))
