"""Write web pages to WARC archives, and read archives back even where they are damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

ARCHIVE_BYTES = 32 << 20  # an archive is closed after so many (compressed) bytes
_VERSION = re.compile(rb"WARC/\d")
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("archive string, start long, length long, type string, page_id long, url string, payload binary, "
           "payload_bytes long, payload_digest string, refers_to long, problem string")
_ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                    for name, kind in (part.split() for part in _RECORD.split(", "))])


class DamagedRecord(ValueError):
    """A record whose ``end`` is known although its content is damaged; nothing inside it is a record."""

    def __init__(self, problem: str, end: int):
        super().__init__(problem)
        self.end = end


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit (HTTP header only) of an equal payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'unknown' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives under ``path``.

    Of equal payloads the one with the smallest page_id is stored as a response, the
    others as revisits that refer to it (rows that repeat that page_id are responses too,
    and so are payloads without any page_id). A null html is an empty payload, a null url
    is left out. Each record is a gzip member of its own. Spark's writers store the files,
    so any shared file system will do, and a lost task is simply written again.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    first = page.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    rows = page.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                parts.append(build_record(*(v.as_py() for v in values), date))
                size += len(parts[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": [b"".join(parts)]})
                    parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_pydict({"archive": [b"".join(parts)]})

    # A row is a whole archive. The text writer ends it with a NUL, which gzip readers skip as padding.
    rows.mapInArrow(build, "archive binary").select(F.col("archive").cast("string")) \
        .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _member(data: memoryview, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at`` and its end; ValueError if it is damaged or cut off."""
    unpack, out, fed = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and fed < len(data):
            out.append(unpack.decompress(data[fed:fed + 65536]))
            fed = min(fed + 65536, len(data))
    except zlib.error as e:
        raise ValueError(f"damaged gzip member ({e})") from None
    if not unpack.eof:
        raise ValueError("gzip member is cut off")
    return b"".join(out), fed - len(unpack.unused_data)


def _parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at ``at`` and its end; ValueError if a length, an end mark or a digest is wrong."""
    split = data.find(b"\r\n\r\n", at)
    if not re.match(rb"WARC/\d", data[at:at + 6]) or split < 0:
        raise ValueError("no record header")
    lines = data[at:split].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = split + 4 + int(head["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where its length says")
    block = data[split + 4:end]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    kind = head.get("warc-type")
    digest = head.get("warc-payload-digest", "").rpartition(":")[2] or None
    size = len(payload)
    if kind == "revisit":
        stated = re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M)
        payload, size = None, int(stated[1]) if stated else None
    elif digest and head["warc-payload-digest"].startswith("sha1:") and digest != payload_digest(payload):
        raise DamagedRecord("the payload doesn't match its digest", end + 4)

    def number(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", head.get(name, ""))
        return int(found[1]) if found else None

    return {"type": kind, "page_id": number("warc-record-id"), "url": head.get("warc-target-uri"), "payload": payload,
            "payload_bytes": size, "payload_digest": digest, "refers_to": number("warc-refers-to")}, end + 4


def salvage(data: bytes, members: bool = True) -> Iterator[dict]:
    """All sound records of an archive, compressed or plain, and the gaps between them.

    Where a record fails its checks, reading goes on at the next gzip member or version
    line that holds a sound one. What was passed over comes as one row with its place,
    its length and the first ``problem``; sound records have no problem. A gzip member may
    hold many records, sound and damaged; all get the member's place and length. Without
    ``members`` compressed data isn't looked into.
    """
    view, at, bad, problem = memoryview(data), 0, None, None
    while at < len(data):
        try:
            if members and data[at] == 0x1F:
                text, end = _member(view, at)
                rows = list(salvage(text, members=False))
                if all("problem" in row for row in rows):
                    raise DamagedRecord(rows[0]["problem"] if rows else "empty gzip member", end)
            else:
                record, end = _parse(data, at)
                rows = [record]
        except ValueError as e:
            if bad is None:
                rest = re.compile(rb"\0*").match(data, at).end()
                if rest > at:  # padding
                    at = rest
                    continue
                bad, problem = at, str(e)
            if isinstance(e, DamagedRecord):
                at = e.end
                continue
            following = (_START if members else _VERSION).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad is not None:
            yield {"start": bad, "length": at - bad, "problem": problem}
            bad = None
        for row in rows:
            yield {**row, "start": at, "length": end - at}
        at = end
    if bad is not None:
        yield {"start": bad, "length": at - bad, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for every sound record under ``path``, and one with ``problem`` set for every gap.

    Spark reads each archive in one task, so archives should stay well under a GB.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for row in salvage(data.as_py()):
                    if not payloads:
                        row.pop("payload", None)
                    rows.append({"archive": name.as_py(), **row})
                    size += row.get("payload_bytes") or 0
                    if size > ARCHIVE_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, _RECORD)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to. The archives
    stay in a folder of their own under the shared checkpoint folder, and beside them the
    list of all ``records``, in which each quarantined gap has a row with its ``problem``.
    """
    folder = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), f"{folder}/archives")
    read_archives(spark, f"{folder}/archives", payloads=False).drop("payload").write.parquet(f"{folder}/records")
    return spark.read.parquet(f"{folder}/records").where("problem IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
