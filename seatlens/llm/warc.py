"""Web archives (WARC): written in parallel, read in byte ranges.

Every record is a gzip member of its own, so an archive can be cut anywhere.  A
reading task looks for the gzip magic in its byte range, accepts a candidate
when it decodes to WARC headers, and owns the records that start in the range,
reading past its end where the last of them does.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.session import stored

MAGIC = b"\x1f\x8b\x08"
GZIP = 31
RANGE_BYTES = 64 << 20
# Members stay under 16 MiB, so their last byte (the top of their size) is 0.
MEMBER_BYTES = (1 << 24) - 1
MAX_BROADCAST_FIRSTS = 200_000
READ_BYTES, FEED_BYTES = 1 << 20, 1 << 14
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of `refers_to` without the payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def members(data: bytes) -> bytes:
    """The record as a gzip member; a very large one goes on in further ones."""
    parts = []
    for start in range(0, len(data), MEMBER_BYTES):
        packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
        parts.append(packer.compress(data[start : start + MEMBER_BYTES]) + packer.flush())
    return b"".join(parts)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record for each row of pages (page_id, url, html, ...) to
    archives in the new folder.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    smallest page_id is a response and the others revisit it.  A null html is
    an empty payload; other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    sizable = rows.where(F.octet_length("html") >= least_bytes)
    firsts = sizable.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    firsts = stored(firsts.where("copies > 1").select(F.col("digest").alias("first_digest"), "first_id"), "first-payloads")
    if firsts.count() <= MAX_BROADCAST_FIRSTS:
        firsts = F.broadcast(firsts)
    again = (F.octet_length("html") >= least_bytes) & (F.col("page_id") > F.col("first_id"))
    linked = rows.join(firsts, rows.digest == firsts.first_digest, "left").select(
        "page_id", "url", "html", F.when(again, F.col("first_id")).alias("refers_to")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [members(record(i, u, h.encode(), r, date)) for i, u, h, r in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([p[:-1] for p in packed], pa.binary())], ["member"])

    # The text writer puts the members' last byte back as the line separator,
    # which leaves plain gzip files on any file system that Spark can write.
    packed = linked.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
    packed.write.option("lineSep", "\x00").text(folder)


class _Archive:
    """Buffered reads of one file."""

    def __init__(self, path: str) -> None:
        system, name = (fs.LocalFileSystem(), re.sub("^file:/*", "/", path)) if path.startswith(("file:", "/")) else fs.FileSystem.from_uri(path)
        self._file, self._data, self._base = system.open_input_file(name), b"", 0

    def at(self, offset: int, size: int) -> bytes:
        """Bytes from offset on; fewer than `size` only at the end of the file."""
        inside = offset - self._base
        if inside < 0 or inside + size > len(self._data):
            self._file.seek(offset)
            self._data, self._base, inside = self._file.read(max(READ_BYTES, size)), offset, 0
        return self._data[inside : inside + size]

    def find_magic(self, offset: int, end: int) -> int:
        """First gzip magic that starts in [offset, end), or -1."""
        while offset < end:
            data = self.at(offset, min(READ_BYTES, end - offset) + len(MAGIC) - 1)
            found = data.find(MAGIC)
            if found >= 0:
                return offset + found if offset + found < end else -1
            offset += max(1, len(data) - len(MAGIC) + 1)
        return -1

    def unpack(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Decoded pieces of the members from offset on, each with the offset
        behind its member once that has ended (else 0)."""
        while self.at(offset, len(MAGIC)) == MAGIC:
            unpacker = zlib.decompressobj(GZIP)
            while not unpacker.eof:
                data = self.at(offset, FEED_BYTES)
                if not data:
                    raise zlib.error("the archive ends inside a record")
                piece = unpacker.decompress(data)
                offset += len(data) - len(unpacker.unused_data)
                yield piece, offset if unpacker.eof else 0


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def read_record(archive: _Archive, offset: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record at offset; None if there is none."""
    data, head, need = bytearray(), None, 0
    try:
        for piece, end in archive.unpack(offset):
            data += piece
            if head is None:
                if not data.startswith(b"WARC/"[: len(data)]):
                    return None
                if (at := data.find(b"\r\n\r\n")) < 0:
                    if end:
                        return None
                    continue
                head = _headers(bytes(data[:at]))
                if "warc-type" not in head or not head.get("content-length", "").isdigit():
                    return None
                start = at + 4
                need = start + int(head["content-length"])
            if end and len(data) >= need:
                return head, bytes(data[start:need]), end
    except zlib.error:
        if head is None:
            return None
        raise
    if head is None:
        return None
    raise ValueError(f"the record at byte {offset} is cut off")


def records_in_range(path: str, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive that start in [start, end)."""
    archive = _Archive(path)
    at = archive.find_magic(start, end)
    while at >= 0:
        found = read_record(archive, at)
        if found:
            yield found[0], found[1]
        at = archive.find_magic(found[2] if found else at + 1, end)


_FIELDS = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]


def _row(head: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, named = head["warc-type"], head.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        size = int(_headers(http).get("content-length") or 0)
        return head.get("warc-record-id"), kind, head.get("warc-target-uri"), head.get("warc-refers-to"), named, size, None
    digest = payload_digest(payload)
    if named and named != digest:
        raise ValueError(f"the payload of {head.get('warc-record-id')} does not match its digest")
    return head.get("warc-record-id"), kind, head.get("warc-target-uri"), None, digest, len(payload), payload


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all archives in the folder, one row each: record_id,
    record_type, target_uri, refers_to, payload_digest, payload_bytes and
    payload (null for revisits, whose size and digest are those of the full
    payload).  A payload that does not match its digest fails the read."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f, pa.int64() if f == "payload_bytes" else pa.binary() if f == "payload" else pa.string()) for f in _FIELDS])
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, size = [], 0
                for head, block in records_in_range(path, start, min(start + range_bytes, length)):
                    rows.append(dict(zip(_FIELDS, _row(head, block), strict=True)))
                    size += len(block)
                    if size >= 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # As many tasks as ranges: Spark would put the short rows into one partition.
    return ranges.repartitionByRange(max(1, ranges.count()), "path", "start").mapInArrow(
        scan,
        "record_id string, record_type string, target_uri string, refers_to string, "
        "payload_digest string, payload_bytes long, payload binary",
    )
