"""Conversion of legacy ARC web archives to WARC, and WARC files read back.

An ARC file opens with a version block.  The record lines after it have 5
fields in version 1 and 10 in version 2; the last field declares how many bytes
follow.  WARC wants more than that: record ids, full timestamps, record types
and digests are made from what the ARC record holds.

Archives go through Spark's own readers and writers, so they can lie in any
store that Spark reaches.
"""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1
from io import BytesIO
from itertools import batched
from typing import BinaryIO
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.llm.stash import stash

#: Number of fields in the record lines of each ARC version.
ARC_FIELDS = {b"1": 5, b"2": 10}
_PAYLOAD_SIZE = re.compile(rb"^Content-Length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)


def _open(content: bytes) -> BinaryIO:
    """The archive as a file, unpacked only as far as it is read."""
    return gzip.GzipFile(fileobj=BytesIO(content)) if content[:2] == b"\x1f\x8b" else BytesIO(content)


def parse_arc(content: bytes, damaged: Callable[[str], None] | None = None) -> Iterator[tuple[str, str, str, str, bytes]]:
    """URL, IP address, 14-digit date, content type and block of every record after the version block, one at a time.

    Damage raises ``ValueError``.  If ``damaged`` is given, it gets the message
    instead, and reading goes on at the next line that can open a record.
    """
    file, fields, lost = _open(content), None, False

    def trouble(message: str) -> None:
        if damaged is None:
            raise ValueError(message)
        if not lost:
            damaged(message)

    try:
        while line := file.readline():
            if not line.strip():
                continue
            at, parts = file.tell() - len(line), line.rstrip(b"\r\n").split(b" ")
            first = line.startswith(b"filedesc:")
            if not first and len(parts) != fields or not parts[-1].isdigit() or not parts[min(2, len(parts) - 1)].isdigit():
                trouble(f"ARC record at byte {at} has no valid line of {fields} fields")
                lost = True
                continue
            block = file.read(int(parts[-1]))
            if len(block) < int(parts[-1]):
                lost = False
                trouble(f"ARC record at byte {at} is cut short")
                return
            lost = False
            if not first:
                url, address, date, kind = (x.decode("utf-8", "replace") for x in parts[:4])
                yield url, address, date, kind, block
            elif (version := block.split(b" ", 1)[0]) in ARC_FIELDS:
                fields = ARC_FIELDS[version]
            else:
                trouble(f"ARC version {version[:20]!r} is unknown")
    except (EOFError, OSError, zlib.error) as error:
        lost = False
        trouble(f"the ARC file cannot be unpacked further, it is cut short or damaged: {error}")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing blank line, and payload; a block without a header is all payload."""
    end = block.find(b"\r\n\r\n")
    return (block[: end + 4], block[end + 4 :]) if block.startswith(b"HTTP/") and end >= 0 else (b"", block)


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def record_id(url: str, date: str, block: bytes) -> str:
    """A UUID made from the record, so that every run gives the same one."""
    return f"<urn:uuid:{UUID(bytes=sha1(f'{url} {date} '.encode() + block).digest()[:16], version=5)}>"


def warc_record(url: str, address: str, date: str, block: bytes, original: tuple[str, str] | None) -> bytes:
    """One WARC record; ``original`` has the id and the URL of the record that a revisit refers to."""
    header, payload = split_http(block)
    body = header if original else block
    date = date.ljust(14, "0")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if original else 'response' if header else 'resource'}",
        f"WARC-Record-ID: {record_id(url, date, block)}",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        f"WARC-Target-URI: {url}",
        f"WARC-IP-Address: {address}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(body)}",
        f"Content-Type: {'application/http; msgtype=response' if header else 'application/octet-stream'}",
        f"Content-Length: {len(body)}",
    ]
    if original:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {original[0]}",
            f"WARC-Refers-To-Target-URI: {original[1]}",
        ]
    return "\r\n".join([*lines, "", ""]).encode() + body + b"\r\n\r\n"


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (in lower case) and block of every record, one at a time."""
    file = _open(content)
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {file.tell() - len(version)}")
        lines = iter(lambda: file.readline().decode().rstrip("\r\n"), "")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        yield fields, file.read(int(fields["content-length"]))
        file.read(4)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def _skip(message: str) -> None:
    """Leave a damaged record out."""


def damaged_records(spark: SparkSession, arc_path: str) -> DataFrame:
    """``path`` and ``damage`` of every damaged place in the ARC files below ``arc_path``."""

    def find(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                found: list[str] = []
                for _ in parse_arc(content.as_py(), found.append):
                    pass
                yield pa.record_batch([pa.array([path.as_py()] * len(found), pa.string()), pa.array(found, pa.string())], names=["path", "damage"])

    return spark.read.format("binaryFile").load(arc_path).select("path", "content").mapInArrow(find, "path string, damage string")


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order_header: str, records_per_file: int = 2000) -> None:
    """Write every ARC record below ``arc_path`` as a WARC record below ``warc_path``.

    Of records with equal payloads, the one with the largest number in its HTTP
    header ``order_header`` becomes the response, and the others revisit it.
    Files are compressed as a whole and hold at most ``records_per_file`` records.
    Damaged records are left out; ``damaged_records`` lists them.
    """
    pattern = re.compile(rb"^" + re.escape(order_header.encode()) + rb":\s*(\d+)", re.IGNORECASE | re.MULTILINE)

    def order(header: bytes) -> int:
        found = pattern.search(header)
        return int(found[1]) if found else -1

    def digests(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for url, _, date, _, block in parse_arc(content.as_py(), _skip):
                    header, payload = split_http(block)
                    rows.append((digest(payload), order(header), record_id(url, date.ljust(14, "0"), block), url))
                yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(_DIGEST_TYPES)], names=["digest", "order", "id", "url"])

    archives = _archives(spark, arc_path)
    known = archives.mapInArrow(digests, "digest string, order long, id string, url string")
    latest = known.groupBy("digest").agg(F.max(F.struct("order", "id", "url")).alias("original"), F.count("*").alias("n")).where("n > 1")
    originals = stash(latest.select("digest", "original.id", "original.url"), "originals")

    def records(batches):
        for batch in batches:
            for content in batch.column(0):
                for part in batched(parse_arc(content.as_py(), _skip), 100):
                    yield pa.record_batch(
                        [pa.array([digest(split_http(r[4])[1]) for r in part]), *(pa.array([r[i] for r in part], t) for i, t in ((0, pa.string()), (1, pa.string()), (2, pa.string()), (4, pa.binary())))],
                        names=["digest", "source", "address", "date", "block"],
                    )

    def written(batches):
        for batch in batches:
            out = []
            for url, address, date, block, original, its_url in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
                own = record_id(url, date.ljust(14, "0"), block)
                out.append(warc_record(url, address, date, block, (original, its_url) if original and original != own else None)[:-1])
            yield pa.record_batch([pa.array(out, pa.binary())], names=["record"])

    parsed = archives.mapInArrow(records, "digest string, source string, address string, date string, block binary")
    joined = parsed.join(originals, "digest", "left").select("source", "address", "date", "block", "id", "url")
    # Spark's text writer ends each row with a line feed, which is the last byte of a record.
    lines = joined.mapInArrow(written, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(warc_path)


_DIGEST_TYPES = (pa.string(), pa.int64(), pa.string(), pa.string())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ids, type, URL, date, digest, size of the full payload, HTTP header and payload.

    A revisit has no payload; its size comes from the HTTP header.
    """

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_warc(content.as_py()):
                    header, payload = split_http(block)
                    declared = _PAYLOAD_SIZE.search(header) if fields["warc-type"] == "revisit" else None
                    rows.append(
                        (
                            *(fields.get(x) for x in ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri", "warc-date")),
                            fields["warc-payload-digest"].removeprefix("sha1:"),
                            int(declared[1]) if declared else len(payload),
                            header.decode("latin-1"),
                            payload,
                        )
                    )
                    if len(rows) == 200:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    def batch_of(rows):
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    names = ["record_id", "record_type", "refers_to", "url", "date", "payload_digest", "payload_bytes", "http_header", "payload"]
    types = [*[pa.string()] * 6, pa.int64(), pa.string(), pa.binary()]
    kinds = [*["string"] * 6, "long", "string", "binary"]
    return _archives(spark, path).mapInArrow(parse, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
