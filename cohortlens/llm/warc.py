"""Web archives: WARC records packed in ZIP files that are read in place.

An archive is a ZIP file with a WARC file (``archive/data.warc.gz``) and its index
(``indexes/index.cdxj``).  Both are stored, not compressed, by the ZIP file; every
record is a gzip member of its own.  So a record can be read from the archive by
position alone: the reader parses the central directory at the end of the file,
also that of ZIP64 archives, finds where the members lie, reads the index, and then
only the byte ranges of the records.  Nothing is extracted.

Pages with the same content are written once: the page with the largest id holds
the content as a ``response``, the others are ``revisit`` records that refer to it.
Pages are never gathered by content; a page only learns the largest id that has its
digest.

Writing runs in the tasks that hold the pages.  An archive is kept in memory until
it has ``ARCHIVE_BYTES``, then written under a name of its own; only archives of
tasks that succeeded are listed, so a repeated task leaves files but no records.
Reading deals out ranges of about ``RANGE_BYTES``, so a huge archive is read by many
tasks.  Files are opened by Arrow's file systems: local paths, or addresses such as
``s3://`` and ``hdfs://``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.llm.common import broadcast_if_small, saved, utf8

ARCHIVE_BYTES, RANGE_BYTES = 1 << 24, 1 << 22
WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "<urn:page:{}>"
RECORDS = pa.schema([*[(c, pa.string()) for c in ("record_id", "url", "record_type", "refers_to", "payload_digest")],
                     ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def open_location(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path on it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


# Records

def digest_of(payload: bytes) -> str:
    """The SHA-1 of some bytes in base32, as WARC files give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "".join([first, "\r\n", *[f"{k}: {v}\r\n" for k, v in fields.items() if v is not None], "\r\n"]).encode()


def write_record(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One record as a gzip member.  With ``refers_to`` it keeps the content's length and digest, not the content."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    # A line break would end the header.
    target = None if url is None else re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url)
    head = _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": "sha1:" + digest_of(payload),
        "WARC-Profile": None if refers_to is None else SAME_CONTENT, "WARC-Refers-To": refers_to,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode(errors="replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _unzipped(members: bytes) -> Iterator[bytes]:
    while members:
        if not members.startswith(b"\x1f\x8b"):
            yield members
            return
        unzip = zlib.decompressobj(31)
        yield unzip.decompress(members)
        if not unzip.eof:
            raise ValueError("a record of the archive is cut off")
        members = unzip.unused_data


def read_records(members: bytes) -> Iterator[dict]:
    """The responses and revisits in a part of a WARC file that holds whole records."""
    for raw in _unzipped(members):
        while raw.startswith(b"WARC/"):
            head, _, rest = raw.partition(b"\r\n\r\n")
            warc = _fields(head)
            size = int(warc["content-length"])
            http, _, payload = rest[:size].partition(b"\r\n\r\n")
            raw = rest[size:].lstrip(b"\r\n")
            record = {"record_id": warc["warc-record-id"], "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"]}
            if warc["warc-type"] == "response":
                yield record | {"payload_digest": digest_of(payload), "payload_bytes": len(payload), "payload": payload}
            elif warc["warc-type"] == "revisit":
                length = _fields(http).get("content-length")
                yield record | {"refers_to": warc.get("warc-refers-to"), "payload_bytes": length and int(length),
                                "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") or None}


# Archives

def _write_archive(folder: str, records: list[bytes], lines: list[str]) -> dict:
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(WARC_MEMBER, b"".join(records))
        archive.writestr(INDEX_MEMBER, "".join(lines))
    path = f"{folder}/{uuid.uuid4().hex}.wacz"
    system, place = open_location(path)
    with system.open_output_stream(place) as out:
        out.write(held.getbuffer())
    return {"path": path, "records": len(records), "bytes": held.getbuffer().nbytes}


def _archive(folder: str, date: str):
    """Archives with the pages of a task; a row (path, records, bytes) for each."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, lines, at = [], [], 0
        for rows in batches:
            for record_id, url, payload, holder in zip(*[rows[c] for c in ("record_id", "url", "payload", "holder")]):
                record = write_record(record_id, url, payload, date, holder)
                entry = {"url": url, "offset": at, "length": len(record), "filename": WARC_MEMBER.rpartition("/")[2]}
                lines.append(f"{record_id} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n")
                records.append(record)
                at += len(record)
                if at >= ARCHIVE_BYTES:
                    yield pd.DataFrame([_write_archive(folder, records, lines)])
                    records, lines, at = [], [], 0
        if records:
            yield pd.DataFrame([_write_archive(folder, records, lines)])

    return write


def find_members(source) -> dict[str, tuple[int, int]]:
    """Where the stored members of an open ZIP file lie: their first byte and length, by name.

    Members that are compressed cannot be read in place and are not listed.
    """
    size = source.size()
    start = max(0, size - 65_557)
    tail = source.read_at(size - start, start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP archive: it has no central directory")
    length, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        # A ZIP64 archive's own end record has the numbers that do not fit in 32 bits.
        where, = struct.unpack_from("<Q", tail, end - 12)
        length, at = struct.unpack_from("<QQ", source.read_at(56, where), 40)
    directory, members, place = source.read_at(length, at), {}, 0
    while directory[place:place + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, whole, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size:place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, wide = struct.unpack_from("<HH", extra)
            if kind == 1:
                # 64-bit values stand here for those fields that are full, in this order.
                wide_values = iter(struct.unpack_from(f"<{wide // 8}Q", extra, 4))
                whole, packed, header = (next(wide_values) if v == 0xFFFFFFFF else v for v in (whole, packed, header))
            extra = extra[4 + wide:]
        if method == 0:
            # The member follows its local header, whose extra part may differ from the directory's.
            local = struct.unpack("<HH", source.read_at(4, header + 26))
            members[name] = (header + 30 + sum(local), packed)
        place += 46 + name_size + extra_size + note_size
    return members


def record_ranges(source, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges (start, length) of an open archive that hold whole records, all of them once.

    Follows the archive's indexes; a WARC file that none of them lists is one range.
    """
    members = find_members(source)
    listed: dict[str, list[tuple[int, int]]] = {}
    for name, (start, length) in members.items():
        if name.startswith("indexes/") and name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            raw = source.read_at(length, start)
            for line in (gzip.decompress(raw) if name.endswith(".gz") else raw).splitlines():
                if b"{" in line:
                    entry = json.loads(line[line.index(b"{"):])
                    listed.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
    for name, (start, length) in members.items():
        if not name.startswith("archive/"):
            continue
        first = end = None
        for offset, size in sorted(set(listed.get(name.rpartition("/")[2], [(0, length)]))):
            if first is not None and (offset != end or end - first >= range_bytes):
                yield start + first, end - first
                first = None
            first, end = offset if first is None else first, offset + size
        if first is not None and end > first:
            yield start + first, end - first


def _locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for path in rows["path"]:
            system, place = open_location(path)
            with system.open_input_file(place) as source:
                yield pd.DataFrame([(path, *r) for r in record_ranges(source)], columns=["path", "start", "length"])


def _read(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for path, start, length in zip(*[rows[c].to_pylist() for c in ("path", "start", "length")]):
                system, place = open_location(path)
                with system.open_input_file(place) as source:
                    records = read_records(source.read_at(length, start))
                    found = [r if with_payload else r | {"payload": None} for r in records]
                yield pa.RecordBatch.from_pylist(found, schema=RECORDS)

    return read


def content_digest(payload: Column) -> Column:
    return F.unhex(F.sha1(payload))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives in ``folder``; list them (path, records, bytes).

    Null content is empty content, and ``date`` is the records' capture time.
    All rows that have the largest id of their content are responses, and so are
    rows of a content that comes with no id at all.  Blanks and control
    characters of an address are percent-encoded.
    """
    rows = pages.select("page_id", "url", utf8("html").alias("payload"))
    holders = saved(rows.groupBy(content_digest(F.col("payload")).alias("digest"))
                    .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    marked = (rows.join(broadcast_if_small(holders), content_digest(F.col("payload")) == F.col("digest"), "left")
              .select(page_record(F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"), "url", "payload",
                      F.when(~F.col("page_id").eqNullSafe(F.col("holder")), page_record(F.col("holder"))).alias("holder")))
    system, place = open_location(folder)
    system.create_dir(place, recursive=True)
    marked.mapInPandas(_archive(folder, date), "path string, records long, bytes long").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


def page_record(page_id: Column) -> Column:
    """The record id of a page; null for null."""
    before, after = PAGE_ID.split("{}")
    return F.concat(F.lit(before), page_id.cast("string"), F.lit(after))


def page_of(record_id: Column) -> Column:
    """The page of a record id; null for other records' ids."""
    return F.regexp_extract(record_id, "^" + PAGE_ID.format("(-?[0-9]+)") + "$", 1).try_cast("long")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The pages in the archives that ``archives`` (path) lists.

    record_id, url, record_type (response or revisit), refers_to (the record
    that has a revisit's content), payload_digest, payload_bytes and payload; the
    last is null for revisits, and for all without ``with_payload``.
    """
    ranges = archives.select("path").mapInPandas(_locate, "path string, start long, length long")
    return ranges.repartition(F.xxhash64("path", "start")).mapInArrow(
        _read(with_payload), from_arrow_schema(RECORDS))
