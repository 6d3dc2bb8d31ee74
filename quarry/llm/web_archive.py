"""WARC archives in seekable Zstandard files.

Records are grouped into independent frames.  A seek table in a skippable frame
at the end of the file lists the frames' sizes, so a reader finds any frame
without reading those before it, and other Zstandard tools can still unpack the
whole file.  An index maps each record to its file, frame and offset in the
frame.  Pages whose payload an earlier page already holds become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.sinks import Workspace
from quarry.sources import scan_table

# Numbers of the seekable Zstandard format.
SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id string, file string, frame long, offset long, length long"
RECORD = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop's names for object stores have an s3 address here
    scheme, _, rest = path.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if scheme in ("s3a", "s3n") else path)


def _with_scheme(spark: SparkSession, path: str) -> str:
    """The path with the scheme of the cluster's default file system where it has none, as Spark itself reads it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def format_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response or revisit record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{quote(page_id, safe='')}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: memoryview | bytes, offset: int = 0) -> tuple[dict, int]:
    """The record at ``offset`` as a row of ``RECORD``, and where the next one starts."""
    data = bytes(data) if isinstance(data, memoryview) else data
    start = data.index(b"\r\n\r\n", offset)
    fields = dict(line.split(": ", 1) for line in data[offset:start].decode().split("\r\n")[1:])
    past = start + 4 + int(fields["Content-Length"])
    body = data.index(b"\r\n\r\n", start + 4) + 4
    http = dict(line.split(": ", 1) for line in data[start + 4:body - 4].decode().split("\r\n")[1:])
    name = lambda field: unquote(fields[field][len("<urn:page:"):-1]) if field in fields else None
    response = fields["WARC-Type"] == "response"
    payload = data[body:past] if response else None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else None
    if response and f"sha1:{digest}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": name("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": name("WARC-Refers-To"), "payload_bytes": int(http["Content-Length"]),
            "payload_digest": digest or fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": payload}, past + 4


class SeekableWriter:
    """Writes byte strings into frames of about ``frame_bytes`` and the seek table at the end."""

    def __init__(self, out, frame_bytes: int):
        self.out, self.frame_bytes = out, frame_bytes
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.size = self.written = 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and offset in the frame that the record gets."""
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.waiting))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table = entries + struct.pack("<IBI", len(self.frames), 0, SEEK_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the end of the file."""
    size = file.size()
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_MAGIC:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * frames)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * frames))]
    starts = [0]
    for packed in sizes:
        starts.append(starts[-1] + packed)
    return list(zip(starts, sizes, strict=False))


def _read_frame(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return zstandard.ZstdDecompressor().decompress(file.read(size))


def read_record(path: str, frame: int, offset: int) -> dict:
    """A single record by its place in the index, unpacking only its frame."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        return parse_record(_read_frame(file, *seek_table(file)[frame]), offset)[0]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, frame_bytes: int = 1 << 20,
                   file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; return the index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest ``page_id`` is a response and the others revisit it.  Null
    payloads are empty.  Rows that repeat a ``page_id`` each get a record; rows
    without one are responses under an empty id.  Every attempt of a task writes
    files of its own, and the index names those of the successful ones only.
    """
    ws = Workspace(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("sha1"))
    ws.overwrite(digests.where("page_id IS NOT NULL"), "digests")
    digests = ws.read("digests")
    firsts = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    ws.overwrite(digests.join(firsts.where("first < last"), "sha1").where("page_id <> first").distinct()
                 .select(F.col("page_id").alias("copy_id"), F.col("first").cast("string").alias("refers_to"), "sha1"), "revisits")
    revisits = ws.read("revisits")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.join(revisits, (rows.page_id == revisits.copy_id) & (F.sha1("payload") == revisits.sha1), "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "payload", "refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = _with_scheme(pages.sparkSession, ws.namespace("archives"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, target = _open(archives)
        writer = path = None
        for batch in batches:
            places = []
            for row in zip(*batch.columns, strict=True):
                page_id, url, body, refers_to = (v.as_py() for v in row)
                if writer is None:
                    path = f"pages-{uuid.uuid4().hex}.warc.zst"
                    writer = SeekableWriter(system.open_output_stream(f"{target}/{path}", compression=None), frame_bytes)
                record = format_record(page_id, url, body, refers_to, date)
                places.append((page_id, f"{archives}/{path}", *writer.add(record), len(record)))
                if writer.written >= file_bytes:
                    writer.close()
                    writer = None
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places, strict=True)],
                                                 ["page_id", "file", "frame", "offset", "length"])
        if writer is not None:
            writer.close()

    ws.overwrite(rows.mapInArrow(write, INDEX), "index")
    return ws.read("index")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in the column ``file``, frame by frame; see ``RECORD``."""
    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    for place in seek_table(file):
                        data, at, rows = _read_frame(file, *place), 0, []
                        while at < len(data):
                            row, at = parse_record(data, at)
                            rows.append([row[n] for n in names])
                        types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()
                                 for n in names]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = files.select("file").distinct()
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder, read the archives back and report each record."""
    pages = scan_table(spark, folder, "pages")
    index = write_archives(pages, Workspace.fresh(spark, "archives").root)
    kind = pages.schema["page_id"].dataType
    records = read_archives(index, payloads=False)
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))
