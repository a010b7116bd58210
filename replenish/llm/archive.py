"""Web archives (WARC) as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a seek table in a skippable
frame at the end of each bundle lists the frames' sizes, and an index maps each record to
its bundle, frame and offset inside the frame. Any Zstandard reader can read a bundle whole.
Every task writes bundles of its own under fresh names, and only the index says which count:
what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.sources.scratch import scratch_dir, stage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Constants of the seekable format: the skippable frame's magic number and the footer's.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = "id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD = "id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
_ID = "urn:record:"


def _safe(url: str) -> str:
    """A header value can't hold control characters or spaces; they are percent-encoded."""
    return "".join(quote(sign) if sign <= " " or sign == "\x7f" else sign for sign in url)


def format_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given.

    The HTTP header keeps the full payload's length, which a revisit couldn't tell otherwise."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = "" if record_id is None else record_id
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{name}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_safe(url)}")
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <{_ID}{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    number = lambda name: int(text) if (text := fields.get(name, "").strip("<>").removeprefix(_ID)) else None
    return {
        "id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


class BundleWriter:
    """Writes records into one bundle file and tells where each one went."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, place = fs.FileSystem.from_uri(self.path)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(place, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.pending: list[bytes] = []
        self.filled = self.written = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        if self.pending and self.filled + len(record) > FRAME_BYTES:
            self.flush()
        place = self.path, len(self.frames), self.filled, len(record)
        self.pending.append(record)
        self.filled += len(record)
        return place

    def flush(self) -> None:
        if self.pending:
            frame = self.packer.compress(b"".join(self.pending))
            self.file.write(frame)
            self.frames.append((len(frame), self.filled))
            self.written += len(frame)
            self.pending, self.filled = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"no seek table in {path}")
        table = self.file.read_at(8 * frames, size - 9 - 8 * frames)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed
        self.held: tuple[int, bytes] = (-1, b"")

    def record(self, frame: int, offset: int, length: int) -> bytes:
        if self.held[0] != frame:
            at, packed, full = self.frames[frame]
            self.held = frame, zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)
        return self.held[1][offset : offset + length]


def find_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int) -> DataFrame:
    """Payload digests that several pages share, with the largest key among them."""
    body = F.coalesce(F.col(payload), F.lit(""))
    digests = pages.where(F.octet_length(body) >= least_bytes).select(F.sha1(body.cast("binary")).alias("_digest"), F.col(key).alias("_key"))
    return digests.groupBy("_digest").agg(F.max("_key").alias("_latest"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")


def write_archive(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record for every page below ``folder`` and return the index of all records.

    Among pages with equal payloads of at least ``least_bytes`` bytes, those with the largest
    key are responses and the others revisits that refer to it. A null payload is empty; a
    null url has no header; a page with a null key has a record without a number, which is a
    response only if no equal payload has a key. ``folder`` must be one that all tasks share."""
    shared = stage(find_revisits(pages, key, payload, least_bytes), "archive-shared")
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body.cast("binary")).alias("_digest"))
    rows = rows.join(shared, "_digest", "left")
    refers = F.when(F.col("id").eqNullSafe(F.col("_latest")), F.lit(None)).otherwise(F.col("_latest")).alias("refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for at in range(batch.num_rows):
                record_id, address, text, earlier = (column[at].as_py() for column in batch.columns)
                if bundle is None or bundle.written >= BUNDLE_BYTES:
                    if bundle is not None:
                        bundle.close()
                    bundle = BundleWriter(folder)
                places.append((record_id, *bundle.add(format_record(record_id, address, text.encode(), earlier, date))))
            if places:
                types = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*places), types)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "bundle", "frame", "offset", "length"])
        if bundle is not None:
            bundle.close()

    return stage(rows.select("id", "url", "payload", refers).mapInArrow(write, INDEX), "archive-index")


def read_archive(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, each frame opened once if its rows come together."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, path = None, None
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            rows, size = [], 0
            for place in zip(*(batch[name].to_pylist() for name in ("bundle", "frame", "offset", "length"))):
                if place[0] != path:
                    path, bundle = place[0], BundleReader(place[0])
                rows.append(parse_record(bundle.record(*place[1:])))
                size += place[3]
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return index.select("bundle", "frame", "offset", "length").mapInArrow(read, RECORD)


def archive_folder(pages: DataFrame) -> str:
    """A fresh folder for bundles in the session's shared checkpoint space."""
    return scratch_dir(pages.sparkSession, "archive")
