"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that are compressed independently, and a bundle ends with a seek
table in a skippable frame: the compressed and plain size of every frame. Any Zstandard reader can
unpack a whole bundle, while a record is fetched by unpacking its frame alone: the index beside each
bundle maps record identifiers to a frame and an offset in it.

Bundles are rows of a table that Spark writes, so they can live in any store that Spark reaches and
a lost task leaves nothing behind. Each row has ``content``, the bundle's bytes, and ``index``.

Equal payloads of at least ``revisit_bytes`` are stored once, in the record with the largest page id;
the others are revisit records that refer to it. If that id occurs more than once, each of its rows is
a response. A null payload is empty and a null id is the empty name.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 512 * 1024
BUNDLE_BYTES = 16 * 1024 * 1024
REVISIT_BYTES = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEW_LINE = b"\r\n"
BUNDLE_SCHEMA = "content binary, index array<struct<record_id string, frame int, offset long, length long>>"


def record_id(page_id: object, digest: str) -> str:
    """The identifier of a page's record; versions of one page differ in their digest."""
    return f"<urn:page:{digest}:{'' if page_id is None else page_id}>"


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record; ``refers_to`` is None for a response."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to, digest), "WARC-Profile": PROFILE}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode("utf-8", "replace")
    return b"WARC/1.1\r\n" + head + NEW_LINE + block + NEW_LINE * 2


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], int, bytes, int]:
    """The record at an offset: its fields, the payload's length, the payload, the next offset."""
    end = data.index(NEW_LINE * 2, at)
    lines = data[at:end].decode("utf-8").split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no record at offset {at}")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    start = end + 4
    stop = start + int(fields["Content-Length"])
    body = data.index(NEW_LINE * 2, start) + 4
    length = next(int(x.split(b": ")[1]) for x in data[start:body].split(NEW_LINE) if x.startswith(b"Content-Length"))
    return fields, length, data[body:stop], stop + 4


class BundleWriter:
    """Collects records into frames and frames into one bundle."""

    def __init__(self):
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[dict] = []
        self.open, self.open_bytes, self.size = [], 0, 0

    def add(self, name: str, record: bytes) -> None:
        entry = {"record_id": name, "frame": len(self.frames), "offset": self.open_bytes, "length": len(record)}
        self.index.append(entry)
        self.open.append(record)
        self.open_bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            frame = self.compressor.compress(b"".join(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.open_bytes))
            self.size += len(frame)
            self.open, self.open_bytes = [], 0

    def finish(self) -> tuple[bytes, list[dict]]:
        self._close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        return b"".join([*self.frames, struct.pack("<II", SKIPPABLE, len(table)), table]), self.index


def seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """Start, compressed size and plain size of every frame."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    frames, start = [], 0
    for packed, plain in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        frames.append((start, packed, plain))
        start += packed
    return frames


def read_frame(bundle: bytes, frame: tuple[int, int, int]) -> bytes:
    start, packed, plain = frame
    return zstandard.ZstdDecompressor().decompress(bundle[start : start + packed], max_output_size=plain)


def read_record(bundle: bytes, entry: dict) -> tuple[dict[str, str], int, bytes]:
    """One record by its index entry, unpacking only its frame."""
    frame = read_frame(bundle, seek_table(bundle)[entry["frame"]])
    return parse_record(frame, entry["offset"])[:3]


def write_bundles(pages: DataFrame, path: str, date: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per row of page_id, url and html as a table of bundles.

    ``date`` is the time of capture that every record carries, in the form 2024-01-01T00:00:00Z.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = (
        keyed.where(F.octet_length("html") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_in"), F.count("*").alias("rows"))
        .where("rows > 1")
        .select("digest", "stored_in")
    )
    marked = keyed.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("stored_in")), F.col("stored_in"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(writer: BundleWriter) -> pa.RecordBatch:
            content, index = writer.finish()
            kind = pa.list_(pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary()), pa.array([index], kind)], names=["content", "index"])

        writer = BundleWriter()
        for batch in batches:
            for page_id, url, text, digest, refers_to in zip(*(batch.column(i) for i in range(5))):
                page, payload = page_id.as_py(), text.as_py().encode("utf-8", "replace")
                record = warc_record(page, url.as_py(), payload, digest.as_py(), refers_to.as_py(), date)
                writer.add(record_id(page, digest.as_py()), record)
                if writer.size >= BUNDLE_BYTES:
                    yield row(writer)
                    writer = BundleWriter()
        if writer.index:
            yield row(writer)

    columns = ["page_id", "url", "html", "digest", "refers_to"]
    marked.select(*columns).mapInArrow(run, BUNDLE_SCHEMA).write.option("compression", "none").parquet(path)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of a table of bundles: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    The digest is computed from the payload of a response and read from the header of a revisit,
    whose payload is null.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def page(name: str | None) -> str | None:
        return name.removesuffix(">").split(":", 3)[3] or None if name else None

    def records(frame: bytes) -> Iterator[tuple]:
        at = 0
        while at < len(frame):
            fields, length, payload, at = parse_record(frame, at)
            full = fields["WARC-Type"] == "response"
            stored = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            digest = hashlib.sha1(payload).hexdigest() if full else stored
            if digest != stored:
                raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
            yield (
                page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                page(fields.get("WARC-Refers-To")), length, digest, payload if full else None,
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                bundle = content.as_py()
                for frame in seek_table(bundle):
                    columns = zip(*records(read_frame(bundle, frame)))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return bundles.select("content").mapInArrow(run, schema)
