"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  The file ends
with a seek table (a skippable frame that holds the sizes of all frames), so any
Zstandard tool reads the whole archive, and a reader that knows a record's
frame and its place in it decompresses that frame alone.

Of the pages with equal payloads of at least ``min_revisit`` bytes, the one with
the largest id is stored as a response and the others as revisits that refer to it.
Pages with a null id are never referred to and always stored whole, as are
smaller payloads.  Null html is an empty payload.  Repeated rows of the referred
page are each stored whole.  An empty table writes no archive.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from papergraph.llm.files import open_file, spread, write_file
from papergraph.operators.common import materialize
from papergraph.session import run_dir, ship_package

SEEK_MAGIC, SKIPPABLE = 0x8F92EAB1, 0x184D2A5E
FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 64 << 20
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def record_id(page_id) -> str:
    """The WARC record id of a page."""
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'page:{page_id}')}>"


def build_record(page_id, url: str | None, payload: bytes, sha1: str, refers_to=None) -> bytes:
    """A response record, or a revisit of ``refers_to`` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", " ".join((url or "").split())),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if page_id is not None:
        fields.append(("Page-ID", str(page_id)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("Refers-To-Page-ID", str(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """The fields, HTTP headers and payload of the record at ``at``, and where the next one starts."""
    head_end = data.index(b"\r\n\r\n", at)
    lines = data[at:head_end].decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("no WARC record here")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    start = head_end + 4
    end = start + int(fields["Content-Length"])
    http_end = data.index(b"\r\n\r\n", start, end) + 4
    return fields, data[start:http_end], data[http_end:end], end + 4


class Bundle:
    """Gathers records into frames and remembers where each record went."""

    def __init__(self, level: int = 3):
        self.pack = zstandard.ZstdCompressor(level=level, write_checksum=True).compress
        self.frames, self.sizes, self.records, self.filled, self.places, self.bytes = [], [], [], 0, [], 0

    def add(self, record: bytes) -> None:
        self.places.append((len(self.frames), self.filled, len(record)))
        self.records.append(record)
        self.filled += len(record)
        if self.filled >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.records:
            frame = self.pack(b"".join(self.records))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.filled))
            self.bytes += len(frame)
            self.records, self.filled = [], 0

    def parts(self) -> list[bytes]:
        """The frames and the seek table."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEK_MAGIC)
        return [*self.frames, struct.pack("<II", SKIPPABLE, len(table)) + table]


def seek_table(f) -> list[tuple[int, int, int]]:
    """(offset, compressed size, size) of every frame of an open archive."""
    size = f.size()
    count, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
    if magic != SEEK_MAGIC:
        raise ValueError("the archive has no seek table")
    entries = list(struct.iter_unpack("<II", f.read_at(8 * count, size - 9 - 8 * count)))
    frames, at = [], 0
    for packed, full in entries:
        frames.append((at, packed, full))
        at += packed
    return frames


def read_frame(f, frame: tuple[int, int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(f.read_at(frame[1], frame[0]))


def read_record(path: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Fields and payload of one record, found by its place in the record index."""
    with open_file(path) as f:
        fields, _, payload, _ = parse_record(read_frame(f, seek_table(f)[frame]), offset)
    return fields, payload


def _write(folder: str, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, bundle, ids = TaskContext.get().partitionId(), Bundle(), []

        def flush() -> pa.RecordBatch:
            path = write_file(folder, f"part-{task:06d}", ".warc.zst", bundle.parts())
            frames, offsets, lengths = zip(*bundle.places)
            return pa.RecordBatch.from_arrays(
                [pa.array([path] * len(ids)), pa.array(ids, id_type), pa.array([record_id(i) for i in ids]),
                 pa.array(frames, pa.int32()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["path", "page_id", "record_id", "frame", "offset", "length"])

        for batch in batches:
            columns = [batch[c] for c in ("page_id", "url", "html", "sha1", "refers_to")]
            for row in zip(*columns):
                page, url, html, sha1, target = (v.as_py() for v in row)
                bundle.add(build_record(page, url, html, sha1, target))
                ids.append(page)
                if bundle.bytes >= ARCHIVE_BYTES:
                    yield flush()
                    bundle, ids = Bundle(), []
        if ids:
            yield flush()
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open_file(path) as f:
                for frame in seek_table(f):
                    data, at, rows = read_frame(f, frame), 0, []
                    while at < len(data):
                        fields, http, payload, at = parse_record(data, at)
                        size = int(http.split(b"Content-Length: ")[1].split(b"\r\n")[0])
                        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                        if fields["WARC-Type"] == "response" and (
                                hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
                            raise ValueError(f"{path}: damaged record {fields['WARC-Record-ID']}")
                        rows.append((fields.get("Page-ID"), size, digest, fields["WARC-Type"],
                                     fields.get("Refers-To-Page-ID"), fields["WARC-Target-URI"]))
                    columns = zip(*rows)
                    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def write_archives(pages: DataFrame, min_revisit: int = 1000, folder: str | None = None, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write all pages into archives; returns the stored index of records.

    The index has ``path``, ``page_id``, ``record_id``, ``frame``, ``offset`` (in
    the frame's content) and ``length`` per record.
    """
    spark = pages.sparkSession
    ship_package(spark)
    kind = pages.schema[id_column].dataType.simpleString()
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    whole = (pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), payload.alias("html"))
             .withColumn("sha1", F.sha1("html")))
    large = materialize(whole.where((F.octet_length("html") >= min_revisit) & F.col("page_id").isNotNull())
                        .select("page_id", "sha1"))
    first = large.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = materialize(
        large.join(first.where("least < refers_to").drop("least"), "sha1").where("page_id < refers_to")
        .select(F.col("page_id").alias("revisit"), F.col("sha1").alias("revisit_sha1"), "refers_to").distinct())
    same = (F.col("page_id") == F.col("revisit")) & (F.col("sha1") == F.col("revisit_sha1"))
    joined = whole.join(revisits, same, "left").select("page_id", "url", "html", "sha1", "refers_to")
    return materialize(joined.mapInArrow(
        _write(folder or run_dir(spark, "warc"), to_arrow_type(pages.schema[id_column].dataType)),
        f"path string, page_id {kind}, record_id string, frame int, offset long, length long"))


def read_archives(index: DataFrame) -> DataFrame:
    """Read whole archives back: per record ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``record_type``, ``refers_to`` and ``url``.  Payloads are checked against their digests."""
    kind = index.schema["page_id"].dataType
    rows = spread(index.select("path").distinct()).mapInArrow(
        _read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string")
    return rows.withColumn("page_id", F.col("page_id").cast(kind)).withColumn("refers_to", F.col("refers_to").cast(kind))
