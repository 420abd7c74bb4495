"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, so a reader can start at
any frame. A footer in the public seekable format (a skippable frame with the
sizes of all frames) tells where each begins, and an index table maps a record
to its bundle, frame and position inside the frame.

Pages with equal payloads are stored once: the one with the largest id as a
``response``, the others as ``revisit`` records that refer to it.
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

from logtally.llm.common import settled, utf8
from logtally.llm.files import create, open_file, spread
from logtally.session import scratch_path

FRAME_BYTES = 1 << 20  # records that make a frame, before compression
BUNDLE_BYTES = 256 << 20  # compressed size at which a new bundle begins
# Numbers of the seekable format: frame type, closing number, size of its fixed end.
SKIPPABLE, SEEKABLE, END_BYTES = 0x184D2A5E, 0x8F92EAB1, 9
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI = "urn:page:{}"

INDEX = "page_id bigint, path string, frame int, position bigint, length bigint"


def record(page: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that only keeps the payload's size and digest."""
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{URI.format('' if page['page_id'] is None else page['page_id'])}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {' '.join(page['url'].split())}"] if page["url"] else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <{URI.format(page['refers_to'])}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, position: int = 0) -> tuple[dict[str, str], bytes, dict[str, str], int]:
    """WARC fields, payload, HTTP fields and the end of the record at ``position``."""

    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    body = data.index(b"\r\n\r\n", position) + 4
    warc = fields(data[position : body - 4])
    end = body + int(warc["Content-Length"])
    payload = data.index(b"\r\n\r\n", body) + 4
    return warc, data[payload:end], fields(data[body : payload - 4]), end + 4


def number_in(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


class Bundle:
    """Writes frames to a file and closes it with the seek table."""

    def __init__(self, path: str, file: pa.NativeFile):
        self.path, self.file = path, file
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.frames: list[tuple[int, int]] = []

    def add(self, data: bytes) -> int:
        packed = self.pack(data)
        self.file.write(packed)
        self.frames.append((len(packed), len(data)))
        return len(self.frames) - 1

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table) + END_BYTES) + table + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.file.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame, from the footer."""
    size = file.size()
    file.seek(size - END_BYTES)
    n, _, magic = struct.unpack("<IBI", file.read(END_BYTES))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - END_BYTES - 8 * n)
    offset, table = 0, []
    for packed, _ in struct.iter_unpack("<II", file.read(8 * n)):
        table.append((offset, packed))
        offset += packed
    return table


def read_frame(file: pa.NativeFile, place: tuple[int, int]) -> bytes:
    file.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(file.read(place[1]))


def read_record(path: str, frame: int, position: int) -> tuple[dict[str, str], bytes]:
    """WARC fields and payload of the record at a place that the index names; reads one frame."""
    with open_file(path) as file:
        fields, payload, _, _ = parse_record(read_frame(file, seek_table(file)[frame]), position)
    return fields, payload


def write_archives(pages: DataFrame, date: str, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) and return the index of the records (``INDEX``).

    A payload is the html in UTF-8; a null one is empty. Of pages with equal
    payloads of at least ``least_bytes``, the one with the largest id is the
    response. Rows that repeat that id with the payload are responses too, and
    so are pages without an id if no other has their payload. An empty table
    gives an empty index. ``date`` is the WARC-Date of the records.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    # Digests are counted in every task before the shuffle, so a payload that very many pages share is one row of each.
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    shared = pages.where(size >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    other = F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response"))
    linked = pages.join(shared, "sha1", "left").select("page_id", "url", "html", "sha1", other.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, number, written = None, 0, 0
        frame, places = bytearray(), []

        def flush() -> pa.RecordBatch:
            nonlocal frame, places, written
            i = bundle.add(bytes(frame))
            written += bundle.frames[-1][0]
            rows = [(page, bundle.path, i, position, length) for page, position, length in places]
            frame, places = bytearray(), []
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["page_id", "path", "frame", "position", "length"])

        for batch in batches:
            small = batch.select(["page_id", "url", "sha1", "refers_to"]).to_pylist()
            for page, payload in zip(small, utf8(batch.column("html")), strict=True):
                if bundle is None:
                    bundle = Bundle(*create(folder, ".warc.zst", number))
                data = record(page | {"payload": payload}, date)
                places.append((page["page_id"], len(frame), len(data)))
                frame += data
                if len(frame) >= FRAME_BYTES:
                    yield flush()
                    if written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle, number, written = None, number + 1, 0
        if places:
            yield flush()
        if bundle:
            bundle.close()

    return settled(linked.mapInArrow(write, INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record back from the bundles that ``index`` names.

    ``payload_bytes`` and ``payload_digest`` (bare base32 SHA-1) describe the
    full payload, also for revisits. A response's digest is computed anew, and
    a record that doesn't match its own fields fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as file:
                    for place in seek_table(file):
                        yield described(read_frame(file, place))

    def described(data: bytes) -> pa.RecordBatch:
        rows, position = [], 0
        while position < len(data):
            warc, payload, http, position = parse_record(data, position)
            digest, size = warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
            if warc["WARC-Type"] == "response":
                found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if (found, len(payload)) != (digest, size):
                    raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
            rows.append((number_in(warc["WARC-Record-ID"]), size, digest, warc["WARC-Type"], number_in(warc.get("WARC-Refers-To"))))
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return spread(index.select("path").distinct()).mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
