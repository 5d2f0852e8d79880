"""Write web pages to WARC archives in seekable Zstandard bundles, and read them back.

A bundle holds records in frames that decompress on their own, followed by a seek
table of the frames' sizes in the footer. The index maps every record to its bundle,
its frame and its offset in the decompressed frame, so one record costs one frame.
Pages with equal payloads are stored once: one record is the response, and the
others are revisits that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.tables import new_folder, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # marks of a seek table and of its end, set by the format
RECORD_ID = "urn:page:"
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def file_system(path: str):
    """The file system and the path in it, on the driver or an executor."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and leaves out the body."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)}
    if revisit:
        head |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple]:
    """The records of one decompressed frame, as rows of ``RECORD``."""
    at = 0
    while at < len(frame):
        head_end = frame.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in frame[at:head_end].decode().split("\r\n")[1:])
        start, size = head_end + 4, int(head["Content-Length"])
        http, _, payload = frame[start:start + size].partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        number = lambda name: int(head[name].strip("<>").removeprefix(RECORD_ID)) if name in head else None
        yield (number("WARC-Record-ID"), head["WARC-Target-URI"], length, head["WARC-Payload-Digest"].removeprefix("sha1:"),
               head["WARC-Type"], number("WARC-Refers-To"), payload if head["WARC-Type"] == "response" else None)
        at = start + size + 4


class BundleWriter:
    """Collects records into frames and frames into bundle files of bounded size."""

    def __init__(self, folder: str):
        import zstandard

        self.fs, self.path = file_system(folder)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.out, self.sizes, self.frame, self.rows = None, [], bytearray(), []

    def add(self, page_id: int, data: bytes) -> None:
        if self.out is None:
            self.name = f"{uuid.uuid4().hex}.warc.zst"
            self.out, self.sizes = self.fs.open_output_stream(f"{self.path}/{self.name}", compression=None), []
        self.rows.append((page_id, self.name, len(self.sizes), len(self.frame), len(data)))
        self.frame += data
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        packed = self.compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()
        if sum(size for size, _ in self.sizes) >= BUNDLE_BYTES:
            self.end_bundle()

    def end_bundle(self) -> None:
        if self.frame:
            self.end_frame()
        if self.out is not None:
            table = b"".join(struct.pack("<II", *s) for s in self.sizes)
            footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
            self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
            self.out.close()
            self.out = None

    def take_rows(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["page_id", "bundle", "frame", "offset", "length"])


def read_frames(path: str, wanted: list[int] | None = None) -> Iterator[bytes]:
    """Decompressed frames of a bundle, found by its seek table: all, or the ``wanted`` ones."""
    import zstandard

    fs, name = file_system(path)
    with fs.open_input_file(name) as f:
        f.seek(f.size() - 9)
        n, _, mark = struct.unpack("<IBI", f.read(9))
        if mark != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        f.seek(f.size() - 9 - 8 * n)
        sizes = list(struct.iter_unpack("<II", f.read(8 * n)))
        starts = [0]
        for packed, _ in sizes:
            starts.append(starts[-1] + packed)
        for i in range(n) if wanted is None else wanted:
            f.seek(starts[i])
            yield zstandard.ZstdDecompressor().decompress(f.read(sizes[i][0]), max_output_size=sizes[i][1])


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page into bundles under ``folder`` and returns the index.

    The payload is ``html`` in UTF-8, empty for null. Of equal payloads of at least
    ``min_revisit_bytes``, the page with the largest ``page_id`` is the response. A
    repeated task writes new bundles; the index names only those of the tasks that
    succeeded. ``page_id`` must be unique. A null ``url`` is stored empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    shared = stored(keyed.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("response"), F.min("page_id").alias("least"))
        .filter("least < response").select("sha1", "response"), "shared-payloads")
    refers = F.when((F.octet_length("payload") >= min_revisit_bytes) & (F.col("response") != F.col("page_id")), F.col("response"))
    linked = keyed.join(shared, "sha1", "left").select("page_id", "url", "payload", refers.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = file_system(folder)
        fs.create_dir(path)
        writer = BundleWriter(folder)
        for b in batches:
            for page_id, url, body, target in zip(b["page_id"], b["url"], b["payload"], b["refers_to"]):
                writer.add(page_id, record(page_id, url, body, None if target is None else int(target), date))
            yield writer.take_rows()
        writer.end_bundle()
    return stored(linked.mapInPandas(write, INDEX), "warc-index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read from their bundles frame by frame."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for bundle, first, last in zip(b["bundle"], b["first"], b["last"]):
                for frame in read_frames(os.path.join(folder, bundle), list(range(first, last + 1))):
                    yield pd.DataFrame(list(parse_records(frame)), columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)
    # a task reads up to 16 frames; the index has each record's frame
    spans = (index.groupBy("bundle", F.floor(F.col("frame") / 16).alias("span"))
             .agg(F.min("frame").alias("first"), F.max("frame").alias("last")))
    return spans.repartition("bundle", "span").mapInPandas(read, RECORD)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archives every page and lists the records as the archive holds them."""
    folder = new_folder(spark, "warc")
    index = write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"), folder)
    return read_archive(index, folder).drop("url", "payload")
