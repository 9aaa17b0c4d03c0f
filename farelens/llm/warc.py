"""Web archives as seekable Zstandard bundles of WARC records.

A bundle is a plain .warc.zst file for tools that read it from the start:
each group of records is a Zstandard frame of its own. Two skippable frames
follow. The first maps record ids to (frame, offset in the frame, length).
The second is the seek table of the Zstandard seekable format, with the
compressed and plain size of every frame, and ends the file. One record can
so be read by decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.session import new_work_dir
from farelens.sources.tables import read_table

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SEEK_END = struct.pack("<I", SEEKABLE)
ID = "<urn:page:{}>"
#: Page ids in a WARC record id.
PAGE = re.compile(r"<urn:page:(.*)>")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None) -> bytes:
    """One WARC record around an HTTP answer. A revisit keeps the answer's headers and leaves its payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {ID.format(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {ID.format(refers_to)}", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """A bundle being written. Its records are compressed frame by frame."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes = frame_bytes
        self.frames, self.sizes, self.index, self.open, self.held = [], [], [], [], 0

    def add(self, name: str, data: bytes) -> None:
        self.index.append([name, len(self.frames), self.held, len(data)])
        self.open.append(data)
        self.held += len(data)
        if self.held >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(zstandard.ZstdCompressor(level=3).compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.held))
            self.open, self.held = [], 0

    def size(self) -> int:
        return sum(c for c, _ in self.sizes)

    def finish(self) -> bytes:
        self.close_frame()
        names = zstandard.ZstdCompressor().compress(json.dumps(self.index).encode())
        names = struct.pack("<II", SKIPPABLE, len(names)) + names
        # The id map is listed as a frame without plain bytes, so that the sizes add up to the file's.
        table = b"".join(struct.pack("<II", *s) for s in [*self.sizes, (len(names), 0)])
        foot = struct.pack("<IB", len(self.sizes) + 1, 0) + SEEK_END
        return b"".join([*self.frames, names, struct.pack("<II", SKIPPABLE, len(table) + len(foot)), table, foot])


def seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """(start, compressed size, plain size) of every frame, the id map last."""
    count, flags, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE or flags:
        raise ValueError("not a seekable bundle")
    table, at = [], 0
    for packed, plain in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        table.append((at, packed, plain))
        at += packed
    return table


def record_index(bundle: bytes) -> list[list]:
    """[record id, frame, offset in the frame, length] of every record."""
    start, size, _ = seek_table(bundle)[-1]
    return json.loads(zstandard.ZstdDecompressor().decompress(bundle[start + 8:start + size]))


def read_frame(bundle: bytes, frame: tuple[int, int, int]) -> bytes:
    start, packed, plain = frame
    return zstandard.ZstdDecompressor().decompress(bundle[start:start + packed], max_output_size=plain)


def read_record(bundle: bytes, name: str) -> bytes:
    """One record, from the one frame that holds it."""
    _, frame, at, size = next(entry for entry in record_index(bundle) if entry[0] == name)
    return read_frame(bundle, seek_table(bundle)[frame])[at:at + size]


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  least_bytes: int = 0, frame_bytes: int = 1 << 20, bundle_bytes: int = 32 << 20) -> None:
    """Write one record per page into bundles below `path`, on any file system that Spark writes to.

    Of pages with equal payloads of at least `least_bytes` bytes the one with
    the largest key is a response and the others revisit it. A NULL payload is
    empty. Rows that repeat a key are told apart by their payload only: equal
    rows are all responses.
    """
    rows = pages.select(F.col(key).cast("string").alias("name"), F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    firsts = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    # A revisit needs its payload's length and digest only.
    ready = (rows.join(firsts, "digest", "left")
             .withColumn("refers_to", F.when(F.col("first") != F.col("key"), F.col("first").cast("string")))
             .select("name", "url", "payload", "refers_to"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = Bundle(frame_bytes)
        for rows in batches:
            for name, address, body, first in rows.itertuples(index=False):
                body, name = bytes(body), "" if name is None else name
                bundle.add(ID.format(name), record(name, address, body, payload_digest(body), first))
                if bundle.size() >= bundle_bytes:
                    yield pd.DataFrame({"file": [bundle.finish()[:-len(SEEK_END)]]})
                    bundle = Bundle(frame_bytes)
        if bundle.index:
            yield pd.DataFrame({"file": [bundle.finish()[:-len(SEEK_END)]]})

    # The text writer stores the bytes as they are and ends each file with the separator, which is
    # the seek table's last four bytes. So Spark's own committer keeps half-written files out.
    (ready.mapInPandas(pack, "file binary").select(F.col("file").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEK_END.decode("latin-1")).text(path))


RECORDS = "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of all bundles below `path`. Every stored payload is held against its digest."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for bundle in files["content"]:
                frames = seek_table(bundle)[:-1]
                index = iter(record_index(bundle))
                entry = next(index, None)
                for number, frame in enumerate(frames):
                    plain, out = read_frame(bundle, frame), []
                    while entry and entry[1] == number:
                        out.append(parse(plain[entry[2]:entry[2] + entry[3]], payloads))
                        entry = next(index, None)
                    yield pd.DataFrame(out, columns=["page", "url", "record_type", "refers_to", "payload_bytes",
                                                     "payload_digest", "payload"])

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
            .mapInPandas(unpack, RECORDS))


def parse(data: bytes, payloads: bool) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page = lambda name: PAGE.fullmatch(fields[name])[1] if name in fields else None
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"), size, digest,
            payload if payloads and fields["WARC-Type"] == "response" else None)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as a web archive into the shared work folder and list its records."""
    path = new_work_dir(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path, payloads=False).select(
        F.col("page").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"))
