"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, so that one frame can
be read without the rest of a bundle. A bundle ends with a seek table in a
skippable frame (the public seekable format): compressed and full size of
each frame, the number of frames, and the seekable magic number. The record
index maps each record's id to its frame and the offset inside it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.shared import open_input, open_output, scratch, slices, stored, table

FRAME_BYTES = 1 << 20
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
URI_MARKS = "%/:?#[]@!$&'()*+,;=~"
INDEX = "uri string, frame int, records array<struct<record_id:long, offset:long, length:long>>"


def record_name(record_id: int | None) -> str:
    return f"<urn:x-record:{'' if record_id is None else record_id}>"


def record_id_of(name: str) -> int | None:
    value = name.strip("<>").rpartition(":")[2]
    return int(value) if value else None


def warc_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, with the payload's length, and drops the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: {record_name(record_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or record_name(record_id).strip('<>'), safe=URI_MARKS)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if is_revisit:
        head.append(f"WARC-Refers-To: {record_name(refers_to)}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one record; fails if a response's payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "record_id": record_id_of(fields["WARC-Record-ID"]),
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": None if response else record_id_of(fields["WARC-Refers-To"]),
        "payload": payload if response else None,
    }


class BundleWriter:
    """Writes records to frames of about ``frame_bytes`` each."""

    def __init__(self, uri: str, frame_bytes: int = FRAME_BYTES):
        self.uri = uri
        self.file = open_output(uri)
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.sizes: list[tuple[int, int]] = []
        self.frame: list[bytes] = []
        self.records: list[dict] = []
        self.length = 0

    def add(self, record_id: int | None, record: bytes) -> dict | None:
        """The index row of a frame, if this record has filled it."""
        self.records.append({"record_id": record_id, "offset": self.length, "length": len(record)})
        self.frame.append(record)
        self.length += len(record)
        return self.flush() if self.length >= self.frame_bytes else None

    def flush(self) -> dict | None:
        if not self.frame:
            return None
        packed = self.compressor.compress(b"".join(self.frame))
        self.file.write(packed)
        row = {"uri": self.uri, "frame": len(self.sizes), "records": self.records}
        self.sizes.append((len(packed), self.length))
        self.frame, self.records, self.length = [], [], 0
        return row

    def close(self) -> None:
        entries = b"".join(struct.pack("<II", *size) for size in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, uri: str):
        self.file = open_input(uri)
        end = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"no seek table: {uri}")
        entries = struct.iter_unpack("<II", self.file.read_at(8 * frames, end - 9 - 8 * frames))
        self.places, at = [], 0
        for packed, full in entries:
            self.places.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: of equal payloads of at least ``least_bytes``, the largest record id."""
    keyed = pages.withColumn("_key", F.sha2("payload", 256))
    copies = (
        keyed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("_key")
        .agg(F.max("record_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    return keyed.join(copies, "_key", "left").drop("_key")


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record per row of ``record_id``, ``url``, ``payload`` and ``refers_to``; returns the record index.

    The row that ``refers_to`` names is a response, others with one are
    revisits, rows without are responses. One row per frame lists its
    records. Rows with the same id and payload as the response are responses
    too. A task that runs again writes a new bundle, and only those in the
    index count. An empty table writes nothing.
    """
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        schema = pa.schema(
            [
                ("uri", pa.string()),
                ("frame", pa.int32()),
                ("records", pa.list_(pa.struct([("record_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())]))),
            ]
        )
        for batch in slices(batches):
            writer = writer or BundleWriter(f"{path}/{uuid.uuid4().hex}.warc.zst")
            for record_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                revisit = refers_to is not None and refers_to != record_id
                full = writer.add(record_id, warc_record(record_id, url, payload, refers_to, revisit, stamp))
                if full:
                    yield pa.RecordBatch.from_pylist([full], schema)
        if writer:
            last = writer.flush()
            writer.close()
            if last:
                yield pa.RecordBatch.from_pylist([last], schema)

    rows = pages.select("record_id", "url", "payload", "refers_to")
    return stored(rows.mapInArrow(work, INDEX), "warc-index")


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the index lists, each read from its own frame."""
    fields = ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(fields, types, strict=True))[: 6 if with_payload else 5])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, uri = None, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["uri"] != uri:
                uri = row["uri"]
                reader = BundleReader(uri)
            data = reader.frame(row["frame"])
            found = [parse_record(data[r["offset"] : r["offset"] + r["length"]]) for r in row["records"]]
            yield pa.RecordBatch.from_pylist(found, schema)

    columns = "record_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    spread = index.repartition(index.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInArrow(work, columns + ", payload binary" * with_payload)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, equal pages as revisits of the latest, and list the records read back."""
    pages = table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    index = write_archives(with_revisits(pages), scratch(spark, "warc"))
    return read_archives(index, with_payload=False).withColumnRenamed("record_id", "page_id")
