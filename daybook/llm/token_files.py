"""Token ids in files of patched frame-of-reference blocks.

A file holds the ids of many documents in a row, in blocks of 1024:

* block: minimum (uint32), bit width (uint8), number of exceptions (uint16);
  the differences to the minimum as ``width`` planes of 1024 bits each; then
  the exceptions' places (uint16) and differences (uint32). The width is the
  one that fits the given share of the differences; the rest are exceptions.
* documents: ids (int64), whether the id is set (uint8), ends (uint64, in ids)
* block starts (uint64 each), then a footer with the counts and ``PFOR``.

Any range of ids is read by the index of block starts alone.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.shared import open_input, open_output, scratch, slices, stored, table
from daybook.llm.tokens import SLICE_BYTES, tokenizer_of

BLOCK = 1024
FITTING_SHARE = 0.95
HEAD = struct.Struct("<IBH")
FOOTER = struct.Struct("<QQQQ4s")
BLOCKS_AT_ONCE = 256


def encode_blocks(ids: np.ndarray, share: float = FITTING_SHARE) -> list[bytes]:
    """Whole blocks of ``BLOCK`` ids, each packed on its own."""
    values = ids.reshape(-1, BLOCK)
    least = values.min(axis=1)
    rest = values - least[:, None]
    at = min(int(share * BLOCK), BLOCK - 1)
    fitting = np.partition(rest, at, axis=1)[:, at]
    widths = np.frexp(fitting.astype(np.float64))[1]
    packed: list[bytes] = [b""] * len(values)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        own = rest[rows]
        planes = np.empty((len(rows), width, BLOCK // 8), np.uint8)
        for bit in range(width):
            planes[:, bit] = np.packbits((own >> np.uint32(bit)).astype(np.uint8) & 1, axis=1)
        large = own.astype(np.uint64) >> np.uint64(width) > 0
        for k, row in enumerate(rows.tolist()):
            places = np.flatnonzero(large[k])
            head = HEAD.pack(int(least[row]), width, len(places))
            packed[row] = head + planes[k].tobytes() + places.astype("<u2").tobytes() + own[k][places].astype("<u4").tobytes()
    return packed


def decode_blocks(data: bytes, starts: list[int]) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    heads = [HEAD.unpack_from(data, s) for s in starts]
    widths = np.array([h[1] for h in heads])
    out = np.empty((len(starts), BLOCK), np.uint32)
    raw = np.frombuffer(data, np.uint8)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        size = width * BLOCK // 8
        begins = np.array([starts[r] + HEAD.size for r in rows])
        planes = raw[begins[:, None] + np.arange(size)].reshape(len(rows), width, BLOCK // 8)
        values = np.zeros((len(rows), BLOCK), np.uint32)
        for bit in range(width):
            values |= np.unpackbits(planes[:, bit], axis=1).astype(np.uint32) << np.uint32(bit)
        out[rows] = values
    for row, (start, (least, width, exceptions)) in enumerate(zip(starts, heads, strict=True)):
        if exceptions:
            at = start + HEAD.size + width * BLOCK // 8
            places = np.frombuffer(data, "<u2", exceptions, at)
            out[row][places] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
        out[row] += np.uint32(least)
    return out.reshape(-1)


class TokenFileWriter:
    """Writes one file; holds back less than a block of ids."""

    def __init__(self, uri: str):
        self.file = open_output(uri)
        self.at = 0
        self.starts: list[int] = []
        self.rest = np.zeros(0, np.uint32)
        self.docs: list[tuple[int | None, int]] = []
        self.count = 0

    def write(self, docs: list[int | None], counts: list[int], ids: np.ndarray) -> None:
        for doc, count in zip(docs, counts, strict=True):
            self.count += count
            self.docs.append((doc, self.count))
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) - len(ids) % BLOCK
        self._blocks(ids[:whole])
        self.rest = ids[whole:]

    def _blocks(self, ids: np.ndarray) -> None:
        for first in range(0, len(ids), BLOCK * BLOCKS_AT_ONCE):
            for block in encode_blocks(ids[first : first + BLOCK * BLOCKS_AT_ONCE]):
                self.starts.append(self.at)
                self.at += len(block)
                self.file.write(block)

    def close(self) -> None:
        if len(self.rest):
            self._blocks(np.pad(self.rest, (0, BLOCK - len(self.rest)), mode="edge"))
        names = np.array([doc or 0 for doc, _ in self.docs], "<i8").tobytes()
        known = np.array([doc is not None for doc, _ in self.docs], np.uint8).tobytes()
        ends = np.array([end for _, end in self.docs], "<u8").tobytes()
        starts = np.array([*self.starts, self.at], "<u8").tobytes()
        footer = FOOTER.pack(self.count, len(self.docs), len(self.starts), self.at, b"PFOR")
        self.file.write(names + known + ends + starts + footer)
        self.file.close()


class TokenFileReader:
    """Reads documents' ends and any range of blocks of one file."""

    def __init__(self, uri: str):
        self.file = open_input(uri)
        size = self.file.size()
        self.count, docs, blocks, at, mark = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if mark != b"PFOR":
            raise ValueError(f"not a token file: {uri}")
        index = self.file.read_at(size - FOOTER.size - at, at)
        known = np.frombuffer(index, np.uint8, docs, 8 * docs)
        names = np.frombuffer(index, "<i8", docs)
        self.docs = [n if k else None for n, k in zip(names.tolist(), known.tolist(), strict=True)]
        self.ends = np.frombuffer(index, "<u8", docs, 9 * docs).astype(np.int64)
        self.starts = np.frombuffer(index, "<u8", blocks + 1, 17 * docs).astype(np.int64)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to, without, place ``last``."""
        low, high = first // BLOCK, -(-last // BLOCK)
        begin = int(self.starts[low])
        data = self.file.read_at(int(self.starts[high]) - begin, begin)
        ids = decode_blocks(data, (self.starts[low:high] - begin).tolist())
        return ids[first - low * BLOCK : last - low * BLOCK]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> DataFrame:
    """Encode ``text`` of every row and write the ids in ascending ``doc_id`` order.

    Returns one row per file: its place in the order, its URI, the ids before
    it, and its ids and documents. A null text is empty and so has the end id
    only; a null id comes first; repeated rows are written one by one; an
    empty table writes nothing. A task that runs again writes a new file, and
    only files listed in the result belong to it.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, writer = tokenizer_of(vocabulary), TaskContext.get().partitionId(), None
        uri = f"{path}/{part:06d}-{uuid.uuid4().hex}.pfor"
        for batch in slices(batches, SLICE_BYTES):
            writer = writer or TokenFileWriter(uri)
            ids, counts = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            writer.write(batch.column("doc_id").to_pylist(), (counts + 1).tolist(), ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "uri": uri, "ids": writer.count, "docs": len(writer.docs)}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(work, "part long, uri string, ids long, docs long"), "token-files")
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("ids_before", F.coalesce(before, F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: its first place, its number of ids and their CRC-32."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            reader = TokenFileReader(file["uri"])
            sums, checksum, doc = [], 0, 0
            ends = reader.ends.tolist()
            for first in range(0, reader.count, BLOCK * BLOCKS_AT_ONCE):
                last = min(first + BLOCK * BLOCKS_AT_ONCE, reader.count)
                data, at = memoryview(reader.ids(first, last).astype("<u4").tobytes()), first
                while at < last:
                    to = min(ends[doc], last)
                    checksum = zlib.crc32(data[4 * (at - first) : 4 * (to - first)], checksum)
                    at = to
                    if to == ends[doc]:
                        sums.append(checksum)
                        checksum, doc = 0, doc + 1
            starts = np.concatenate([[0], reader.ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(reader.docs, pa.int64()),
                    pa.array(starts + file["ids_before"]),
                    pa.array(reader.ends - starts),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    spread = files.select("uri", "ids_before").repartition(max(1, files.count()))
    return spread.mapInArrow(work, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write the ids of all documents, end id 2 after each, to token files and read them back."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    return read_token_files(write_token_files(table(spark, folder, "documents"), scratch(spark, "token-data"), vocabulary, 2))
