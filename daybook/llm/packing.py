"""Packing of tokenised documents into training sequences of several lengths.

Every document is cut into whole windows of the longest tier and one rest. A
rest opens a window in the smallest tier that holds it. Tiers are packed from
the longest down; what a window has left is filled with whole rests of
shorter tiers, longest first, and last with the head of another rest. So a
window is full unless a task has run out of documents.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.shared import slices, table
from daybook.llm.tokens import SLICE_BYTES, tokenizer_of

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 64 * 2048
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "padded_to int, step long, ids binary"
)


class Packer:
    """Packs rests of documents into windows; keeps only the rests of one slice of rows."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_sequence: int):
        self.tiers = tiers
        self.step_tokens = step_tokens
        self.sequence = first_sequence
        self.first_step = first_sequence
        self.windows = dict.fromkeys(tiers, 0)
        self.rests: list[tuple[int, int, int]] = []  # length, document, start; ascending
        self.pieces: list[tuple[int, int, int, int, int, int, int]] = []

    def add(self, doc: int, tokens: int) -> None:
        longest = self.tiers[-1]
        whole = tokens - tokens % longest
        for start in range(0, whole, longest):
            self._close([(doc, start, longest)], longest)
        if tokens > whole:
            self.rests.append((tokens - whole, doc, whole))

    def pack(self) -> None:
        """Empty the rests into windows, each of the smallest tier that holds its longest piece."""
        self.rests.sort()
        while self.rests:
            length, doc, start = self.rests.pop()
            tier = next(t for t in self.tiers if t >= length)
            pieces, room = [(doc, start, length)], tier - length
            while room and self.rests:
                at = bisect_right(self.rests, (room, float("inf"), 0)) - 1
                size, doc, start = self.rests.pop(max(at, 0))
                taken = min(size, room)
                pieces.append((doc, start, taken))
                if size > taken:
                    insort(self.rests, (size - taken, doc, start + taken))
                room -= taken
            self._close(pieces, tier)

    def _close(self, pieces: list[tuple[int, int, int]], tier: int) -> None:
        # A step takes windows of one tier only, as many as make up the same number of tokens.
        group = self.windows[tier] * tier // self.step_tokens
        step = self.first_step + group * len(self.tiers) + self.tiers.index(tier)
        self.windows[tier] += 1
        total, offset = sum(p[2] for p in pieces), 0
        padded = self.tiers[-1] if total & (total - 1) else total
        for doc, start, length in pieces:
            self.pieces.append((doc, start, length, self.sequence, offset, padded, step))
            offset += length
        self.sequence += 1


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the end id alone; repeated rows are packed one by one; an
    empty table gives no rows. Each task packs what it reads, so nothing is
    shuffled and no document count limits a task; only the last windows of
    each slice of rows may end short and then are padded to the longest tier.
    ``padded_to`` is the length of the padded sequence: its own if that is a
    power of two, else the longest tier.
    ``step`` groups windows of one tier into training steps of equal tokens.
    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary)
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 36)
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches, SLICE_BYTES):
            ids, counts = tokenizer.encode(batch.column("text"))
            data, texts, at = memoryview(ids.astype("<u4").tobytes()), [], 0
            for doc, count in enumerate(counts.tolist()):
                texts.append(bytes(data[4 * at : 4 * (at + count)]) + end)
                at += count
                packer.add(doc, count + 1)
            packer.pack()
            pieces, packer.pieces = packer.pieces, []
            doc, start, length, sequence, offset, padded, step = (list(c) for c in zip(*pieces, strict=True))
            cut = [texts[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([zlib.crc32(c) for c in cut], pa.int64()),
                    pa.array([len(texts[d]) // 4 for d in doc], pa.int64()),
                    pa.array(sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                    pa.array(padded, pa.int32()),
                    pa.array(step, pa.int64()),
                    pa.array(cut if with_ids else [None] * len(cut), pa.binary()),
                ],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_to", "step", "ids"],
            )

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, SCHEMA)
    return packed if with_ids else packed.drop("ids")


def packed_sequences(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with end id 1."""
    return pack_corpus(table(spark, folder, "documents"), vocabulary_file)


def pack_corpus(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Pack with the byte-level vocabulary in ``TOKENIZER_DIR`` unless another file is named."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return pack_documents(docs, file.read(), end_id=1, with_ids=False)
