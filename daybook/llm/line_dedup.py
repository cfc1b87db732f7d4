"""Lines that repeat across documents, the longer ones up to one changed word.

Every line but the earliest of equal ones goes, however short. In a line of a
few words one changed word makes another line, so only longer ones are also
compared up to one edit. Two lines are within one edit when inserting, deleting or replacing a word
makes them equal; that is so when they share a deletion variant: the line
itself or the line without one of its words. Variants are joined as hashes,
partners are verified, and every line but the earliest goes.

Most lines have no partner. Since one edit leaves the first or the last half
of a line as it was, only lines that share a half with another line emit
their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.near_duplicates import FACTOR, mixed, powers, word_hashes
from daybook.llm.shared import passing_tables, row_key, slices, stored, table, texts_by_id

LEAST_WORDS = 10
INVERSE = np.uint64(pow(FACTOR, -1, 1 << 64))
HALVES = [f"half_{k}" for k in range(4)]


def half(words: np.ndarray) -> np.ndarray:
    """Words compared at either end; equal for most neighbouring lengths."""
    return (words - 1) // 8 * 4


class Lines:
    """Word hashes of the long enough lines of a column of texts."""

    def __init__(self, texts: pa.Array, least_words: int = 1):
        lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        sizes = pc.list_value_length(lists).to_numpy()
        self.hashes, words = word_hashes(lists.flatten())
        row = np.repeat(np.arange(len(sizes)), sizes)
        number = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ends = np.cumsum(words)
        long = words >= least_words
        self.row, self.number, self.words, self.end = row[long], number[long], words[long], ends[long]
        self.start = self.end - self.words
        place = np.arange(len(self.hashes)) - np.repeat(ends - words, words)
        power = powers(1 << int(words.max(initial=1)).bit_length())
        self.ahead = np.r_[np.uint64(0), np.cumsum(self.hashes * power[place])]
        self.behind = np.r_[np.uint64(0), np.cumsum(self.hashes * power[np.repeat(words, words) - place - 1])]

    def whole(self) -> np.ndarray:
        return mixed(self.ahead[self.end] - self.ahead[self.start] + self.words.astype(np.uint64))

    def halves(self, least_words: int) -> list[pa.Array]:
        """Hashes of the first and last words, at the lengths that a line with one word more or less also uses.

        Lines of fewer than ``least_words`` words have none.
        """
        out = []
        for more in (0, 1):
            size = half(self.words + more)
            none = pa.array((self.words < least_words) | ((more == 1) & (size == half(self.words))))
            first = self.ahead[self.start + size] - self.ahead[self.start]
            last = self.behind[self.end] - self.behind[self.end - size]
            for side, value in enumerate((first, last)):
                key = mixed(value + (2 * size + side).astype(np.uint64) * np.uint64(FACTOR)).view(np.int64)
                out.append(pc.if_else(none, pa.scalar(None, pa.int64()), pa.array(key)))
        return out

    def variants(self, line: int) -> np.ndarray:
        """The line's own hash, then its hashes without each word."""
        start, end = self.start[line], self.end[line]
        before = self.ahead[start:end] - self.ahead[start]
        after = self.ahead[end] - self.ahead[start + 1 : end + 1]
        without = before + after * INVERSE + np.uint64(end - start - 1)
        return np.r_[mixed(self.ahead[end : end + 1] - self.ahead[start] + np.uint64(end - start)), mixed(without)]


def list_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Every line that has a word: document, line number, hash and, from ``least_words`` words, half hashes."""

    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(batch.column("text"))
            columns = [batch.column("doc_id").take(pa.array(lines.row)), pa.array(lines.number, pa.int32()), pa.array(lines.whole().view(np.int64))]
            yield pa.RecordBatch.from_arrays([*columns, *lines.halves(least_words)], names=["doc_id", "line", "hash", *HALVES])

    return docs.mapInArrow(work, f"doc_id {kind}, line int, hash long, " + ", ".join(f"{h} long" for h in HALVES))


def emit_variants(docs: DataFrame, least_words: int) -> DataFrame:
    """For the lines numbered in ``lines``: word hashes, and each variant with the word it leaves out (-1: none)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(batch.column("text"), least_words)
            wanted = [set(w) for w in batch.column("lines").to_pylist()]
            found = [k for k, (row, n) in enumerate(zip(lines.row.tolist(), lines.number.tolist(), strict=True)) if n in wanted[row]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(lines.row[found])),
                    pa.array(lines.number[found], pa.int32()),
                    pa.array([lines.hashes[lines.start[k] : lines.end[k]].view(np.int64) for k in found], pa.list_(pa.int64())),
                    pa.array([lines.variants(k).view(np.int64) for k in found], pa.list_(pa.int64())),
                ],
                names=["doc_id", "line", "words", "variants"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "lines").mapInArrow(work, f"doc_id {kind}, line int, words array<long>, variants array<long>")


def within_one_edit(a: F.Column, b: F.Column) -> F.Column:
    """Whether two word sequences are equal but for one inserted, deleted or replaced word."""

    def agreeing(x: F.Column, y: F.Column) -> F.Column:
        both = F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False)))
        return F.coalesce(F.nullif(F.array_position(both, F.lit(False)), F.lit(0)) - 1, F.size(both))

    longest = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (agreeing(a, b) + agreeing(F.reverse(a), F.reverse(b)) >= longest - 1)


def earliest_partners(variants: DataFrame) -> DataFrame:
    """For each distinct line the earliest other line within one edit, if that comes first.

    Lines that leave out a word at the same place and then agree differ in
    that word alone, so minima by variant and place stand for all pairs.
    """
    at = F.struct("doc_id", "line").alias("at")
    rows = variants.select(at, F.posexplode("variants").alias("place", "variant"))
    least = rows.groupBy("variant", "place").agg(F.min("at").alias("least"))
    same = Window.partitionBy("variant")
    whole = F.min(F.when(F.col("place") == 0, F.col("least"))).over(same)
    shorter = F.min(F.when(F.col("place") > 0, F.col("least"))).over(same)
    best = F.when(F.col("place") == 0, shorter).otherwise(F.least("least", whole))
    best = least.select("variant", "place", best.alias("partner"))
    partner = rows.join(best, ["variant", "place"]).where("partner < at").groupBy("at").agg(F.min("partner").alias("partner"))
    words = variants.select(at, "words")
    pairs = partner.join(words, "at").join(words.select(F.col("at").alias("partner"), F.col("words").alias("other")), "partner")
    return pairs.where(within_one_edit(F.col("words"), F.col("other"))).select("at", "partner")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines that stand earlier already: ``doc_id``, ``line`` (from 0) and the earliest such place.

    Lines of ``least_words`` words or more also repeat those that differ in one word.
    """
    docs, _ = texts_by_id(docs)
    lines = stored(list_lines(docs, least_words), "lines")
    place = F.struct("doc_id", "line")
    distinct = lines.groupBy("hash").agg(F.min(place).alias("at"), F.count(F.lit(1)).alias("copies"), *[F.min(h).alias(h) for h in HALVES])
    distinct = stored(distinct, "distinct-lines")
    halves = distinct.select("at", F.explode(F.array(*HALVES)).alias("half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    wanted = halves.join(shared.select("half"), "half").groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_set("at.line").alias("lines"))
    variants = stored(emit_variants(docs.join(wanted, "doc_id"), least_words), "line-variants")
    near = earliest_partners(variants)
    first = distinct.join(near, "at", "left").where("copies > 1 or partner is not null")
    first = first.select("hash", F.least("at", "partner").alias("earliest"))
    return lines.join(first, "hash").where(place > F.col("earliest")).select("doc_id", "line", "earliest")


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without lines that stand in an earlier place, and ``lines_dropped``.

    Places are ordered by ``doc_id`` and line. Lines are compared by their
    words, A-Z in lower case; those of ``least_words`` words or more also count
    as repeated when one word differs. Lines without words stay. Null and empty texts stay as they are; a text may become empty.
    Rows that repeat a ``doc_id`` count as one document; other columns pass
    through, but for one that is named ``lines_dropped`` already; an empty table
    gives no rows.
    """
    with passing_tables(docs.sparkSession):
        repeated = repeated_lines(docs, least_words).groupBy("doc_id").agg(F.collect_set("line").alias("repeated"))
        repeated = stored(repeated, "repeated-lines", keep=True)
    others = [c for c in docs.columns if c not in ("text", "lines_dropped")]
    rows = docs.select("text", F.struct(*others).alias("others"))
    joined = rows.join(repeated, F.col("others.doc_id") == F.col("doc_id"), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda _, k: ~F.array_contains("repeated", k))
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = {c: F.col("others").getField(c) for c in others} | {"text": text}
    dropped = F.coalesce(F.array_size("repeated"), F.lit(0)).alias("lines_dropped")
    return joined.select(*[columns[c].alias(c) for c in docs.columns if c in columns], dropped)


def each_line_once(docs: DataFrame) -> DataFrame:
    """``without_repeated_lines`` for a table just read from files; rows that share a ``doc_id`` or have none count one by one."""
    others = [c for c in docs.columns if c not in ("text", "lines_dropped")]
    keyed = docs.select(row_key().alias("doc_id"), "text", F.struct(*others).alias("document"))
    once = without_repeated_lines(keyed)
    columns = [F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns if c != "lines_dropped"]
    return once.select(*columns, "lines_dropped")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each repeated line kept only where it stands first."""
    return each_line_once(table(spark, folder, "documents"))
