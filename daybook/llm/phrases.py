"""Collocations: phrases whose words stand together more often than by chance.

Only phrases that occur ``least`` times matter, but no machine can hold a
counter for every phrase of a corpus. Two passes over the texts find them all:

1. Phrases are dealt to hash partitions. Each partition keeps a Misra-Gries
   summary: a limited number of counters, from which the smallest are dropped
   by lowering all of them. Summaries of parts of the corpus are merged the same
   way. No count falls short by more than mass / counters, so with more
   counters than mass / ``least`` every frequent phrase survives. Survivors
   mark their place in a sieve, a bit array of limited size.
2. Phrases that the sieve lets through are counted exactly, as texts. A rare
   phrase that slips through is dropped by its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.near_duplicates import FACTOR, LOWER, mixed, word_hashes
from daybook.llm.shared import slices, stored, table

LONGEST = 3
LEAST = 10
TOP = 2000
COVER_PERCENT = 50
SCALE = 1_000_000
SLICE_BYTES = 8 << 20
SUMMARY_PHRASES = 1 << 21
MOST_SIEVE_BITS = 1 << 30
TOP_BUCKETS = 64
#: What a byte is: 0 part of a word, 1 a blank between words, 2 the end of a piece.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts as numbers, whether the next word belongs to the same piece, and the word of each number."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.int64), np.zeros(0, bool), pa.array([], pa.string())
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    kind = KIND[data]
    inside = kind == 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]] | edge[:-1]))
    end = np.flatnonzero(inside & (np.r_[~inside[1:], True] | edge[1:])) + 1
    letters = LOWER.astype(np.uint8)[data[inside]]
    begins = np.r_[0, np.cumsum(end - start)].astype(np.int32)
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(begins), pa.py_buffer(letters)).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == 2), start) + np.searchsorted(offsets, start, "right")
    return words.indices.to_numpy().astype(np.int64), piece[1:] == piece[:-1], words.dictionary


def distinct_rows(columns: list[np.ndarray], limit: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of columns of numbers below ``limit``, and how often each occurs."""
    width = max(1, (limit - 1).bit_length())
    if width * len(columns) > 63:
        found, counts = np.unique(np.stack(columns, 1), axis=0, return_counts=True)
        return list(found.T), counts
    packed = columns[0]
    for column in columns[1:]:
        packed = packed << width | column
    found, counts = np.unique(packed, return_counts=True)
    return [found >> width * k & (1 << width) - 1 for k in reversed(range(len(columns)))], counts


class LanguagePhrases:
    """The distinct phrases of up to ``longest`` words in texts of one language, with exact counts."""

    def __init__(self, lang: str, texts: pa.Array, longest: int):
        words, joined, self.vocabulary = numbered_words(texts)
        self.lang, self.words = lang, len(words)
        whole = np.ones(len(words), bool)
        self.by_size = []
        for size in range(1, min(longest, len(words)) + 1):
            if size > 1:
                whole = whole[:-1] & joined[size - 2 :]
            columns = [words[k : len(words) - size + 1 + k][whole] for k in range(size)]
            self.by_size.append(distinct_rows(columns, len(self.vocabulary)))

    def hashes(self) -> list[np.ndarray]:
        """For each size a hash of language and phrase, the same in all tasks."""
        each = word_hashes(self.vocabulary)[0]
        salt = np.uint64(xxhash.xxh64_intdigest(self.lang))
        factors = [np.uint64(pow(FACTOR, k + 2, 1 << 64)) for k in range(len(self.by_size))]
        return [mixed(sum(each[c] * f for c, f in zip(columns, factors, strict=False)) + salt) for columns, _ in self.by_size]

    def texts(self, size: int, chosen: np.ndarray) -> pa.Array:
        """The chosen phrases of a size as texts."""
        parts = [self.vocabulary.take(pa.array(c[chosen])) for c in self.by_size[size - 1][0]]
        return pc.binary_join_element_wise(*parts, " ")


def phrases_by_language(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[LanguagePhrases]:
    for batch in slices(batches, SLICE_BYTES):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            yield LanguagePhrases(lang, own.column("text"), longest)


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Summary:
    """A Misra-Gries summary that misses no key which occurs ``least`` times in ``mass`` occurrences."""

    def __init__(self, mass: int, least: int):
        self.least, self.counters, self.lowered = least, mass // least + 1, 0
        self.keys, self.counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting += len(keys)
        if self.waiting > self.counters:
            self._merge()

    def _merge(self) -> None:
        keys, counts = merged(self.keys, self.counts)
        if len(keys) > self.counters:
            most = np.partition(counts, len(keys) - self.counters - 1)[len(keys) - self.counters - 1]
            self.lowered += int(most)
            keys, counts = keys[counts > most], counts[counts > most] - most
        self.keys, self.counts, self.waiting = [keys], [counts], 0

    def survivors(self) -> np.ndarray:
        """All keys that may occur ``least`` times."""
        self._merge()
        return self.keys[0][self.counts[0] + self.lowered >= self.least]


class Sieve:
    """Where a phrase's hash belongs: a partition, a key within it, and a bit of the sieve."""

    def __init__(self, parts: int, bits: int):
        self.parts, self.part_bits = parts, -(-bits // parts // 8) * 8

    def part(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def bit(self, keys: np.ndarray) -> np.ndarray:
        """The bit of a key within its partition's stretch of the sieve."""
        return (keys.astype(np.uint64) * np.uint64(self.part_bits) >> np.uint64(32)).astype(np.int64)

    def passes(self, hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
        at = self.part(hashes) * self.part_bits + self.bit(hashes.astype(np.uint32))
        return marks[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def summaries(texts: DataFrame, sieve: Sieve, longest: int) -> DataFrame:
    """For each part of the corpus and hash partition: a row with its mass, then one with phrase keys and counts."""
    names = ["part", "mass", "phrases", "counts"]

    def dealt(hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        found, often = merged(hashes, counts)
        ends = np.searchsorted(sieve.part(found), np.arange(sieve.parts + 1))
        part, offsets = pa.array(np.arange(sieve.parts), pa.int32()), pa.array(ends, pa.int32())
        total = np.r_[0, np.cumsum(often)]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (found.astype(np.uint32).view(np.int32), often.astype(np.int32))]
        none = pa.nulls(sieve.parts, pa.list_(pa.int32()))
        masses = pa.RecordBatch.from_arrays([part, pa.array(np.diff(total[ends])), none, none], names=names)
        contents = pa.RecordBatch.from_arrays([part, pa.nulls(sieve.parts, pa.int64()), *lists], names=names)
        return pa.Table.from_batches([masses, contents]).combine_chunks().to_batches()[0]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, waiting = [], [], 0
        for found in phrases_by_language(batches, longest):
            hashes += found.hashes()
            counts += [c for _, c in found.by_size]
            waiting += sum(len(c) for _, c in found.by_size)
            if waiting > SUMMARY_PHRASES:
                yield dealt(hashes, counts)
                hashes, counts, waiting = [], [], 0
        if waiting:
            yield dealt(hashes, counts)

    return texts.mapInArrow(work, "part int, mass long, phrases array<int>, counts array<int>")


def sieve_marks(texts: DataFrame, sieve: Sieve, longest: int, least: int) -> np.ndarray:
    """The sieve with the bits of all phrases that may occur ``least`` times."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        for batch in batches:
            masses = batch.column("mass")
            mass += pc.sum(masses).as_py() or 0
            for row in np.flatnonzero(pc.is_null(masses).to_numpy(zero_copy_only=False)).tolist():
                summary = summary or Summary(mass, least)
                part = batch.column("part")[row].as_py()
                keys, counts = (batch.column(c)[row].values.to_numpy() for c in ("phrases", "counts"))
                summary.add(keys.view(np.uint32), counts.astype(np.int64))
        if summary:
            bits = np.zeros(sieve.part_bits, np.uint8)
            bits[sieve.bit(summary.survivors())] = 1
            marks = np.packbits(bits, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "marks": pa.array([marks], pa.binary())})

    dealt = summaries(texts, sieve, longest).repartitionById(sieve.parts, F.col("part")).sortWithinPartitions(F.col("mass").isNull())
    marks = np.zeros(sieve.parts * sieve.part_bits // 8, np.uint8)
    for row in dealt.mapInArrow(work, "part int, marks binary").collect():
        start = row.part * sieve.part_bits // 8
        marks[start : start + sieve.part_bits // 8] = np.frombuffer(row.marks, np.uint8)
    return marks


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` and how often it occurs, for every phrase of up to ``longest`` words that occurs ``least`` times.

    The row with an empty ``phrase`` has the number of all words of the language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sieve = Sieve(parts, min(1 << max(16, (size // 4).bit_length()), MOST_SIEVE_BITS))
    shared = spark.sparkContext.broadcast(sieve_marks(texts, sieve, longest, least))
    names = ["lang", "phrase", "n"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in phrases_by_language(batches, longest):
            yield pa.RecordBatch.from_arrays([pa.array([found.lang]), pa.array([""]), pa.array([found.words], pa.int64())], names=names)
            for size, hashes in enumerate(found.hashes(), 1):
                chosen = np.flatnonzero(sieve.passes(hashes, shared.value))
                counts = pa.array(found.by_size[size - 1][1][chosen].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.repeat(found.lang, len(chosen)), found.texts(size, chosen), counts], names=names)

    counted = texts.mapInArrow(work, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counted.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def cohesion(a: str, first: str, rest: str) -> F.Column:
    """floor(1000000 a a / (first rest)), exact for counts up to 10^15."""
    wide = {c: F.col(c).cast("decimal(16,0)") for c in (a, first, rest)}
    over = (wide[a] * wide[a]).cast("decimal(31,0)") * F.lit(SCALE)
    under = (wide[first] * wide[rest]).cast("decimal(31,0)")
    return F.call_function("div", over, under)


def runs_of_words(size: int) -> F.Column:
    """All runs of ``size`` neighbours in the list ``words``."""
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return F.transform(starts, lambda k: F.array_join(F.slice("words", k, size), " "))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words by how firmly they hold together.

    Texts are split at ``. , ; : ! ?`` and line breaks into pieces and those at
    blanks and tabs into words, with A-Z in lower case. A phrase that occurs
    ``a`` times is cut in two where that scores lowest: a² over the product of
    the parts' counts ``l`` and ``r``, in millionths; ties go to the first cut.
    Phrases that stand inside a longer candidate for half of their
    occurrences or more are left out. Ties of rank go to the more frequent,
    then to the first phrase in byte order. ``n`` counts the language's words.

    Texts without a language count as ``und``. Null and empty texts have no
    words; repeated rows count as often as they occur; long texts are read
    whole; other columns are ignored; an empty table gives no rows.
    """
    counts = frequent_phrases(docs, longest, least)
    words = F.split("phrase", " ")
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = candidates.select("lang", "phrase", "a", "words", cut.alias("k"))
    left, right = (
        counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)) for part, count in (("first", "l"), ("rest", "r"))
    )
    first = F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")
    rest = F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", first.alias("first"), rest.alias("rest")).join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    lowest = F.min(F.struct(cohesion("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest)

    inner = [F.when(F.size("words") > size, runs_of_words(size)) for size in range(2, longest)]
    if inner:
        inside = candidates.select("lang", "a", F.explode(F.flatten(F.array_compact(F.array(*inner)))).alias("phrase"))
        inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
        scored = scored.join(inside, ["lang", "phrase"], "left").where(F.expr(f"covered is null or 100 * covered < {COVER_PERCENT} * a"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    bucket = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_BUCKETS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(bucket)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest collocations of two or three words in each language of the corpus."""
    return collocations(table(spark, folder, "documents"))
