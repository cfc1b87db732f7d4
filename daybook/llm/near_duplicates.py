"""An exact Jaccard join of documents as points of a metric space.

The distance of two documents is one minus the Jaccard similarity of their
word shingles. Documents that share no shingle are all at distance 1, so a
pivot tells nothing about most of them. The join therefore starts from regions
of documents that share a selective shingle:

1. Equal sets collapse to one point.
2. Each set offers its lowest shingle hashes as keys, half as many again as
   two linked sets can differ in. Linked sets then share a known number of
   keys. A point with fewer shared keys is linked with nothing; the others
   may leave out as many of their most frequent keys, less one, and still meet
   every partner. For the points left, the same is done with their whole sets as
   keys. The points that keep a key then form its region.
3. In each region all points are measured against a pivot. Those within the
   threshold are linked to it. By the triangle inequality two linked points lie
   in the same or in neighbouring rings around the pivot, so each ring, with
   a copy of the ring below, is a region of the next level. Regions whose
   points are connected already are done.
4. What the last level leaves is compared directly, each pair in the first
   region it shares. Sizes and parity bits rule out most pairs: two sets
   differ in at least as many shingles as bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.shared import passing_tables, slices, stored, table, texts_by_id

LEVELS = 2
BIT_WORDS = 8
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
FACTOR = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, FACTOR, np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts in a row, A-Z lower-cased, and each text's number of words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = IN_WORD[data]
    fresh = np.r_[True, ~inside[:-1]]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(inside & fresh)
    counts = np.diff(np.searchsorted(start, offsets))
    if not len(start):
        return np.zeros(0, np.uint64), counts
    length = np.diff(np.r_[start, len(data)])
    place = np.arange(start[0], len(data)) - np.repeat(start, length)
    power = powers(1 << int(place.max()).bit_length())
    value = (LOWER[data[start[0] :]] + np.uint64(1)) * power[place] * inside[start[0] :]
    return mixed(np.add.reduceat(value, start - start[0])), counts


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct shingles; a shorter text is one shingle, an empty one none."""
    hashes, counts = word_hashes(texts)
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        joined[: len(hashes) - k] += hashes[k:] * np.uint64(pow(FACTOR, k + 2, 1 << 64))
    joined = mixed(joined)
    ends = np.cumsum(counts)
    for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
        if count >= words:
            own = np.sort(joined[end - count : end - words + 1])
            yield own[np.r_[True, own[1:] != own[:-1]]]
        elif count:
            factors = np.array([pow(FACTOR, k + 2, 1 << 64) for k in range(count)], np.uint64)
            yield mixed((hashes[end - count : end] * factors).sum(keepdims=True) + np.uint64(count))
        else:
            yield np.zeros(0, np.uint64)


def prefix(size, percent: int):
    """How many keys a set of this size offers."""
    spare = size - -(-size * percent // 100)
    return np.minimum(size, spare * 3 // 2 + 1)


@lru_cache(maxsize=100_000)
def shared_keys(size: int, percent: int) -> int:
    """How many keys a set of this size shares at least with any linked set."""
    other = np.arange(-(-size * percent // 100), size * 100 // percent + 1)
    common = -(-(size + other) * percent // (100 + percent))
    return int((np.minimum(prefix(size, percent) - size, prefix(other, percent) - other) + common).min())


def set_hash(own: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    spread = mixed(own ^ np.uint64(FACTOR))
    return spread.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(spread)) if len(own) else np.uint64(0)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit hash of the set, its keys, and how many of them a linked set shares."""
    texts, kind = texts_by_id(docs)
    columns = f"doc_id {kind}, n_shingles long, low long, high long, keys array<long>, needed int"
    names = ["doc_id", "n_shingles", "low", "high", "keys", "needed"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, hashes, keys = [], [], []
            for own in shingle_sets(batch.column("text"), words):
                sizes.append(len(own))
                hashes.append(set_hash(own))
                keys.append(own[: prefix(len(own), percent)])
            low, high = np.array(hashes, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            ends = np.cumsum([0, *map(len, keys)])
            needed = [shared_keys(size, percent) if size else 0 for size in sizes]
            flat = pa.array(np.concatenate(keys).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(low),
                    pa.array(high),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                    pa.array(needed, pa.int32()),
                ],
                names=names,
            )

    return texts.mapInArrow(work, columns)


def parity(own: np.ndarray) -> np.ndarray:
    """For each of 512 hash classes, whether the set has an odd number of shingles in it."""
    counts = np.bincount((mixed(own) >> np.uint64(55)).astype(np.int64), minlength=64 * BIT_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def with_sets(docs: DataFrame, words: int) -> DataFrame:
    """The shingle set of each ``text``, its parity bits, and the low half of its hash as ``point``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            points = np.array([set_hash(own)[0] for own in sets], np.uint64).view(np.int64)
            shingles = pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64()))
            bits = pa.array([parity(own) for own in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(points), shingles, bits], names=["point", "shingles", "bits"])

    return docs.select("text").mapInArrow(work, "point long, shingles array<long>, bits array<long>")


def key_regions(points: DataFrame) -> DataFrame:
    """``region`` and ``point``: the points that meet in a key which neither can do without."""
    keyed = points.select("point", "needed", F.explode("keys").alias("key"))
    often = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("points")).where("points > 1")
    shared = keyed.join(often, "key").groupBy("point", "needed").agg(F.sort_array(F.collect_list(F.struct("points", "key"))).alias("keys"))
    rarest = F.slice("keys", F.lit(1), F.size("keys") - F.col("needed") + 1)
    return shared.where(F.size("keys") >= F.col("needed")).select(F.explode(rarest).alias("kept"), "point").select(F.col("kept.key").alias("region"), "point")


def open_regions(members: DataFrame) -> DataFrame:
    """Regions that hold points of several components, each set of points once."""
    found = members.groupBy("region").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(F.shiftright(F.xxhash64("point"), 24)).alias("first_sum"),
        F.sum(F.shiftright(F.xxhash64("point", F.lit(1)), 24)).alias("second_sum"),
        F.min("component").alias("least"),
        F.max("component").alias("greatest"),
        F.max("own").alias("own"),
    )
    found = found.where("least <> greatest and own").groupBy("size", "first_sum", "second_sum").agg(F.min("region").alias("region"))
    return members.join(found.select("region"), "region", "left_semi")


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of ``point`` and ``other`` with the sizes of their sets and of the intersection."""
    second = sets.select(F.col("point").alias("other"), F.col("shingles").alias("other_shingles"))
    common = F.size(F.array_intersect("shingles", "other_shingles"))
    sizes = F.size("shingles") + F.size("other_shingles")
    return pairs.join(sets.select("point", "shingles"), "point").join(second, "other").select("point", "other", common.alias("common"), sizes.alias("sizes"))


def links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all points which the links inside the regions connect."""
    linked = F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent
    link = [F.col("point").alias("a"), F.col("other").alias("b")]
    width = 1 - percent / 100 + 1e-9
    ring = F.floor((1 - F.col("common") / (F.col("sizes") - F.col("common"))) / width)
    members, found = members.withColumns({"component": F.col("point"), "own": F.lit(True)}), None
    members = stored(open_regions(members), "near-regions")
    for _ in range(LEVELS):
        pivots = members.groupBy("region").agg(F.min("point").alias("other"))
        around = members.join(pivots, "region").where("point <> other").select("region", "point", "other")
        distances = stored(measured(around.select("point", "other").distinct(), sets), "near-distances")
        own = distances.where(linked).select(*link)
        found = own if found is None else found.union(own)
        component = components(found).withColumnRenamed("node", "point")
        rings = around.join(distances.select("point", "other", ring.alias("ring")), ["point", "other"])
        rings = rings.select("region", "point", "ring", F.explode(F.array("ring", F.col("ring") + 1)).alias("to"))
        members = rings.select(F.xxhash64("region", "to").alias("region"), "point", (F.col("to") == F.col("ring")).alias("own"))
        members = members.join(component, "point", "left")
        members = stored(open_regions(members.withColumn("component", F.coalesce("component", "point"))), "near-regions")
        if members.isEmpty():
            return found
    regions = members.groupBy("point").agg(F.collect_set("region").alias("regions"))
    described = regions.join(sets.select("point", "bits", F.size("shingles").alias("size")), "point")
    members = members.join(described, "point").select("region", "point", "component", "bits", "size", "regions")
    right = members.toDF("region", "other", "other_component", "other_bits", "other_size", "other_regions")
    differences = sum(F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("other_bits")[k])) for k in range(BIT_WORDS))
    in_reach = (
        (F.col("point") < F.col("other"))
        & (F.col("component") != F.col("other_component"))
        & (F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent)
        & (differences * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent))
        & (F.col("region") == F.array_min(F.array_intersect("regions", "other_regions")))
    )
    rest = stored(members.join(right, "region").where(in_reach).select("point", "other").distinct(), "near-rest")
    return found.union(measured(rest, sets).where(linked).select(*link))


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document the size of its shingle set and the smallest document that links lead to.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. Documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` (50 to 99) hundredths. A
    shorter text is one shingle; null and empty texts have none and link with
    nothing. Repeated rows keep their number and share a component; a null
    ``doc_id`` never names a component of others; an empty table gives no rows.
    """
    spark, equal = docs.sparkSession, ["n_shingles", "low", "high"]
    with passing_tables(spark):
        described = stored(signatures(docs, words, percent), "near-signatures")
        signed = stored(described.select("doc_id", *equal), "near-documents", keep=True)
        first = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first"))
        first = stored(first, "near-first", keep=True)
        points = described.join(first.withColumnRenamed("first", "doc_id"), [*equal, "doc_id"]).withColumnRenamed("low", "point")
        wanted = key_regions(points).select(F.col("point").alias("low")).distinct()
        wanted = stored(first.join(wanted, "low").select(F.col("first").alias("doc_id")), "near-wanted", keep=True)
    with passing_tables(spark):
        texts = texts_by_id(docs)[0].join(wanted, "doc_id", "left_semi")
        sets = stored(with_sets(texts, words).dropDuplicates(["point"]), "near-sets")
        needed = F.ceil(F.size("shingles") * percent / 100).cast("int")
        members = key_regions(sets.select("point", F.col("shingles").alias("keys"), needed.alias("needed")))
        component = components(links(members, sets, percent)).withColumnRenamed("node", "low")
        component = stored(component, "near-components", keep=True)
    joined = first.join(component, "low")
    least = joined.groupBy("component").agg(F.min("first").alias("least"))
    named = first.join(joined.join(least, "component").select(*equal, "least"), equal, "left")
    named = named.select(*equal, F.coalesce("least", "first").alias("component_id"))
    return signed.join(named, equal, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents with three-word shingles at a similarity of 0.9 or more."""
    return near_duplicate_components(table(spark, folder, "documents"), words=3, percent=90)
