"""Near duplicates by SimHash fingerprints that lie few bits apart.

A fingerprint has a bit where more than half of the text's shingle hashes have
it. Fingerprints that differ in at most ``radius`` bits are found with
BK-trees: a child hangs on its parent by the number of bits in which the two
differ, so a search follows only the edges whose number lies within the radius
of the distance just measured.

One tree over a corpus would outgrow any machine. The 64 bits are therefore
cut into blocks, a few more than ``radius``. Two fingerprints in reach of each
other agree in all but ``radius`` blocks at least, so for each choice of blocks
those that agree there form a shard with a tree of its own. Larger corpora
take more blocks, which keeps the trees small. A shard that is large all the
same is split into several trees, each searched in a task of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.shared import slices, stored, table

BITS = 64
RADIUS = 3
SEED = 42
TREE_POINTS = 20_000
MEAN_SHARD = 16
PAIRS_AT_ONCE = 1 << 20
TEXT_AT_ONCE = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def words_in_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text of any length, about a megabyte at a time."""
    start = 0
    while start < len(text):
        blank = BLANK.search(text, start + TEXT_AT_ONCE)
        end = blank.start() if blank else len(text)
        yield text[start:end].split()
        start = end


def fingerprint(text: bytes | None, words: int) -> int:
    """The 64 bits that over half of the shingle hashes have; 0 for a text without words."""
    have, total, before = np.zeros(BITS, np.int64), 0, []
    for part in words_in_parts((text or b"").lower()):
        part = before + part
        if len(part) >= words:
            joined = map(b" ".join, zip(*(part[k:] for k in range(words)), strict=False))
            hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], "<u8")
            have += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            total += len(hashes)
        before = part[1 - words :] if words > 1 else []
    if not total and before:
        return xxhash.xxh64_intdigest(b" ".join(before), SEED)
    return int(np.packbits(2 * have > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each text as a signed number.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. Shingles count as often as they occur; a text with fewer words than
    ``words`` is one shingle.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, words) for t in batch.column("text").cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, fingerprint long")


class Trees:
    """BK-trees of several groups of distinct points, built and searched together."""

    def __init__(self, points: np.ndarray, group: np.ndarray):
        """``group`` numbers the tree of each point, without gaps from 0."""
        self.points = points
        rest, place = np.arange(len(points)), group
        edges, children = [], []
        for level in count():
            places, first, which = np.unique(place, return_index=True, return_inverse=True)
            if level == 0:
                self.roots = first
            else:
                edges.append(places)
                children.append(rest[first])
            parent = rest[first][which]
            below = parent != rest
            rest, parent = rest[below], parent[below]
            if not len(rest):
                break
            place = self.edge(parent, np.bitwise_count(points[rest] ^ points[parent]))
        self.edges = np.concatenate([np.zeros(0, np.int64), *edges])
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], np.concatenate([np.zeros(0, np.int64), *children])[order]

    @staticmethod
    def edge(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """A number for the edge of this distance below a point; those of one point lie next to each other."""
        return parent * (BITS + 1) + distance

    def within(self, wanted: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a wanted point and a point of its group's tree at most ``radius`` bits apart, by their places."""
        at, node = np.arange(len(wanted)), self.roots[group]
        while len(at):
            distance = np.bitwise_count(wanted[at] ^ self.points[node]).astype(np.int64)
            near = distance <= radius
            yield at[near], node[near]
            low = np.searchsorted(self.edges, self.edge(node, np.maximum(distance - radius, 0)))
            high = np.searchsorted(self.edges, self.edge(node, np.minimum(distance + radius, BITS)), "right")
            below = high - low
            ends = np.cumsum(below)
            at = np.repeat(at, below)
            node = self.children[np.arange(len(at)) + np.repeat(low - (ends - below), below)]


def connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of points ``a`` with those of ``b``; a class is named by its first point."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def runs(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Cut a row of weights into stretches that weigh about ``most`` together."""
    part = np.cumsum(weights) // most
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
        yield slice(int(start), int(end))


def tree_links(shards: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join all points of a shard which lie in reach of each other, directly or in steps.

    A shard has the points of a ``tree`` and those that only search it
    (``others``); without ``others`` the tree's own points search it.
    """

    def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(lists)), sizes)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = sum(pc.list_value_length(whole.column(c)).to_numpy(zero_copy_only=False) for c in ("tree", "others"))
            for part in runs(sizes, PAIRS_AT_ONCE):
                batch = whole.slice(part.start, part.stop - part.start)
                points, group = flat(batch.column("tree"))
                others, other_group = flat(batch.column("others"))
                trees, label = Trees(points, group), np.arange(len(points) + len(others))
                alone = ~np.isin(group, other_group)
                wanted = np.r_[np.flatnonzero(alone), len(points) + np.arange(len(others))]
                where, everyone = np.r_[group, other_group], np.r_[points, others]
                size = np.bincount(group)
                for some in runs(size[where[wanted]], PAIRS_AT_ONCE):
                    own = wanted[some]
                    for at, node in trees.within(everyone[own], where[own], radius):
                        connect(label, own[at], node)
                linked = np.flatnonzero(label != np.arange(len(label)))
                ends = [everyone[linked].view(np.int64), everyone[label[linked]].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])

    return shards.select("tree", "others").mapInArrow(work, "a long, b long")


def shard_masks(points: int, radius: int) -> list[int]:
    """Choices of blocks, as bit masks: two fingerprints in reach of each other agree under one of them."""
    blocks = next(b for b in count(radius + 1) if b == BITS or points <= MEAN_SHARD * 2 ** (BITS * (b - radius) / b))
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def near_links(points: DataFrame, radius: int = RADIUS, tree_points: int = TREE_POINTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` which steps of at most ``radius`` bits connect."""
    masks = np.array(shard_masks(points.count(), radius), np.uint64).view(np.int64).tolist()
    under = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])
    members = points.select("fingerprint", F.posexplode(under).alias("mask", "bits"))
    shard = ["mask", "bits"]
    large = members.groupBy(*shard).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > tree_points)
    trees = F.coalesce(F.ceil(F.col("size") / tree_points), F.lit(1)).cast("int")
    members = members.join(large, shard, "left").withColumn("trees", trees)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    members = members.select(*shard, "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("other"))
    members = members.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
    searching = (F.col("own") == F.col("second")) & (F.col("first") != F.col("second"))
    shards = members.groupBy(*shard, "first", "second").agg(
        F.collect_list(F.when(~searching, F.col("fingerprint"))).alias("tree"),
        F.collect_list(F.when(searching, F.col("fingerprint"))).alias("others"),
    )
    worth = (F.size("tree") > 0) & (F.size("tree") + F.size("others") > 1) & ((F.col("first") == F.col("second")) | (F.size("others") > 0))
    return tree_links(shards.where(worth), radius)


def simhash_components(docs: DataFrame, words: int = 3, radius: int = RADIUS, tree_points: int = TREE_POINTS) -> DataFrame:
    """Per document its ``fingerprint`` in hexadecimal and ``component_id``, the smallest document that links lead to.

    Documents link when their fingerprints differ in at most ``radius`` bits.
    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows keep their number; a null ``doc_id`` has a component but
    names none unless nothing else is in it; very long texts are read piece by
    piece; other columns are ignored; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    points = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-points")
    component = components(near_links(points, radius, tree_points)).withColumnRenamed("node", "fingerprint")
    linked = stored(points.join(component, "fingerprint"), "fingerprint-components")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = points.join(linked.join(least, "component").select("fingerprint", "least"), "fingerprint", "left")
    named = named.select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents whose three-word fingerprints lie at most three bits apart."""
    return simhash_components(table(spark, folder, "documents"))
