"""Benchmark items leaked into training documents.

Benchmark items form a BM25 inverted index whose postings lie in blocks of
items, each with the highest weight a term has in the block. Every passage of
every document is a query: blocks whose highest weights cannot add up to the
threshold are skipped, the others are scored exactly. An item that scores
enough is a leak when its question and its answer both stand in the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.shared import slices, table, texts_by_id

WORD = re.compile(r"[^\W_]+")
K1, B = 1.2, 0.75
LEAST_SHARE = 0.6
LEAST_OVERLAP = 0.6
STRIDE = 64
BLOCK_ITEMS = 16
ITEMS_AT_ONCE = 8192
SHINGLE = 5
EDGE_MARKS = ".,;:!?\"'()[]*%$&#"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words before and in its last sentence; a single sentence is split in the middle."""
    parts = [p for p in re.split(r"(?<=[.?!])\s+|\n+", text.strip()) if WORD.search(p)]
    if len(parts) > 1:
        return words_of(" ".join(parts[:-1])), words_of(parts[-1])
    words = words_of(text)
    return words[: (len(words) + 1) // 2], words[(len(words) + 1) // 2 :]


def overlap(part: list[str], words: list[str]) -> float:
    """The share of a part's runs of up to five words that also stand in ``words``."""
    if not part:
        return 1.0
    size = min(SHINGLE, len(part))
    wanted = {tuple(part[k : k + size]) for k in range(len(part) - size + 1)}
    there = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
    return len(wanted & there) / len(wanted)


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range, the number of the range and each place in it."""
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted, each value once."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


@dataclass
class Index:
    """Postings by term and block; weights are shares of an item's own full score."""

    ids: list[object]
    texts: list[str]
    owner: np.ndarray  # of each indexed stretch, its item
    terms: dict[str, int]
    term_start: np.ndarray  # of each term, its first entry below
    entry_block: np.ndarray
    entry_max: np.ndarray
    entry_start: np.ndarray  # of each entry, its first posting below
    posting: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[object, str]]) -> "Index":
        """Items longer than a stride are indexed as stretches of that length, so each fits in a passage."""
        stretches = []
        for k, (_, text) in enumerate(items):
            words = words_of(text)
            count = -(-len(words) // STRIDE)
            stretches += [(k, words[i * len(words) // count : (i + 1) * len(words) // count]) for i in range(count)]
        stretches.sort(key=lambda s: len(s[1]))  # alike lengths make tight blocks
        terms: dict[str, int] = {}
        rows = []
        for number, (_, words) in enumerate(stretches):
            for word in words:
                rows.append((terms.setdefault(word, len(terms)), number))
        pairs, tf = np.unique(np.array(rows, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        term, number = pairs[:, 0], pairs[:, 1]
        length = np.array([len(words) for _, words in stretches], float)
        df = np.bincount(term, minlength=len(terms))
        idf = np.log1p((len(stretches) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * length / max(length.mean() if len(length) else 1, 1))
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[number])
        weight = weight / np.bincount(number, weight, len(stretches))[number]
        block = number // BLOCK_ITEMS
        first = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(block) != 0)]) if len(term) else np.zeros(0, np.int64)
        return cls(
            [i for i, _ in items],
            [t for _, t in items],
            np.array([k for k, _ in stretches], np.int64),
            terms,
            np.searchsorted(term[first], np.arange(len(terms) + 1)),
            block[first],
            np.maximum.reduceat(weight, first) if len(first) else weight,
            np.r_[first, len(term)],
            number,
            weight,
        )

    def search(self, terms: np.ndarray, passage: np.ndarray, last: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (passage, stretch, score) that score ``least`` or more.

        ``terms`` are the words' term numbers (-1: in no item), ``passage`` the
        stride each lies in. A query is a stride with the next one, unless it
        is the ``last`` of its document.
        """
        blocks = -(-len(self.owner) // BLOCK_ITEMS)
        known = terms >= 0
        pair = distinct(passage[known] * len(self.terms) + terms[known])
        stride, term = pair // len(self.terms), pair % len(self.terms)
        of, entry = spread(self.term_start[term], np.diff(self.term_start)[term])
        bound = np.bincount(stride[of] * blocks + self.entry_block[entry], self.entry_max[entry], len(last) * blocks).reshape(-1, blocks)
        bound[:-1] += np.where(last[:-1, None], 0, bound[1:])
        able = bound >= least - 1e-9
        # Of the strides in passages that may reach the threshold, the terms and then their postings.
        queries = np.flatnonzero(able.any(axis=1))
        begin, end = np.searchsorted(stride, queries), np.searchsorted(stride, queries + 2 - last[queries])
        of, at = spread(begin, end - begin)
        pair = distinct(queries[of] * len(self.terms) + term[at])
        query, term = pair // len(self.terms), pair % len(self.terms)
        of, entry = spread(self.term_start[term], np.diff(self.term_start)[term])
        query = query[of]
        open_ = able[query, self.entry_block[entry]]
        query, entry = query[open_], entry[open_]
        of, at = spread(self.entry_start[entry], np.diff(self.entry_start)[entry])
        pair, where = np.unique(query[of] * len(self.owner) + self.posting[at], return_inverse=True)
        score = np.bincount(where, self.weight[at], len(pair))
        pair, score = pair[score >= least - 1e-9], score[score >= least - 1e-9]
        return pair // len(self.owner), pair % len(self.owner), score


def term_numbers(texts: pa.Array, terms: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The term number of each word of all texts in a row, and each text's number of words."""
    lists = pc.split_pattern(pc.utf8_lower(pc.fill_null(texts, "")), " ")
    sizes = pc.list_value_length(lists).to_numpy()
    coded = lists.flatten().dictionary_encode()
    bare = pc.utf8_trim(coded.dictionary, EDGE_MARKS)
    number = pc.fill_null(pc.index_in(bare, value_set=pa.array(terms)), -1).to_numpy().astype(np.int64)
    length = (pc.binary_length(bare).to_numpy() > 0).astype(np.int64)
    several = np.flatnonzero(pc.match_substring_regex(bare, r"[^\p{L}\p{N}]").to_numpy(zero_copy_only=False))
    found = [[terms.get(w, -1) for w in WORD.findall(c)] for c in bare.take(pa.array(several)).to_pylist()]
    length[several] = [len(f) for f in found]
    start = np.cumsum(length) - length
    flat = np.full(length.sum() + 1, -1)
    flat[start[length == 1]] = number[length == 1]
    _, at = spread(start[several], length[several])
    flat[at] = [t for f in found for t in f]
    codes = coded.indices.to_numpy()
    _, at = spread(start[codes], length[codes])
    return flat[at], np.add.reduceat(length[codes], np.cumsum(sizes) - sizes)


def leaks_in(batch: pa.RecordBatch, index: Index, least_share: float, least_overlap: float) -> list[dict]:
    texts = batch.column("text")
    terms, counts = term_numbers(texts, index.terms)
    strides = np.maximum(-(-counts // STRIDE), 1)
    first = np.cumsum(strides) - strides
    doc, place = spread(np.zeros(len(counts), np.int64), counts)
    last = np.zeros(strides.sum(), bool)
    last[first + strides - 1] = True
    passage, stretch, score = index.search(terms, first[doc] + place // STRIDE, last, least_share)
    best: dict[tuple[int, int], float] = {}
    owner = np.searchsorted(first, passage, side="right") - 1
    for row, item, value in zip(owner.tolist(), index.owner[stretch].tolist(), score.tolist(), strict=True):
        best[row, item] = max(best.get((row, item), 0), value)
    found, words = [], {}
    for (row, item), value in best.items():
        if row not in words:
            words = {row: words_of(texts[row].as_py())}
        question, answer = question_and_answer(index.texts[item])
        shares = overlap(question, words[row]), overlap(answer, words[row])
        if min(shares) >= least_overlap:
            found.append(
                {
                    "doc_id": batch.column("doc_id")[row].as_py(),
                    "item_id": index.ids[item],
                    "score": min(value, 1.0),
                    "question_overlap": shares[0],
                    "answer_overlap": shares[1],
                }
            )
    return found


def find_leaks(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``score`` is the best passage's BM25 score as a share of the item's own.
    Items without words are ignored, and so are repeated items; null and
    empty texts hold none; repeated documents are listed each time; empty
    tables give no rows. Items are searched in groups of about 8192, so the
    index sent to the executors is bounded however large the benchmark is.
    """
    docs, kind = texts_by_id(docs)
    schema = f"doc_id {kind}, item_id long, score double, question_overlap double, answer_overlap double"
    types = [("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in shared_indexes(docs.sparkSession, items):

        def work(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield pa.RecordBatch.from_pylist(leaks_in(batch, shared.value, least_share, least_overlap), pa.schema([batch.schema.field("doc_id"), *types]))

        found = found.unionByName(docs.mapInArrow(work, schema))
    return found


def shared_indexes(spark: SparkSession, items: DataFrame) -> Iterator[Broadcast]:
    """An index for each group of items, sent to the executors."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    groups = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        index = Index.build([(r.item_id, r.text) for r in own if WORD.search(r.text)])
        if index.terms:
            yield spark.sparkContext.broadcast(index)


def without_leaks(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, with all columns as they are.

    Texts stay in the tasks that read them; nothing is joined.
    """
    for shared in shared_indexes(docs.sparkSession, items):

        def work(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                numbered = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column("text")], names=["doc_id", "text"])
                clean = np.ones(batch.num_rows, bool)
                clean[[leak["doc_id"] for leak in leaks_in(numbered, shared.value, least_share, least_overlap)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(work, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document of the corpus holds."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
