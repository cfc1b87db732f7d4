"""Spelling variants: words that differ from a much more frequent word by one letter.

Near words are found exactly with a dictionary of trie-node pairs. All words
form a trie, and all reversed words another; the nodes of both are numbered.
A node of the first stands for a beginning of a word, one of the second for an
end. Each word is cut at every position and offers two kinds of number pairs:

* the node before a letter with the node after it, which skips the letter;
* the nodes on both sides of a gap between letters, which make up the word.

Two words that share a pair of the first kind differ in the skipped letter. A
word whose first-kind pair is another's second-kind pair has one letter more.
Since a pair of nodes leaves only one letter open, no pair is shared by more
words than the alphabet has letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.shared import ascii_lower, stored, table

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
SLIP_EVERY = 97
MORE_FREQUENT = 2
HEAD = 3
WORDS_AT_ONCE = 1000


def word_counts(docs: DataFrame, least: int = LEAST_OCCURRENCES) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts.

    One word of a document in ``SLIP_EVERY``, chosen by a checksum of
    ``doc_id`` and word, loses a letter first, so that a corpus without typing
    errors has some, too. A missing ``doc_id`` counts as an empty one.
    """
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.select("doc_id", ascii_lower("word").alias("word"))
    check = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
    words = words.select("word", check.alias("check"))
    lost = (F.col("check") % F.char_length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), lost), F.substring("word", lost + 2, F.char_length("word")))
    word = F.when(F.col("check") % SLIP_EVERY == 0, shorter).otherwise(F.col("word"))
    counted = words.select(word.alias("word")).where(F.char_length("word") >= LEAST_LETTERS)
    return counted.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def number_nodes(words: DataFrame, key: str, nodes: str) -> DataFrame:
    """Add the numbers of the trie nodes along ``key``, from the root on, as a list ``nodes``.

    Words with the same first letters lie in one partition, where they are
    walked in order: each shares the nodes of the one before it as far as both
    agree. Nodes nearer to the root are named by their letters. The last node
    of a word names the word, and these numbers are in the order of the words.
    """
    kept = [f.name for f in words.schema]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following, before, path = (TaskContext.get().partitionId() + 1) << 40, "", []
        for whole in batches:
            for start in range(0, whole.num_rows, WORDS_AT_ONCE):
                batch, lists = whole.slice(start, WORDS_AT_ONCE), []
                for word in batch.column(key).to_pylist():
                    shared = common_start(before, word)
                    if shared < HEAD:
                        path, shared = [int.from_bytes(word[:k].encode("latin-1")) for k in range(HEAD + 1)], HEAD
                    path = path[: shared + 1] + list(range(following, following + len(word) - shared))
                    following += len(word) - shared
                    before = word
                    lists.append(np.array(path, np.int64))
                ends = np.cumsum([0, *map(len, lists)])
                listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists)))
                yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, listed], names=[*kept, nodes])

    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = words.repartitionByRange(partitions, F.substring(key, 1, HEAD)).sortWithinPartitions(key)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return ordered.mapInArrow(work, f"{types}, {nodes} array<long>")


def common_start(a: str, b: str) -> int:
    """How many letters two words have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def near_words(words: DataFrame) -> DataFrame:
    """For each ``number`` with near words: how many there are (``n_near``), and ``best``, the most frequent of them.

    ``words`` has each word's ``number`` and ``n``, the nodes of its first k
    letters (``starts``) and those of its last k (``ends``).
    """
    rest = F.reverse("ends")
    nodes = F.arrays_zip(
        F.col("starts").alias("start"),
        rest.alias("end"),
        F.slice("starts", F.lit(2), F.size("starts")).alias("next"),  # tells which letter follows
        F.slice(rest, F.lit(2), F.size("ends")).alias("later_end"),
    )
    cuts = words.select("number", "n", F.inline(nodes))
    gap = F.struct("start", "end", F.lit(True).alias("whole"))
    skip = F.when(F.col("later_end").isNotNull(), F.struct("start", F.col("later_end").alias("end"), F.lit(False).alias("whole")))
    pairs = cuts.select("n", "number", "next", F.explode(F.array_compact(F.array(gap, skip))).alias("pair"))
    shared = pairs.groupBy("pair.start", "pair.end").agg(F.collect_list(F.struct("n", "number", "next", "pair.whole")).alias("members"))
    each = shared.where(F.size("members") > 1).select("members", F.explode("members").alias("own"))

    def differs(other: F.Column) -> F.Column:
        # Leaving out either of two equal letters gives the same word, which counts once.
        repeated = (other["whole"] | F.col("own.whole")) & other["next"].eqNullSafe(F.col("own.next"))
        return (other["number"] != F.col("own.number")) & ~repeated

    found = each.select("own.number", F.filter("members", differs).alias("near")).where(F.size("near") > 0)
    first = F.array_min(F.transform("near", lambda w: F.struct((-w["n"]).alias("less"), w["number"].alias("number"))))
    found = found.select("number", F.size("near").alias("near"), first.alias("first"))
    best = found.groupBy("number").agg(F.sum("near").alias("n_near"), F.min("first").alias("first"))
    return best.select("number", "n_near", F.struct(F.col("first.number"), (-F.col("first.less")).alias("n")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``number`` and ``root``, where following ``form`` from word to word ends.

    Each round doubles the steps taken. Since a form is at least twice as
    frequent as its word, few rounds are needed.
    """
    roots = stored(forms.select("number", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("number").alias("root"), F.col("root").alias("further"))
        further = stored(roots.join(onward, "root", "left").select("number", "root", "further"), "spelling-roots")
        roots = further.select("number", F.coalesce("further", "root").alias("root"))
        if further.where("further is not null").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, least: int = LEAST_OCCURRENCES) -> DataFrame:
    """Each word of the texts with the more frequent word that it is likely a variant of.

    Words are runs of Latin letters, at least ``LEAST_LETTERS`` long and
    ``least`` times in the texts, with A-Z in lower case (see
    :func:`word_counts`). Near words differ by one inserted, deleted or
    replaced letter. ``form`` is the most frequent near word, the first in
    code-point order among equals, if it is ``MORE_FREQUENT`` times as frequent
    as the word, else null; ``root`` is where following forms ends.

    Null and empty texts have no words; repeated rows count as often as they
    occur; texts and words may be long; other columns are ignored; an empty
    table gives no rows.
    """
    counted = stored(word_counts(docs, least), "spelling-words")
    ahead = number_nodes(counted.withColumn("backward", F.reverse("word")), "word", "starts")
    numbered = number_nodes(ahead, "backward", "ends").drop("backward")
    words = stored(numbered.withColumn("number", F.element_at("starts", -1)), "spelling-nodes")
    near = words.select("number", "word", "n").join(near_words(words), "number", "left")
    form = F.when(F.col("best.n") >= MORE_FREQUENT * F.col("n"), F.col("best"))
    near = near.select("number", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form"))
    near = stored(near.select("number", "word", "n", "n_near", F.col("form.number").alias("form"), F.col("form.n").alias("form_n")), "spelling-near")
    roots = last_forms(near.where("form is not null"))
    names = words.select(F.col("number").alias("other"), F.col("word").alias("name"))
    out = near.join(roots, "number", "left")
    for column in ("form", "root"):
        out = out.join(names.withColumnsRenamed({"other": column, "name": f"{column}_word"}), column, "left")
    return out.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with their more frequent forms."""
    return spelling_forms(table(spark, folder, "documents"))
