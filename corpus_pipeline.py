"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it has kept, as read from
Parquet files. All but the last return the columns of ``documents``. Stages
decide row by row, also where rows share a ``doc_id`` or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import without_leaks
from daybook.llm.language import in_known_language
from daybook.llm.line_dedup import each_line_once
from daybook.llm.near_duplicates import near_duplicate_components
from daybook.llm.packing import pack_corpus
from daybook.llm.shared import row_key, stored, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with; others and texts without letters go."""
    return in_known_language(docs)


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that stand in an earlier document go, and documents that lose all their words with them."""
    left = each_line_once(docs).where(r"lines_dropped = 0 or text rlike '\\S'")
    length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id stays."""
    keyed = docs.select(row_key().alias("row"), F.struct(*docs.columns).alias("document"))
    texts = keyed.select(F.col("row").alias("doc_id"), "document.text")
    copies = near_duplicate_components(texts, words=5, percent=80).where("component_id <> doc_id").select(F.col("doc_id").alias("row"))
    return keyed.join(copies, "row", "left_anti").select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("language", known_language),
    ("line dedup", first_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a source folder, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
