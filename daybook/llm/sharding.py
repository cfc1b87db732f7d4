"""Contiguous shards of nearly equal bytes, cut by global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.shared import stored, table

ROW_OVERHEAD_BYTES = 8


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard and place of every row, in order of its id.

    A row's size is the UTF-8 length of its text (null: none) plus 8. Rows
    are range-partitioned by id, each partition's total becomes the offset of
    the next one, and a running sum within the partition gives each row its
    first byte in the whole order. The shard is the equal share of the total
    in which the middle of the row lies, so a cut misses its target by half a
    row at most. Only one total per partition is gathered in one place.

    Repeated rows are placed one by one; a null id comes first; an empty
    table gives no rows. A row larger than a share leaves a shard empty.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    order = ["doc_id", "text_crc32", "size"]
    rows = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-rows")
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    placed = rows.join(F.broadcast(offsets), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        "all_bytes",
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("end"),
    )
    middle = F.col("end") - F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int")
    placed = stored(placed.withColumn("shard", shard).drop("end", "all_bytes"), "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write whole rows below ``path``, one folder ``shard=N`` per shard; returns the assignment.

    Shards are contiguous in the id, so the first id of each shard is all a
    row needs to find its own. Ids must not repeat.
    """
    places = stored(assign_shards(docs, shards, id_column, text_column), "shard-assignment")
    starts = places.groupBy("shard").agg(F.min("doc_id").alias("start")).orderBy("shard").collect()  # a row per shard
    of = F.lit(starts[0].shard if starts else 0)
    for row in starts[1:]:
        of = F.when(F.col(id_column) >= row.start, F.lit(row.shard)).otherwise(of)
    docs.withColumn("shard", of).repartition("shard").sortWithinPartitions(id_column).write.partitionBy("shard").parquet(path)
    return places


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes."""
    placed = assign_shards(table(spark, folder, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
