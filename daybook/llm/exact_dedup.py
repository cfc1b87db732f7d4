"""Exact duplicates by a stateful stream.

The stream keeps one state row per text digest, on disk and without expiry:
the largest document id seen, where that document's text lies, and the number
of copies. Later runs on the same state folder go on from there. A digest
that is hit again is only a candidate: full texts are compared before a
document is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.shared import ascii_lower, scratch, stored

# State lives in RocksDB on disk; many small stores must not each reserve space ahead.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, one file or a folder of files, as a stream."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    system = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if system.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def keyed(docs: DataFrame, digest_bits: int) -> DataFrame:
    """Document id, normalised text, its digest, and the place of the row in its file."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"),
    )
    sha = F.sha2("text", 256)
    return rows.select("*", sha.alias("text_sha256"), F.substring(sha, 1, digest_bits // 4).alias("digest"))


def update_state(stream: DataFrame, state_folder: str, digest_bits: int = 256) -> None:
    """Feed all new files of the stream to the keyed state; changed keys are appended as files."""
    spark = stream.sparkSession
    held = (
        keyed(stream, digest_bits)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count(F.lit(1)).alias("copies"))
    )

    def append(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_folder}/changed/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            held.writeStream.outputMode("update")
            .option("checkpointLocation", f"{state_folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(append)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def holders(spark: SparkSession, state_folder: str) -> DataFrame:
    """The latest state of every digest: its keeper and number of copies, which only grow."""
    place = "struct<file:string,row:long>"
    schema = f"digest string, keeper struct<doc_id:long,place:{place}>, copies long, batch int"
    changed = spark.read.schema(schema).parquet(f"{state_folder}/changed")
    return changed.groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("copies").alias("copies"))


def duplicates(spark: SparkSession, path: str, state_folder: str | None = None, digest_bits: int = 256) -> DataFrame:
    """For every document of a Parquet table, the document that stays of those with an equal text.

    Texts are equal when the same after lower-casing A-Z; null counts as
    empty. The largest ``doc_id`` stays; of repeated rows with that id, the
    last in the files. An empty table gives no rows. ``digest_bits`` shortens
    the digest; texts that share one by chance still stay apart, since full
    texts decide.
    """
    docs = spark.read.parquet(path)
    folder = state_folder or scratch(spark, "exact-dedup")
    if docs.isEmpty():
        return docs.selectExpr("cast(doc_id as long) doc_id", "0L keep_id", "0L group_size", "true kept", "'' text_sha256")
    update_state(read_stream(spark, path, docs.schema), folder, digest_bits)
    # Texts of documents without a copy are not needed any more.
    hit = keyed(docs, digest_bits).join(holders(spark, folder), "digest")
    hit = stored(hit.withColumn("text", F.when(F.col("copies") > 1, F.col("text"))), "exact-hits")
    single = hit.where("copies = 1").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    repeated = hit.where("copies > 1")
    held = repeated.where(F.col("place") == F.col("keeper.place")).select("digest", F.col("text").alias("held_text"))
    other = F.when(F.col("text") == F.col("held_text"), F.lit("")).otherwise(F.concat(F.lit("="), F.col("text")))
    compared = repeated.join(held, "digest").select("digest", "doc_id", "place", "text_sha256", other.alias("other_text"))
    groups = compared.groupBy("digest", "other_text").agg(
        F.max(F.struct("doc_id", "place")).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    copies = compared.join(groups, ["digest", "other_text"]).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("stays.place")).alias("kept"),
        "text_sha256",
    )
    return single.unionByName(copies)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document of the corpus."""
    return duplicates(spark, f"{folder.rstrip('/')}/documents.parquet")
