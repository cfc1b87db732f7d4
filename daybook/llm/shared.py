"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.sources.warehouse import shared_scratch_root

BYTES_PER_SLICE = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_key() -> F.Column:
    """A key for each row of a table just read from Parquet files, the same at every reading.

    Keys are in the order of ``doc_id``, missing ones last; the place in the
    files tells rows apart that share a ``doc_id`` or have none.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), place.alias("place"))


def texts_by_id(docs: DataFrame) -> tuple[DataFrame, str]:
    """``doc_id`` and ``text``, and the type of ``doc_id``: long, unless it holds row keys."""
    kind = docs.schema["doc_id"].dataType
    key = F.col("doc_id") if isinstance(kind, StructType) else F.col("doc_id").cast("long")
    texts = docs.select(key.alias("doc_id"), "text")
    return texts, texts.schema["doc_id"].dataType.simpleString()


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder name below the folder that the cluster shares for checkpoints."""
    return f"{shared_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written once to shared storage and read back: cuts lineage and survives lost executors.

    Within :func:`passing_tables` it is deleted at the end, unless ``keep`` is set.
    """
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    if not keep and _passing.get() is not None:
        _passing.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside the block when it ends.

    What is still read after the block must not depend on them.
    """
    token = _passing.set([])
    try:
        yield
    finally:
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, _passing.get()):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _passing.reset(token)


def slices(batches: Iterator[pa.RecordBatch], size: int = BYTES_PER_SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``size`` bytes of text, which bounds the memory of array work on texts.

    A longer text makes a batch of its own.
    """
    for batch in batches:
        texts = [c for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_binary(c.type)]
        ends = np.cumsum(sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in texts))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # the worker may run other stages next


def ascii_lower(text) -> F.Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does just that for a text without other letters, at a fraction
    of the cost of ``translate``.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def open_output(uri: str):
    """A new file for writing at a path or URI that all machines can reach."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A file for reading from any position."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
