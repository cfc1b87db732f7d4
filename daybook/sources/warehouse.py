"""Date-partitioned Parquet storage for the marts and the run log.

Layout: ``<root>/<layer>/<table>``; marts are partitioned by their date
column. Writes replace whole dates: every requested date ends up holding
exactly the new rows for it, including none, while dates outside the request
are never touched. Replacement relies on Spark's dynamic partition overwrite,
which stages the new files and swaps partitions only when the job commits, so
a failed write keeps the old rows of every date. One writer per table at a
time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.temporal import as_date
from daybook.schemas import ALL_TABLES, TableSpec


def shared_scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a folder under its SQL
    warehouse directory; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/daybook-checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, setting the folder only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_scratch_root(spark)
    sc.setCheckpointDir(root)
    return root


class Warehouse:
    """The ``dm`` marts, ``logs`` run log and check outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's shared checkpoint folder."""
        return cls(spark, f"{shared_scratch_root(spark)}/daybook-{name}-{uuid.uuid4().hex}")

    # ------------------------------------------------------------------ paths

    def path(self, spec: TableSpec | str) -> str:
        spec = ALL_TABLES[spec] if isinstance(spec, str) else spec
        return f"{self.root}/{spec.layer}/{spec.name}"

    def extra_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return fs.exists(jpath)

    # ---------------------------------------------------------------- tables

    def create_tables(self) -> None:
        """Create every declared source, mart and log table that does not exist yet, empty."""
        for spec in ALL_TABLES.values():
            path = self.path(spec)
            if self.exists(path):
                continue
            empty = self.spark.createDataFrame([], spec.schema)
            writer = empty.write.mode("errorifexists")
            if spec.date_column and spec.layer == "dm":
                writer = writer.partitionBy(spec.date_column)
            writer.parquet(path)

    def read(self, spec: TableSpec | str) -> DataFrame:
        spec = ALL_TABLES[spec] if isinstance(spec, str) else spec
        path = self.path(spec)
        if not self.exists(path):
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(path).select(*spec.schema.fieldNames())

    def stored_dates(self, spec: TableSpec | str, start: dt.date, end: dt.date) -> set[dt.date]:
        """Dates of [start, end] that have a partition folder in a date-partitioned table."""
        spec = ALL_TABLES[spec] if isinstance(spec, str) else spec
        path = self.path(spec)
        if not self.exists(path):
            return set()
        fs, jpath = self._fs(path)
        prefix = f"{spec.date_column}="
        found = set()
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                day = dt.date.fromisoformat(name[len(prefix) :])
                if start <= day <= end:
                    found.add(day)
        return found

    def row_counts(self, spec: TableSpec | str, start: dt.date, end: dt.date) -> dict[dt.date, int]:
        """Rows stored per date of [start, end]; dates without rows are absent."""
        spec = ALL_TABLES[spec] if isinstance(spec, str) else spec
        col = spec.date_column
        rows = (
            self.read(spec)
            .where(F.col(col).between(as_date(start), as_date(end)))
            .groupBy(col)
            .count()
            .collect()
        )
        return {r[col]: r["count"] for r in rows}

    def replace_dates(
        self,
        df: DataFrame,
        spec: TableSpec | str,
        start: dt.date,
        end: dt.date,
        by_date: bool = False,
    ) -> dict[dt.date, int]:
        """Make every date of [start, end] hold exactly the rows of ``df`` for it.

        Rows of ``df`` outside the range are ignored; ``by_date`` is as for
        :meth:`replace_partitions`. Dates of the range that
        receive no rows are emptied; dates outside it are left as they were.
        Returns the rows stored per date of the range afterwards (0 included).
        """
        spec = ALL_TABLES[spec] if isinstance(spec, str) else spec
        col = spec.date_column
        path = self.path(spec)
        if start > end:
            return {}
        new_rows = df.where(F.col(col).between(as_date(start), as_date(end)))
        written = self.replace_partitions(new_rows, spec, by_date)
        stale = self.stored_dates(spec, start, end) - written
        if stale:
            data_schema = [f for f in spec.schema.fields if f.name != col]
            empty = self.spark.createDataFrame([], T.StructType(data_schema))
            for day in sorted(stale):
                # Overwriting a date's folder with zero rows empties that date.
                empty.write.mode("overwrite").parquet(f"{path}/{col}={day.isoformat()}")
        counts = self.row_counts(spec, start, end)
        n = (end - start).days
        return {start + dt.timedelta(days=i): counts.get(start + dt.timedelta(days=i), 0) for i in range(n + 1)}

    def replace_partitions(self, df: DataFrame, spec: TableSpec | str, by_date: bool = False) -> set[dt.date]:
        """Replace every date that ``df`` has rows for; other dates stay as they are.

        Rows are rebalanced by date before the write (Spark's REBALANCE hint):
        adaptive execution splits a large date over several files and packs
        small dates together, without a sampling pass over the input. With
        ``by_date`` each task holds the rows of a few dates already, and they
        are written as they lie. Returns the dates written.
        """
        spec = ALL_TABLES[spec] if isinstance(spec, str) else spec
        col = spec.date_column
        seen = Observation(f"dates-{uuid.uuid4().hex}")
        rows = df.select(*spec.schema.fieldNames())
        laid_out = rows if by_date else rows.hint("rebalance", col)
        observed = laid_out.observe(seen, F.collect_set(col).alias("dates"))
        # Within a date hardly an account or amount repeats, so a dictionary of them would be built in vain.
        (
            observed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .option("parquet.enable.dictionary", str(not by_date).lower())
            .partitionBy(col)
            .parquet(self.path(spec))
        )
        return set(seen.get.get("dates") or [])

    def append(self, df: DataFrame, spec: TableSpec | str) -> None:
        spec = ALL_TABLES[spec] if isinstance(spec, str) else spec
        df.select(*spec.schema.fieldNames()).write.mode("append").parquet(self.path(spec))
