"""Reading source tables with their declared schemas.

A source folder holds one Parquet dataset per table, named
``<table>.parquet`` (a single file or a directory of part files). Every read
passes the declared schema, so nothing is inferred and a column that drifts
in type fails loudly instead of silently changing the results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.temporal import as_date
from daybook.schemas import ALL_TABLES, TableSpec


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table at ``path`` with the declared schema of ``spec``."""
    return spark.read.schema(spec.schema).parquet(path)


class SourceTables:
    """The source tables of one ledger, read lazily from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), ALL_TABLES[name])

    def stream(self, name: str, files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream of its files, oldest first.

        A table stored as one file is read through its folder with a file-name
        filter, since a streaming file source needs a directory.
        """
        spec = ALL_TABLES[name]
        path = self.path(name)
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        if fs.getFileStatus(jpath).isDirectory():
            return reader.parquet(path)
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.folder)

    @property
    def postings(self) -> DataFrame:
        return self.read("ft_posting_f")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("ft_balance_f")

    @property
    def accounts(self) -> DataFrame:
        return self.read("md_account_d")

    @property
    def currencies(self) -> DataFrame:
        return self.read("md_currency_d")

    @property
    def rates(self) -> DataFrame:
        return self.read("md_exchange_rate_d")

    @property
    def ledger(self) -> DataFrame:
        return self.read("md_ledger_account_s")

    @property
    def etl_log(self) -> DataFrame:
        return self.read("etl_log")


def scan_dates(
    table: DataFrame,
    date_column: str,
    start: dt.date,
    end: dt.date,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``table`` dated ``start`` to ``end`` inclusive, with chosen columns.

    The range is a plain predicate on the date column, so Catalyst pushes it
    to the Parquet reader and, for tables partitioned by that column, prunes
    every partition outside the range. Rows with a NULL date never match.
    """
    rows = table.where(F.col(date_column).between(as_date(start), as_date(end)))
    return rows.select(*columns) if columns else rows
