"""Loading the source layer with validation.

Each source table is read with its declared schema, every row is checked as
:func:`daybook.operators.checks.conform` defines (NULL in a NOT NULL column,
over-long string, number that does not fit), clean rows are stored in the
warehouse's ``ds`` layer (postings partitioned by operation date) and bad
rows go to a quarantine table with their reasons. Repeated rows, repeated
keys and overlapping versions are not violations here and load normally.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from daybook.operators.checks import row_violations
from daybook.plans.audit_log import AuditedRun
from daybook.schemas import SOURCE_TABLES, TableSpec
from daybook.sources.tables import SourceTables
from daybook.sources.warehouse import Warehouse

INGEST_PROCESS = "ingest_ds_tables"


def ingest_table(warehouse: Warehouse, src: SourceTables, spec: TableSpec) -> tuple[int, int]:
    """Store the clean rows of one table and quarantine the rest; returns (read, quarantined)."""
    run = AuditedRun(warehouse, INGEST_PROCESS, spec.qualified, [None], start_extra=f"load {spec.qualified}")
    run.start()
    try:
        checked = row_violations(src.read(spec.name), spec)
        bad = F.size("violations") > 0
        seen = Observation(f"ingest-{uuid.uuid4().hex}")
        counted = checked.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(bad).alias("bad"))
        clean = counted.where(~bad).drop("violations")
        writer = clean.write.mode("overwrite")
        if spec.date_column == "oper_date":
            writer = writer.partitionBy("oper_date")
        writer.parquet(warehouse.path(spec))
        stats = seen.get
        quarantined = checked.where(bad).select(
            F.lit(spec.name).alias("table_name"),
            F.to_json(F.struct(*spec.schema.fieldNames()), {"ignoreNullFields": "false"}).alias("row"),
            "violations",
        )
        (
            quarantined.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name")
            .parquet(warehouse.extra_path("ds", "quarantine"))
        )
        if not int(stats["bad"]):  # a clean load leaves no rows of an earlier one
            none = quarantined.drop("table_name").limit(0)
            none.write.mode("overwrite").parquet(f"{warehouse.extra_path('ds', 'quarantine')}/table_name={spec.name}")
    except Exception as exc:
        run.error(str(exc))
        raise
    read, n_bad = int(stats["read"]), int(stats["bad"])
    run.end({None: read - n_bad}, per_date_extra=False)
    return read, n_bad


def ingest_sources(warehouse: Warehouse, src: SourceTables, names=None) -> DataFrame:
    """Load every source table; one row per table with rows read, loaded and quarantined."""
    rows = []
    for name in names or SOURCE_TABLES:
        read, bad = ingest_table(warehouse, src, SOURCE_TABLES[name])
        rows.append((name, read, read - bad, bad))
    return warehouse.spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
    )
