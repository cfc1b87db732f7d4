"""The whole warehouse in one run, from source tables to the copy of the period reports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.checks import union_all
from daybook.operators.reports import export_report, f101_periods, import_report
from daybook.plans.audit_log import AuditedRun
from daybook.plans.ingest import ingest_sources
from daybook.plans.jobs import backfill
from daybook.schemas import (
    ALL_TABLES,
    DM_ACCOUNT_BALANCE_F,
    DM_ACCOUNT_TURNOVER_F,
    DM_F101_ROUND_F,
    DM_F101_ROUND_F_V2,
    HOME_CURRENCY_CODES,
    TableSpec,
)
from daybook.sources.tables import SourceTables
from daybook.sources.warehouse import Warehouse

REPORT_PROCESS = "fill_f101_round_f"
COPY_PROCESS = "import_f101_round_f_v2"

# The amount that each table is checked by.
CONTROL_COLUMNS = {
    "ft_posting_f": "debet_amount",
    "ft_balance_f": "balance_out",
    "md_exchange_rate_d": "reduced_cource",
    "dm_account_turnover_f": "debet_amount_rub",
    "dm_account_balance_f": "balance_out_rub",
    "dm_f101_round_f": "balance_out_total",
    "dm_f101_round_f_v2": "balance_out_total",
}


class LoadedTables(SourceTables):
    """The source tables as a warehouse has loaded them."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.root}/ds")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def store_periods(
    warehouse: Warehouse, process: str, spec: TableSpec, report: DataFrame, periods: list[tuple[dt.date, dt.date]]
) -> None:
    """Replace the reports of all periods, each logged under its first day."""
    run = AuditedRun(warehouse, process, spec.qualified, [first for first, _ in periods])
    run.start()
    try:
        counts = warehouse.replace_dates(report, spec, periods[0][0], periods[-1][0])
    except Exception as exc:
        run.error(str(exc))
        raise
    run.end(counts)


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Rows and control total of every source and mart table."""
    totals = []
    for spec in ALL_TABLES.values():
        if spec.layer == "logs":
            continue
        control = CONTROL_COLUMNS.get(spec.name)
        total = F.sum(control) if control else F.lit(None)
        totals.append(
            warehouse.read(spec).agg(F.count(F.lit(1)).alias("rows_stored"), total.cast("decimal(38,8)").alias("control_total"))
            .select(F.lit(spec.qualified).alias("table_name"), "rows_stored", "control_total")
        )
    return union_all(totals)


def build_warehouse(
    warehouse: Warehouse, src: SourceTables, seed_date: dt.date, periods: list[tuple[dt.date, dt.date]]
) -> DataFrame:
    """Create, load and fill all tables for adjoining report periods; rows and totals per table.

    Every step reads what the steps before it have stored, so rows that the
    load put into quarantine count as missing in the marts. Each step replaces
    what an earlier run has left.
    """
    warehouse.create_tables()
    ingest_sources(warehouse, src)
    loaded = LoadedTables(warehouse)
    backfill(warehouse, loaded, periods[0][0], periods[-1][1], seed_date)
    balances, turnover = warehouse.read(DM_ACCOUNT_BALANCE_F), warehouse.read(DM_ACCOUNT_TURNOVER_F)
    report = f101_periods(balances, turnover, loaded.accounts, loaded.ledger, periods, HOME_CURRENCY_CODES)
    store_periods(warehouse, REPORT_PROCESS, DM_F101_ROUND_F, report, periods)
    exported = warehouse.extra_path("export", f"dm_f101_round_f-{uuid.uuid4().hex}")
    export_report(warehouse.read(DM_F101_ROUND_F), exported)
    copy = import_report(warehouse.spark, exported, DM_F101_ROUND_F_V2.schema)
    store_periods(warehouse, COPY_PROCESS, DM_F101_ROUND_F_V2, copy, periods)
    return table_totals(warehouse)
