"""Physical plans have the intended shape: pruned scans, no Python, no nested loops."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from daybook.operators.balances import balance_range, seed_balances
from daybook.operators.reports import f101_periods
from daybook.operators.turnover import turnover_range
from daybook.schemas import DM_ACCOUNT_TURNOVER_F
from daybook.sources.tables import SourceTables, scan_dates
from daybook.sources.warehouse import Warehouse
from tests.conftest import data_dir

START, END = dt.date(2018, 1, 1), dt.date(2018, 12, 31)
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_building_turnover_starts_no_job(spark):
    src = SourceTables(spark, data_dir("sf0.001"))
    spark.sparkContext.setJobGroup("building", "")
    plan = plan_text(turnover_range(src.postings, src.accounts, src.rates, START, END))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("", "")
    assert not jobs
    assert plan.count("BroadcastHashJoin") >= 2


def test_turnover_scans_postings_once_with_pushed_date_filter(spark):
    src = SourceTables(spark, data_dir("sf0.001"))
    plan = plan_text(turnover_range(src.postings, src.accounts, src.rates, START, END))
    scans = re.findall(r"FileScan parquet [^\n]*ft_posting_f", plan)
    assert len(scans) == 1
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(oper_date,2018-01-01\)", plan)
    assert not any(op in plan for op in FORBIDDEN)


def test_balance_windows_are_partitioned_and_dense_frame_not_reshuffled(spark):
    src = SourceTables(spark, data_dir("sf0.001"))
    turnover = turnover_range(src.postings, src.accounts, src.rates, START, END)
    df = balance_range(src.accounts, seed_balances(src.snapshots, src.rates, dt.date(2017, 12, 31)), turnover, START, END)
    plan = df._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows and all("account_rk" in w for w in windows)
    # The only exchange below the windows is the one that groups versions and turnover by account.
    below_windows = plan[plan.index("Window ["):]
    generate_at = below_windows.index("Generate explode")
    assert "Exchange" not in below_windows[:generate_at]
    assert not any(op in plan for op in FORBIDDEN)


def test_stored_mart_reads_prune_date_partitions(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    src = SourceTables(spark, data_dir("sf0.001"))
    wh.replace_dates(turnover_range(src.postings, src.accounts, src.rates, START, END), DM_ACCOUNT_TURNOVER_F, START, END)
    march = scan_dates(wh.read(DM_ACCOUNT_TURNOVER_F), "on_date", dt.date(2018, 3, 1), dt.date(2018, 3, 31), ["account_rk"])
    plan = plan_text(march)
    assert re.search(r"PartitionFilters: \[[^\]]*on_date", plan)
    assert "ReadSchema: struct<account_rk:bigint>" in plan
    assert march.count() == wh.read(DM_ACCOUNT_TURNOVER_F).where(F.month("on_date") == 3).count()


def test_period_report_has_no_range_join(spark):
    src = SourceTables(spark, data_dir("sf0.001"))
    turnover = turnover_range(src.postings, src.accounts, src.rates, START, END)
    months = [(dt.date(2018, 1, 1), dt.date(2018, 1, 31)), (dt.date(2018, 2, 1), dt.date(2018, 2, 28))]
    balances = seed_balances(src.snapshots, src.rates, dt.date(2017, 12, 31))
    plan = plan_text(f101_periods(balances, turnover, src.accounts, src.ledger, months, ("643", "810")))
    assert not any(op in plan for op in FORBIDDEN)
