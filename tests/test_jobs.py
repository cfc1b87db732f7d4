"""Stored marts: backfill, reruns, emptied dates, split ranges, restarts, audit rows."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from daybook.operators import histories
from daybook.plans.jobs import (
    BALANCE_PROCESS,
    TURNOVER_PROCESS,
    BackfillStopped,
    backfill,
    resume_backfill,
    run_days,
    store_seed,
    store_balances,
    store_turnover,
    stored_balance_runs,
)
from daybook.schemas import DM_ACCOUNT_BALANCE_F, DM_ACCOUNT_TURNOVER_F, ETL_LOG
from daybook.sources.tables import SourceTables
from daybook.sources.warehouse import Warehouse
from tests import ledger_fixture as fx
from tests.compare import spark_rows

D = dt.date
SEED, START, END = D(2017, 12, 31), D(2018, 1, 1), D(2018, 1, 4)


def write_sources(spark, folder, postings=None):
    frames = {
        "ft_posting_f": postings if postings is not None else fx.postings(spark),
        "ft_balance_f": fx.snapshots(spark),
        "md_account_d": fx.accounts(spark),
        "md_exchange_rate_d": fx.rates(spark),
    }
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return SourceTables(spark, folder)


@pytest.fixture
def sources(spark, scratch_dir):
    return write_sources(spark, os.path.join(scratch_dir, "src"))


def marts(wh):
    return spark_rows(wh.read(DM_ACCOUNT_TURNOVER_F)), spark_rows(wh.read(DM_ACCOUNT_BALANCE_F))


def test_backfill_stores_expected_marts(spark, sources, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    summary = {(r.process, r.on_date): r.rows_affected for r in backfill(wh, sources, START, END, SEED).collect()}
    assert summary[("seed_balance_2017_12_31", SEED)] == 6
    assert summary[(TURNOVER_PROCESS, D(2018, 1, 3))] == 0
    assert summary[(TURNOVER_PROCESS, D(2018, 1, 4))] == 6
    assert sum(v for (p, _), v in summary.items() if p == BALANCE_PROCESS) == 22
    bal = wh.read(DM_ACCOUNT_BALANCE_F).where(F.col("on_date") >= START)
    assert spark_rows(bal) == spark_rows(spark.createDataFrame(list(fx.EXPECTED_BALANCES), DM_ACCOUNT_BALANCE_F.schema))
    log = wh.read(ETL_LOG)
    per_event = {(r.process, r.event): r["count"] for r in log.groupBy("process", "event").count().collect()}
    assert per_event[(TURNOVER_PROCESS, "START")] == 4
    assert per_event[(TURNOVER_PROCESS, "END")] == 4
    assert per_event[(BALANCE_PROCESS, "END")] == 4
    ends = log.where("event = 'END' AND process = 'fill_account_turnover_f'").collect()
    starts = {r.log_id for r in log.where("event = 'START'").collect()}
    for row in ends:
        parent = int(row.extra.split("parent_log_id=")[1].split(";")[0])
        assert parent in starts
        assert row.finished_at >= row.started_at


def test_rerun_is_idempotent_and_does_not_cascade(spark, sources, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    backfill(wh, sources, START, END, SEED)
    before = marts(wh)
    log_rows = wh.read(ETL_LOG).count()
    store_turnover(wh, sources, D(2018, 1, 2), D(2018, 1, 2))
    store_balances(wh, sources, D(2018, 1, 2), D(2018, 1, 2))
    assert marts(wh) == before
    assert wh.read(ETL_LOG).count() == log_rows + 4


def test_emptied_date_is_cleared_and_later_dates_kept(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    full = write_sources(spark, os.path.join(scratch_dir, "full"))
    backfill(wh, full, START, END, SEED)
    later_before = spark_rows(wh.read(DM_ACCOUNT_BALANCE_F).where(F.col("on_date") > D(2018, 1, 2)))
    postings = fx.postings(spark).where(F.col("oper_date") != D(2018, 1, 2))
    emptied = write_sources(spark, os.path.join(scratch_dir, "emptied"), postings)
    counts = store_turnover(wh, emptied, D(2018, 1, 2), D(2018, 1, 2))
    assert counts == {D(2018, 1, 2): 0}
    assert wh.read(DM_ACCOUNT_TURNOVER_F).where(F.col("on_date") == D(2018, 1, 2)).count() == 0
    assert wh.read(DM_ACCOUNT_TURNOVER_F).where(F.col("on_date") == D(2018, 1, 4)).count() == 6
    store_balances(wh, emptied, D(2018, 1, 2), D(2018, 1, 2))
    assert spark_rows(wh.read(DM_ACCOUNT_BALANCE_F).where(F.col("on_date") > D(2018, 1, 2))) == later_before


def test_split_range_and_day_by_day_equal_one_run(spark, sources, scratch_dir):
    one = Warehouse(spark, os.path.join(scratch_dir, "one"))
    backfill(one, sources, START, END, SEED)
    split = Warehouse(spark, os.path.join(scratch_dir, "split"))
    backfill(split, sources, START, D(2018, 1, 2), SEED)
    backfill(split, sources, D(2018, 1, 3), END)
    daily = Warehouse(spark, os.path.join(scratch_dir, "daily"))
    run_days(daily, sources, START, END, SEED)
    assert marts(split) == marts(one)
    assert marts(daily) == marts(one)


def test_reversed_range_writes_nothing(spark, sources, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    summary = backfill(wh, sources, END, START)
    assert summary.count() == 0
    assert wh.read(DM_ACCOUNT_TURNOVER_F).count() == 0


def test_restart_after_stop_equals_uninterrupted_run(spark, sources, scratch_dir):
    whole = Warehouse(spark, os.path.join(scratch_dir, "whole"))
    expected = spark_rows(backfill(whole, sources, START, END, SEED))

    def stop_on_third(process, lo, hi):
        if process == BALANCE_PROCESS and lo >= D(2018, 1, 3):
            raise BackfillStopped("stopped")

    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    with pytest.raises(BackfillStopped):
        # Day-by-day commits: the stop hits the balance write of the third day.
        _daily_build_with_stop(wh, sources, stop_on_third)
    errors = wh.read(ETL_LOG).where("event = 'ERROR'").count()
    assert errors == 1
    assert spark_rows(resume_backfill(wh, sources, START, END, SEED)) == expected
    assert marts(wh) == marts(whole)


def _daily_build_with_stop(wh, sources, hook):
    store_seed(wh, sources, SEED)
    day = START
    while day <= END:
        store_turnover(wh, sources, day, day, hook)
        store_balances(wh, sources, day, day, hook)
        day += dt.timedelta(days=1)


def test_create_tables_makes_every_declared_table_once(spark, scratch_dir):
    from daybook.schemas import ALL_TABLES

    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.create_tables()
    wh.create_tables()
    for spec in ALL_TABLES.values():
        assert wh.exists(wh.path(spec))
        df = wh.read(spec)
        assert df.schema.fieldNames() == spec.schema.fieldNames()
        assert df.count() == 0


def test_overflow_raises_keeps_old_rows_and_logs_error(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    good = write_sources(spark, os.path.join(scratch_dir, "good"))
    backfill(wh, good, START, END, SEED)
    before = spark_rows(wh.read(DM_ACCOUNT_TURNOVER_F).where(F.col("on_date") == D(2018, 1, 2)))
    # Made-up postings: two debits of 900 trillion on one account and day
    # overflow the 15 integer digits of the mart's amounts.
    huge = fx.money(900000000000000)
    rows = [(D(2018, 1, 2), 20, 10, fx.money(1), huge), (D(2018, 1, 2), 20, 10, fx.money(1), huge)]
    bad = write_sources(spark, os.path.join(scratch_dir, "bad"), spark.createDataFrame(rows, fx.postings(spark).schema))
    with pytest.raises(Exception):
        store_turnover(wh, bad, D(2018, 1, 2), D(2018, 1, 2))
    assert spark_rows(wh.read(DM_ACCOUNT_TURNOVER_F).where(F.col("on_date") == D(2018, 1, 2))) == before
    events = [r.event for r in wh.read(ETL_LOG).where("process = 'fill_account_turnover_f'").orderBy("created_at").collect()]
    assert events[-2:] == ["START", "ERROR"]


def test_balances_of_many_account_days_are_followed_in_more_tasks(spark, scratch_dir, monkeypatch):
    src = write_sources(spark, scratch_dir)
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "warehouse"))
    store_seed(warehouse, src, SEED)
    store_turnover(warehouse, src, START, END)
    usual = sorted(map(str, stored_balance_runs(warehouse, src, START, END).collect()))
    monkeypatch.setattr(histories, "ROWS_PER_TASK", 2)
    spread = stored_balance_runs(warehouse, src, START, END)
    assert sorted(map(str, spread.collect())) == usual
    assert spread.rdd.getNumPartitions() == math.ceil(src.accounts.count() * 4 / 2) > 8
