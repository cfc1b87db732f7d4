"""Corrections of stored data, the one-run build and version repair against day-by-day calculations."""

import datetime as dt
import random

from pyspark.sql import functions as F

from daybook.operators.versions import cut_versions, version_runs
from daybook.plans import catalog
from daybook.plans.build import build_warehouse, table_totals
from daybook.plans.calendar import SEED_DATE
from daybook.schemas import  ETL_LOG
from daybook.sources.tables import SourceTables
from daybook.sources.warehouse import Warehouse
from tests.compare import diff
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)
FIRST = dt.date(2018, 1, 1)


def day_owners(versions):
    """For each key and day the latest start that covers it."""
    owners = {}
    for key, start, end in versions:
        for n in range((end - start).days + 1):
            at = key, start + n * DAY
            owners[at] = max(owners.get(at, start), start)
    return owners


def test_versions_are_cut_where_a_later_one_covers_them(spark):
    rng = random.Random(5)
    versions = [(key, FIRST + rng.randrange(40) * DAY, FIRST + rng.randrange(40) * DAY) for key in range(30) for _ in range(6)]
    names = ["currency_rk", "data_actual_date", "data_actual_end_date"]
    dimension = spark.createDataFrame(versions, names).withColumn("note", F.lit("kept"))
    runs = version_runs(dimension, *names).collect()
    owners = {}
    for run in runs:
        for n in range((run.valid_to - run.valid_from).days + 1):
            at = run.key_id, run.valid_from + n * DAY
            assert at not in owners
            owners[at] = run.version_start
    assert owners == day_owners(versions)
    after = {(r.key_id, r.valid_to + DAY): r.version_start for r in runs}
    assert not [r for r in runs if after.get((r.key_id, r.valid_from)) == r.version_start]

    repaired = cut_versions(dimension, version_runs(dimension, *names), *names)
    assert repaired.columns == dimension.columns
    again = version_runs(repaired, *names)
    assert {(r.key_id, r.valid_from, r.valid_to) for r in runs} == {(r.key_id, r.valid_from, r.valid_to) for r in again.collect()}


def test_open_ends_stay_open(spark):
    rows = [(1, FIRST, None), (2, FIRST, None), (2, FIRST + 5 * DAY, FIRST + 6 * DAY), (3, FIRST, FIRST - DAY)]
    dimension = spark.createDataFrame(rows, "ledger_account int, start_date date, end_date date")
    columns = dimension.columns
    repaired = cut_versions(dimension, version_runs(dimension, *columns), *columns)
    assert {tuple(r) for r in repaired.collect()} == {
        (1, FIRST, None),
        (2, FIRST, FIRST + 4 * DAY),
        (2, FIRST + 5 * DAY, FIRST + 6 * DAY),
        (2, FIRST + 7 * DAY, None),
    }


def test_whole_warehouse_builds_twice_alike(spark, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")
    src = SourceTables(spark, data_dir("sf0.001"))
    periods = [(FIRST, dt.date(2018, 1, 31)), (dt.date(2018, 2, 1), dt.date(2018, 2, 28))]
    first = {r.table_name: r for r in build_warehouse(warehouse, src, SEED_DATE, periods).collect()}
    assert len(first) == 10 and all(r.rows_stored for r in first.values())
    assert first["dm.dm_f101_round_f"][1:] == first["dm.dm_f101_round_f_v2"][1:]
    build_warehouse(warehouse, src, SEED_DATE, periods)
    assert {r.table_name: r for r in table_totals(warehouse).collect()} == first
    events = warehouse.read(ETL_LOG).groupBy("event").count().collect()
    assert len({r["count"] for r in events}) == 1 and {r.event for r in events} == {"START", "END"}


def test_repaired_dimensions_are_stored(spark):
    runs = catalog.repair_versions_query(spark, data_dir("sf0.001"))
    assert {r.table_name for r in runs.select("table_name").distinct().collect()} == {
        "md_account_d",
        "md_currency_d",
        "md_exchange_rate_d",
        "md_ledger_account_s",
    }
