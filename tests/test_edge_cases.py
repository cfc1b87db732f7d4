"""Cases at the edges: oversized amounts, reversed ranges, neighbouring periods, clock changes, reloads."""

import datetime as dt

from pyspark.sql import functions as F

from daybook.operators.activity import approx_active_accounts, audit_sample
from daybook.operators.versions import account_days
from daybook.plans.jobs import store_report
from daybook.schemas import DM_F101_ROUND_F
from daybook.sources.tables import SourceTables
from daybook.sources.warehouse import Warehouse
from tests.conftest import data_dir

YEAR = dt.date(2018, 1, 1), dt.date(2018, 12, 31)


def test_reversed_range_has_no_days(spark):
    accounts = SourceTables(spark, data_dir("sf0.001")).accounts
    assert account_days(accounts, dt.date(2018, 1, 4), dt.date(2018, 1, 1)).isEmpty()


def test_report_replaces_only_its_own_period(spark, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")

    def report(end, account):
        row = {"from_date": YEAR[0], "to_date": end, "ledger_account": account}
        return spark.createDataFrame([row], DM_F101_ROUND_F.schema)

    january, quarter = dt.date(2018, 1, 31), dt.date(2018, 3, 31)
    store_report(warehouse, report(quarter, "40817"), DM_F101_ROUND_F, YEAR[0], quarter)
    store_report(warehouse, report(january, "40702"), DM_F101_ROUND_F, YEAR[0], january)
    stored = store_report(warehouse, report(january, "40703"), DM_F101_ROUND_F, YEAR[0], january)
    assert [r.ledger_account for r in stored.collect()] == ["40703"]
    assert {r.ledger_account for r in warehouse.read(DM_F101_ROUND_F).collect()} == {"40703", "40817"}


def test_sample_does_not_depend_on_splits(spark):
    postings = SourceTables(spark, data_dir("sf0.01")).postings
    first = audit_sample(postings, *YEAR, 20, seed=7).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert sorted(audit_sample(postings, *YEAR, 20, seed=7).collect()) == sorted(first)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sketched_account_counts_are_close(spark):
    postings = SourceTables(spark, data_dir("sf0.01")).postings
    legs = postings.select(F.col("oper_date").alias("on_date"), F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("a"))
    exact = {r.on_date: r.n for r in legs.groupBy("on_date").agg(F.countDistinct("a").alias("n")).collect()}
    for row in approx_active_accounts(postings, *YEAR).collect():
        assert abs(row.approx_accounts - exact[row.on_date]) <= 0.02 * exact[row.on_date] + 0.5
