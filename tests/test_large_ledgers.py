"""Steps that keep large ledgers from being shuffled, grouped or broadcast day by day."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from daybook.functions.sizing import tasks_for
from daybook.operators import reports
from daybook.operators.histories import account_spans, balance_events, days_by_date, days_of_runs
from daybook.operators.versions import attach_account_version
from tests import ledger_fixture as ledger

DAY = dt.date(2018, 1, 1)
RUNS = "account_rk long, first_day date, last_day date, balance_out decimal(23,8), balance_out_rub decimal(23,8)"


def test_days_of_a_date_lie_in_one_task(spark):
    end = DAY + dt.timedelta(days=40)
    rows = [(a, DAY + dt.timedelta(days=a), end, Decimal(a), None) for a in range(30)] * 2
    runs = spark.createDataFrame(rows, RUNS).repartition(5)
    laid_out = days_by_date(runs, 30, DAY, end)
    assert sorted(map(str, laid_out.collect())) == sorted(map(str, days_of_runs(runs).collect()))
    tasks = laid_out.withColumn("task", F.spark_partition_id()).groupBy("on_date").agg(F.count_distinct("task").alias("tasks"))
    assert {r.tasks for r in tasks.collect()} == {1}


def test_repeated_facts_keep_their_rows(spark):
    facts = spark.createDataFrame([(DAY, 20), (DAY, 20), (DAY, 99)], "on_date date, account_rk long")
    found = attach_account_version(facts, ledger.accounts(spark)).collect()
    assert sorted((r.account_rk, r.currency_rk) for r in found) == [(20, 2), (20, 2), (99, None)]


def test_chapters_are_looked_up_for_sums_by_ledger_account(spark, monkeypatch):
    sought, chapter_of = [], reports.chapter_of
    monkeypatch.setattr(reports, "chapter_of", lambda rows, *rest: sought.append(rows) or chapter_of(rows, *rest))
    rows = [(DAY, account, f"{10000 + account % 2}7", Decimal(account), None) for account in range(50)]
    typed = spark.createDataFrame(rows, "on_date date, account_rk long, account_number string, debet_amount_rub decimal(23,8), credit_amount_rub decimal(23,8)")
    versions = [("A", 10000, DAY - dt.timedelta(days=9), None), ("B", 10000, DAY, DAY), ("C", 10001, DAY + dt.timedelta(days=1), None)]
    ledger_accounts = spark.createDataFrame(versions, "chapter string, ledger_account int, start_date date, end_date date")
    found = {tuple(r)[:5] for r in reports.turnover_rollup(typed, ledger_accounts).collect()}
    assert found == {(3, DAY, "B", "10000", 600), (3, DAY, None, "10001", 625), (2, DAY, "B", None, 600), (2, DAY, None, None, 625), (1, DAY, None, None, 1225), (0, None, None, None, 1225)}
    assert sought[0].count() == 2


def test_balances_are_followed_in_more_tasks_for_larger_files(spark, scratch_dir):
    spark.range(20_000).write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks_for(stored) == least == tasks_for(ledger.postings(spark))
    tasks = tasks_for(stored, 4_000)
    assert tasks > least

    spans = account_spans(ledger.accounts(spark), DAY, DAY + dt.timedelta(days=9))
    opening = spark.createDataFrame([(10, Decimal(5), Decimal(5))], "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    moves = [(DAY, account, Decimal(3), Decimal(1), None, None) for account in (10, 20)]
    turnover = spark.createDataFrame(moves, "on_date date, account_rk long, debet_amount decimal(23,8), credit_amount decimal(23,8), debet_amount_rub decimal(23,8), credit_amount_rub decimal(23,8)")
    usual, spread = (balance_events(spans, opening, turnover, [DAY], n) for n in (None, tasks))
    assert sorted(map(str, spread.collect())) == sorted(map(str, usual.collect()))
    assert spread.rdd.getNumPartitions() == tasks
