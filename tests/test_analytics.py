"""Queries without reference SQL, checked against brute force, bounds or round trips."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from daybook.operators.activity import posting_anomaly_scores
from daybook.operators.summaries import POSTING_SUMMARY, daily_summaries, period_answers
from daybook.plans import catalog
from daybook.schemas import ASSET, FT_POSTING_F, MD_ACCOUNT_D
from daybook.sources.warehouse import Warehouse
from tests.compare import duckdb_connection, spark_rows
from tests.conftest import data_dir

SCALE = "sf0.01"
YEAR = "oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'"
LEGS = f"""
    SELECT oper_date AS on_date, credit_account_rk AS account_rk FROM ft_posting_f WHERE {YEAR}
    UNION ALL SELECT oper_date, debet_account_rk FROM ft_posting_f WHERE {YEAR}
"""


@pytest.fixture(scope="module")
def source():
    return data_dir(SCALE)


@pytest.fixture(scope="module")
def duck(source):
    return duckdb_connection(source)


def test_approx_active_accounts_within_five_percent(spark, source, duck):
    exact = dict(duck.sql(f"SELECT on_date, count(DISTINCT account_rk) FROM ({LEGS}) GROUP BY 1").fetchall())
    got = {r.on_date: r.approx_accounts for r in catalog.approx_active_accounts_query(spark, source).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_approx_amount_quantiles_rank_error(spark, source, duck):
    values = defaultdict(list)
    for month, v in duck.sql(
        f"SELECT date_trunc('month', oper_date)::DATE, debet_amount FROM ft_posting_f WHERE {YEAR} AND debet_amount IS NOT NULL"
    ).fetchall():
        values[month].append(v)
    rows = catalog.approx_amount_quantiles_query(spark, source).collect()
    assert len(rows) == 3 * len(values)
    for r in rows:
        xs = sorted(values[r.month_start])
        n = len(xs)
        lo = min(max(math.floor((r.q - 0.01) * n), 1), n)
        hi = min(max(math.ceil((r.q + 0.01) * n), 1), n)
        assert xs[lo - 1] <= r.value <= xs[hi - 1]


def test_period_sketches_lie_within_their_errors(spark, source, duck):
    rows = catalog.period_sketches_query(spark, source).collect()
    assert len(rows) == 6
    for r in rows:
        dated = f"BETWEEN DATE '{r.period_start}' AND DATE '{r.period_end}'"
        [(accounts,)] = duck.sql(f"SELECT count(DISTINCT account_rk) FROM ({LEGS}) WHERE on_date {dated}").fetchall()
        assert abs(r.approx_accounts - accounts) <= 0.05 * accounts
        values = duck.sql(f"SELECT debet_amount FROM ft_posting_f WHERE oper_date {dated} AND debet_amount IS NOT NULL ORDER BY 1").fetchall()
        n = len(values)
        for q, value in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            low, high = max(math.floor((q - 0.01) * n), 1), min(math.ceil((q + 0.01) * n), n)
            assert values[low - 1][0] <= value <= values[high - 1][0]


def test_summaries_of_a_rerun_day_are_replaced(spark, scratch_dir):
    warehouse, day = Warehouse(spark, scratch_dir), dt.date(2018, 5, 1)
    one = Decimal(1)
    for accounts in (range(2, 50), range(2, 5)):
        posted = spark.createDataFrame([(day, 1, a, one, None) for a in accounts], FT_POSTING_F.schema)
        warehouse.replace_dates(daily_summaries(posted, day, day), POSTING_SUMMARY, day, day)
    periods = [(day, day), (day + dt.timedelta(days=1), day + dt.timedelta(days=9))]
    found = {tuple(r) for r in period_answers(warehouse.read(POSTING_SUMMARY), periods).collect()}
    assert found == {(*periods[0], 4.0, None, None, None), (*periods[1], 0.0, None, None, None)}


def test_approx_hot_accounts_bounds(spark, source, duck):
    counts = dict(duck.sql(f"SELECT account_rk, count(*) FROM ({LEGS}) GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.account_rk: r.approx_legs for r in catalog.approx_hot_accounts_query(spark, source).collect()}
    assert {a for a, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[a] >= 0.009 * total and abs(n - counts[a]) <= 0.001 * total for a, n in got.items())


def test_audit_sample_is_exact_size_subset_and_reproducible(spark, source, duck):
    first = catalog.audit_sample_postings_query(spark, source)
    rows = spark_rows(first)
    again = spark_rows(catalog.audit_sample_postings_query(spark, source))
    assert rows == again
    sizes = dict(duck.sql(f"SELECT date_trunc('month', oper_date)::DATE, count(*) FROM ft_posting_f WHERE {YEAR} GROUP BY 1").fetchall())
    per_month = Counter(r.month_start for r in first.collect())
    assert per_month == {m: min(100, n) for m, n in sizes.items()}
    population = spark_rows(
        spark.read.parquet(f"{source}/ft_posting_f.parquet").where(YEAR.replace("oper_date", "oper_date"))
    )
    drawn = Counter(row[1:] for row, n in rows.items() for _ in range(n))
    assert all(population[k] >= v for k, v in drawn.items())


def test_account_components_match_union_find(spark, source, duck):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in duck.sql(f"SELECT credit_account_rk, debet_account_rk FROM ft_posting_f WHERE {YEAR}").fetchall():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(vs), len(vs)) for vs in members.values() for v in vs}
    got = {r.account_rk: (r.component, r.size) for r in catalog.account_components_query(spark, source).collect()}
    assert got == want


def test_anomaly_scores_cover_every_posting(spark, source, duck):
    n = duck.sql(f"SELECT count(*) FROM ft_posting_f WHERE {YEAR}").fetchall()[0][0]
    scored = catalog.posting_anomaly_scores_query(spark, source)
    assert scored.count() == n
    assert scored.where("score < 0 OR score IS NULL").count() == 0


def test_planted_outliers_score_highest(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)
    day, amount = dt.date(2018, 5, 1), lambda v: Decimal(v)
    # Made up: accounts 1 to 6 pay each other about 100, account 7 about a million; 8 and 9 post once.
    usual = [(day, 1 + k % 6, 1 + (k + 1) % 6, amount(90 + k % 20), amount(90 + k % 20)) for k in range(300)]
    usual += [(day, 7, 7, amount(10**6 + k), amount(10**6 + k)) for k in range(30)] + [(day, 8, 1, amount(95), amount(95))]
    planted = [(day, 1, 2, amount(10**6), amount(10**6)), (day, 9, 3, amount(10**9), amount(100)), (day, 7, 7, amount(1), amount(1))]
    unknown = (day, 1, 99, amount(100), amount(100))
    versions = [(dt.date(2017, 1, 1), dt.date(2050, 12, 31), a, f"{a:020d}", ASSET, 1, "810") for a in range(1, 10)]
    posted = spark.createDataFrame([*usual, *planted, unknown, (day, 1, 2, None, None)], FT_POSTING_F.schema)
    scored = posting_anomaly_scores(posted, spark.createDataFrame(versions, MD_ACCOUNT_D.schema), day, day).collect()
    assert len(scored) == len(usual) + 5
    by_score = sorted(scored, key=lambda r: -r.score)
    assert {tuple(r)[:5] for r in by_score[:4]} == {*planted, unknown}
    assert by_score[4].score < 1.5
    assert [r.score for r in scored if r.credit_amount is None] == [0]


def test_forecast_knows_holidays_and_covers_each_day(spark, source):
    rows = catalog.turnover_forecast_query(spark, source).collect()
    assert len({r.on_date for r in rows}) == 31
    assert len(rows) == len({(r.currency_rk, r.on_date) for r in rows})
    total = Counter()
    for r in rows:
        total[r.on_date.day] += r.debit_rub_forecast
    assert all(total[day] == 0 for day in (1, 2, 3, 4, 7, 8))
    assert total[31] > 2 * total[17] > 0  # both are Thursdays


def test_report_round_trip_is_exact(spark, source):
    rows = {r.direction: r.rows for r in catalog.verify_copy_query(spark, source).collect()}
    assert rows["missing_in_copy"] == 0 and rows["extra_in_copy"] == 0
    assert rows["original"] == rows["copy"] > 0


def test_ingest_counts_agree_with_row_checks(spark, source, duck):
    got = {r.table_name: r for r in catalog.ingest_ds_tables_query(spark, source).collect()}
    bad_postings = duck.sql(
        "SELECT count(*) FROM ft_posting_f WHERE oper_date IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL"
    ).fetchall()[0][0]
    assert got["ft_posting_f"].rows_quarantined == bad_postings
    for r in got.values():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined


def test_stream_quarantine_and_monitor_match_batch(spark, source, duck):
    q = Counter(
        r.reason for r in catalog.streaming_posting_quarantine_query(spark, source).collect()
    )
    want = Counter(
        dict(
            duck.sql(
                """SELECT CASE WHEN oper_date IS NULL THEN 'null_date'
                               WHEN oper_date NOT BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' THEN 'out_of_span'
                               ELSE 'null_account' END, count(*)
                     FROM ft_posting_f
                    WHERE oper_date IS NULL OR oper_date NOT BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
                       OR credit_account_rk IS NULL OR debet_account_rk IS NULL
                    GROUP BY 1"""
            ).fetchall()
        )
    )
    assert q == want
    hourly = spark_rows(catalog.streaming_audit_monitor_query(spark, source).select("process", "hour", "starts", "ends", "errors"))
    expected = Counter(
        (p, h, s, e, x)
        for p, h, s, e, x in duck.sql(
            """SELECT process, date_trunc('hour', created_at), count(*) FILTER (WHERE event = 'START'),
                      count(*) FILTER (WHERE event = 'END'), count(*) FILTER (WHERE event = 'ERROR')
                 FROM etl_log GROUP BY 1, 2"""
        ).fetchall()
    )
    assert sorted(map(str, hourly.elements())) == sorted(
        map(str, spark_rows(spark.createDataFrame(list(expected), hourly_schema())).elements())
    )


def hourly_schema():
    return "process string, hour timestamp_ntz, starts bigint, ends bigint, errors bigint"
