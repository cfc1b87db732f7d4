"""Account influence and twins against numpy on random data, and the laws of revaluation."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from daybook.operators.influence import account_influence, money_flows
from daybook.operators.twins import account_twins, planes_for
from daybook.plans.jobs import store_revaluation, store_seed, store_turnover
from daybook.schemas import DM_ACCOUNT_REVALUATION_F, FT_POSTING_F
from daybook.sources.warehouse import Warehouse
from tests import ledger_fixture as ledger

START, END = dt.date(2018, 1, 1), dt.date(2018, 12, 31)


@pytest.fixture(autouse=True)
def checkpoints(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)


def solved(nodes, flows):
    """Influence as the solution of its linear equations."""
    place = {node: i for i, node in enumerate(sorted(nodes))}
    moves = np.zeros((len(place), len(place)))
    for (src, dst), flow in flows.items():
        moves[place[dst], place[src]] = flow
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / len(place))
    values = np.linalg.solve(np.eye(len(place)) - 0.85 * moves, np.full(len(place), 0.15 / len(place)))
    return {node: values[i] for node, i in place.items()}


@pytest.mark.parametrize("seed, accounts, count", [(1, 40, 60), (2, 30, 400), (3, 3, 2)])
def test_influence_solves_its_equations(spark, seed, accounts, count):
    chance = random.Random(seed)
    pick = lambda: 1 if chance.random() < 0.3 else chance.randint(1, accounts)
    flows = {(a, b): chance.random() * 10 ** chance.randint(0, 6) for a, b in ((pick(), pick()) for _ in range(count)) if a != b}
    nodes = [(n,) for n in range(1, accounts + 1)] * 2
    pairs = spark.createDataFrame([(a, b, f) for (a, b), f in flows.items()], "src long, dst long, flow double")
    found = dict(map(tuple, account_influence(spark.createDataFrame(nodes, "account_rk long"), pairs).collect()))
    assert found == pytest.approx(solved(range(1, accounts + 1), flows), rel=1e-7)
    assert sum(found.values()) == pytest.approx(1)


def test_rounds_leave_the_pairs_where_they_are(spark, monkeypatch):
    frame, plans = type(spark.range(0)), []
    checkpoint = frame.checkpoint

    def noted(self, *args):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    pairs = spark.range(600).selectExpr("id % 30 src", "(id % 30 + 1 + id div 30) % 30 dst", "1D + id % 7 flow")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large ledgers
    try:
        account_influence(spark.range(30).withColumnRenamed("id", "account_rk"), pairs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rounds = [plan for plan in plans if "share" in plan]
    assert len(rounds) > 2
    for plan in rounds:
        # What stands between the join by payer and the kept pairs that it reads.
        steps = plan.partition("Join [src")[2].partition("InMemoryTableScan")
        assert steps[1] and "Exchange" not in steps[0]


def test_influence_of_no_accounts_is_empty(spark):
    none = spark.createDataFrame([], "src long, dst long, flow double")
    assert account_influence(spark.createDataFrame([], "account_rk long"), none).isEmpty()


def test_flows_convert_debits_and_drop_what_is_not_above_zero(spark):
    day = dt.date(2018, 1, 2)
    rows = [
        (day, 10, 20, Decimal(5), Decimal(2)),  # account 20 is in a currency at 60 roubles
        (day, 10, 20, Decimal(5), None),
        (dt.date(2018, 1, 3), 10, 20, None, Decimal(2)),  # at 62.5 from this day on
        (day, 20, 77, Decimal(5), Decimal(3)),  # unknown account, rate 1
        (day, 20, 10, Decimal(5), Decimal(-3)),
        (day, 30, 10, Decimal(5), None),
        (day, 10, 10, Decimal(5), Decimal(9)),
    ]
    postings = spark.createDataFrame(rows, FT_POSTING_F.schema)
    found = {tuple(r) for r in money_flows(postings, ledger.accounts(spark), ledger.rates(spark), START, END).collect()}
    assert found == {(20, 10, 245.0), (77, 20, 3.0)}


def test_twins_equal_all_pairs(spark):
    chance = np.random.default_rng(5)
    days, rows, series = 365, [], defaultdict(lambda: np.zeros(365))
    account = 0
    for _ in range(150):
        base = np.where(chance.random(days) < 0.3, chance.lognormal(8, 1, days), 0)
        for _ in range(int(chance.integers(1, 4))):
            account += 1
            active = base * (chance.random(days) > chance.choice([0, 0.1, 0.3]))
            for day in np.flatnonzero(active):
                amount = Decimal(round(float(active[day]), 2)).quantize(Decimal("0.01"))
                rows.append((START + dt.timedelta(days=int(day)), account, amount, None))
                series[account][day] = np.log1p(float(amount))
    rows += [(START + dt.timedelta(days=d), a, Decimal(7), Decimal(0)) for a in (9001, 9002) for d in range(days)]
    rows += [(START + dt.timedelta(days=d), a, Decimal(7), Decimal(-9)) for a in (9003, 9004) for d in range(30)]
    rows += [(START + dt.timedelta(days=d), a, Decimal(7), None) for a in (9005, 9006) for d in range(19)]
    turnover = spark.createDataFrame(rows, "on_date date, account_rk long, credit_amount_rub decimal(23,8), debet_amount_rub decimal(23,8)")
    names = sorted(series)
    exact = np.corrcoef([series[n] for n in names])
    twins = {(names[i], names[j]): exact[i, j] for i, j in zip(*np.nonzero(np.triu(exact, 1) >= 0.8), strict=True)}
    rows = account_twins(turnover, START, END).collect()
    found = {(r.account_a, r.account_b): r.correlation for r in rows}
    assert len(rows) == len(found)
    assert len(twins) > 50 and found.keys() <= twins.keys() and len(found) >= 0.9 * len(twins)
    assert all(twins[pair] == pytest.approx(value) for pair, value in found.items())


@pytest.mark.parametrize("accounts, most", [(5_000, 10), (500_000, 20), (3_000_000, 40)])
def test_each_series_is_sent_a_few_times_only(accounts, most):
    assert planes_for(accounts)[1] <= most


class Source:
    def __init__(self, spark):
        self.accounts, self.rates = ledger.accounts(spark), ledger.rates(spark)
        self.snapshots, self.postings = ledger.snapshots(spark), ledger.postings(spark)


def test_changes_by_rate_add_up_and_reruns_replace(spark, scratch_dir):
    seed, last = dt.date(2017, 12, 31), dt.date(2018, 1, 4)
    warehouse, src = Warehouse(spark, scratch_dir), Source(spark)
    store_seed(warehouse, src, seed)
    store_turnover(warehouse, src, START, last)
    store_revaluation(warehouse, src, START, last, seed)
    rows = {tuple(r) for r in warehouse.read(DM_ACCOUNT_REVALUATION_F).collect()}
    store_revaluation(warehouse, src, dt.date(2018, 1, 3), last, seed)
    assert {tuple(r) for r in warehouse.read(DM_ACCOUNT_REVALUATION_F).collect()} == rows
    # Account 20 holds 12 units when the rate goes from 60 to 62.5; account 10 is in roubles.
    changes = {(r[0].day, r[1]): r[6] for r in rows}
    assert [changes[day, 20] for day in range(1, 5)] == [0, 0, 30, 0]
    assert {changes[day, 10] for day in range(1, 5)} == {0}
