"""Balances on chosen days, their age and the causes of differences against a plain day loop on random ledgers."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.operators.balances import balance_chains
from daybook.operators.histories import account_spans, balance_ageing, balance_events, balances_on
from daybook.operators.legs import leg_totals, posting_legs
from daybook.schemas import ASSET, FT_POSTING_F, LIABILITY, MD_ACCOUNT_D
from tests.compare import diff, spark_rows

START, DAYS = dt.date(2018, 1, 1), 230
END = START + dt.timedelta(days=DAYS - 1)
SEED = START - dt.timedelta(days=1)
ASKED = [START, START + dt.timedelta(days=29), START + dt.timedelta(days=100), dt.date(2018, 7, 20), END]
LATIN_A = "A"
TYPES = [ASSET, LIABILITY, LATIN_A]


def money(value):
    return Decimal(value).scaleb(-2)


class Ledger:
    """A made-up ledger of a few accounts with gaps, type flips, overlaps and repeated openings."""

    def __init__(self, spark, seed):
        chance = random.Random(seed)
        day = lambda: START + dt.timedelta(days=chance.randint(-5, DAYS + 5))
        ids = range(1, 41)
        self.versions = []
        for account in ids:
            starts = {SEED, *(day() for _ in range(chance.randint(0, 3)))} if account % 10 else {day()}
            for first in sorted(starts):
                last = dt.date(2050, 12, 31) if chance.random() < 0.7 else max(first, day())
                self.versions.append((first, last, account, chance.choices(TYPES, [5, 5, 1])[0]))
        self.openings = [(a, money(chance.randint(-90_000, 90_000))) for a in ids for _ in range(chance.choice([0, 1, 1, 1, 2]))]
        amount = lambda: None if chance.random() < 0.03 else money(chance.choice([100, 250, 700, 1300, chance.randint(-500, 50_000)]))
        pick = lambda: 1 if chance.random() < 0.2 else chance.choice([*ids, 99])
        self.postings = [(day(), pick(), pick(), amount(), amount()) for _ in range(1500)]
        self.postings += self.postings[:20]
        self.accounts = spark.createDataFrame([(f, t, a, f"{a:020d}", k, 1, "810") for f, t, a, k in self.versions], MD_ACCOUNT_D.schema)
        self.opening = spark.createDataFrame([(a, b, b) for a, b in self.openings], "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
        self.posted = spark.createDataFrame(self.postings, FT_POSTING_F.schema)
        totals = leg_totals(posting_legs(self.posted))
        self.turnover = totals.selectExpr("*", "credit_amount credit_amount_rub", "debet_amount debet_amount_rub")

    def version(self, account, day):
        found = [(f, k) for f, t, a, k in self.versions if a == account and f <= day <= t]
        return max(found)[1] if found else None

    def effect(self, posting, account):
        day, credited, debited, credit, debit = posting
        kind = self.version(account, day)
        change = (debit or 0) * (debited == account) - (credit or 0) * (credited == account)
        return None if kind not in TYPES[:2] else change if kind == ASSET else -change

    def days(self):
        """Per account-day and chain: the balance, the queue of money by day of arrival, and the day of the last restart."""
        moves = defaultdict(Decimal)
        for posting in self.postings:
            for account in {posting[1], posting[2]}:
                moves[posting[0], account] += self.effect(posting, account) or 0
        for account in sorted({v[2] for v in self.versions}):
            chains = [(b, [(SEED, b)] if b > 0 else [], START) for a, b in self.openings if a == account]
            for day in (START + dt.timedelta(days=k) for k in range(DAYS)):
                kind = self.version(account, day)
                if kind is None:
                    chains = []
                    continue
                chains = [
                    (None, [], None) if kind == LATIN_A else self.moved(day, moves[day, account], *chain)
                    for chain in chains or [(None, [], None)]
                ]
                yield from ((day, account, *chain) for chain in chains)

    @staticmethod
    def moved(day, move, balance, queue, since):
        since = day if balance is None else since
        before = balance or Decimal(0)
        left, out = list(queue), max(-move, Decimal(0))
        while out > 0 and left:
            first, held = left.pop(0)
            out -= held
            if out < 0:
                left.insert(0, (first, -out))
        stays = min(move, before + move)
        return before + move, left + ([(day, stays)] if stays > 0 else []), since


@pytest.fixture(scope="module", params=[1, 2])
def ledger(spark, request):
    return Ledger(spark, request.param)


def test_balances_on_chosen_days_equal_the_daily_chain(ledger):
    inputs = (ledger.accounts, ledger.opening, ledger.turnover, START, END)
    sparse = balances_on(*inputs, ASKED)
    chains = balance_chains(*inputs).where(F.col("on_date").isin(ASKED)).select(*sparse.columns)
    got, want = spark_rows(sparse), spark_rows(chains)
    assert got == want, diff(got, want)
    plain = Counter((d, a, b) for d, a, b, _, _ in ledger.days() if d in ASKED)
    assert Counter((r.on_date, r.account_rk, r.balance_out) for r in sparse.collect()) == plain


def test_no_row_for_every_day(ledger):
    sparse = balances_on(ledger.accounts, ledger.opening, ledger.turnover, START, END, ASKED)
    plan = sparse._jdf.queryExecution().executedPlan().toString()
    assert "sequence(" not in plan


def test_ageing_equals_a_queue_of_money(ledger):
    events = balance_events(account_spans(ledger.accounts, START, END), ledger.opening, ledger.turnover, ASKED)
    expected = Counter()
    for day, account, balance, queue, _ in ledger.days():
        if day in ASKED and balance is not None and balance > 0:
            assert sum(held for _, held in queue) == balance
            parts = [Decimal(0)] * 4
            for first, held in queue:
                parts[sum((day - first).days > limit for limit in (30, 90, 180))] += held
            expected[day, account, balance, *parts] += 1
    assert Counter(tuple(r) for r in balance_ageing(events, SEED).collect()) == expected
    assert all(any(row[3 + k] for row in expected) for k in range(4))
