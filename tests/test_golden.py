"""Turnover, seed and balances on the hand-built ledger."""

import datetime as dt
from decimal import Decimal

from daybook.operators.balances import balance_range, daily_balance, seed_balances
from daybook.operators.turnover import daily_turnover, turnover_range
from tests import ledger_fixture as fx


def _norm(v):
    return None if v is None else Decimal(str(v)).normalize()


def _rows(df, cols):
    return sorted(
        (tuple(_norm(r[c]) if isinstance(r[c], (Decimal, int)) and c != "account_rk" else r[c] for c in cols) for r in df.collect()),
        key=repr,
    )


def _expected(rows):
    return sorted(
        (tuple(_norm(v) if isinstance(v, (Decimal, int, str)) and i > 1 else v for i, v in enumerate(r)) for r in rows),
        key=repr,
    )


def test_seed(spark):
    seed = seed_balances(fx.snapshots(spark), fx.rates(spark), dt.date(2017, 12, 31))
    got = sorted(
        ((r.account_rk, _norm(r.balance_out), _norm(r.balance_out_rub)) for r in seed.collect()), key=repr
    )
    want = sorted(((a, _norm(b), _norm(c)) for a, b, c in fx.EXPECTED_SEED), key=repr)
    assert got == want


def test_turnover_range(spark):
    tr = turnover_range(fx.postings(spark), fx.accounts(spark), fx.rates(spark), dt.date(2018, 1, 1), dt.date(2018, 1, 4))
    cols = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
    assert _rows(tr, cols) == _expected(fx.EXPECTED_TURNOVER)


def test_turnover_per_day_equals_range(spark):
    p, a, r = fx.postings(spark), fx.accounts(spark), fx.rates(spark)
    cols = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
    days = []
    for i in range(4):
        days += _rows(daily_turnover(p, a, r, dt.date(2018, 1, 1 + i)), cols)
    assert sorted(days, key=repr) == _expected(fx.EXPECTED_TURNOVER)


def test_reversed_range_is_empty(spark):
    tr = turnover_range(fx.postings(spark), fx.accounts(spark), fx.rates(spark), dt.date(2018, 1, 4), dt.date(2018, 1, 1))
    assert tr.count() == 0


def test_balance_range(spark):
    a, r = fx.accounts(spark), fx.rates(spark)
    start, end = dt.date(2018, 1, 1), dt.date(2018, 1, 4)
    seed = seed_balances(fx.snapshots(spark), r, dt.date(2017, 12, 31))
    turnover = turnover_range(fx.postings(spark), a, r, start, end)
    bal = balance_range(a, seed, turnover, start, end)
    got = _rows(bal, ["on_date", "account_rk", "balance_out", "balance_out_rub"])
    want = _expected(fx.EXPECTED_BALANCES)
    assert got == want


def test_balance_range_equals_repeated_step(spark):
    a, r = fx.accounts(spark), fx.rates(spark)
    start, end = dt.date(2018, 1, 1), dt.date(2018, 1, 4)
    prev = seed_balances(fx.snapshots(spark), r, dt.date(2017, 12, 31))
    turnover = turnover_range(fx.postings(spark), a, r, start, end).cache()
    collected = []
    day = start
    while day <= end:
        step = daily_balance(a, prev, turnover, day).cache()
        collected += _rows(step, ["on_date", "account_rk", "balance_out", "balance_out_rub"])
        prev = step.select("account_rk", "balance_out", "balance_out_rub")
        day += dt.timedelta(days=1)
    assert sorted(collected, key=repr) == _expected(fx.EXPECTED_BALANCES)
