"""Random small ledgers: the range plans equal a plain day-by-day loop in Python."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybook.operators.balances import balance_range, seed_balances
from daybook.operators.turnover import turnover_range
from daybook.schemas import ASSET, FT_BALANCE_F, FT_POSTING_F, LIABILITY, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D

D0 = dt.date(2018, 1, 1)
DAYS = 6
SEED = D0 - dt.timedelta(days=1)
ACCOUNTS = [1, 2, 3, 4]
TYPES = [ASSET, LIABILITY, "A"]  # "A" is the Latin letter: an invalid type
Q = Decimal("0.00000001")

day = st.integers(min_value=-1, max_value=DAYS)
amount = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False))
rate = st.one_of(st.none(), st.decimals(min_value=Decimal("0.5"), max_value=80, places=4, allow_nan=False))


def as_day(i):
    return D0 + dt.timedelta(days=i)


versions = st.lists(
    st.tuples(st.sampled_from(ACCOUNTS), day, st.integers(min_value=0, max_value=DAYS), st.sampled_from(TYPES), st.sampled_from([1, 2])),
    min_size=1,
    max_size=6,
)
postings = st.lists(st.tuples(day, st.sampled_from(ACCOUNTS + [9]), st.sampled_from(ACCOUNTS + [9]), amount, amount), max_size=12)
rates = st.lists(st.tuples(st.sampled_from([2]), day, st.one_of(st.none(), st.integers(0, DAYS)), rate), max_size=3)
snap = st.lists(st.tuples(st.sampled_from(ACCOUNTS + [9]), st.sampled_from([None, 1, 2]), amount), max_size=5)


def brute_force(vers, posts, rts, seed_rows, start, end):
    """Day loop of the balance rules over plain Python values."""

    def version_on(acc, d):
        found = [v for v in vers if v[0] == acc and v[1] <= d <= v[2]]
        return max(found, key=lambda v: v[1]) if found else None

    def rate_on(ccy, d):
        found = [r for r in rts if r[0] == ccy and r[1] <= d <= (r[2] or dt.date(9999, 12, 31))]
        best = max(found, key=lambda r: r[1]) if found else None
        return best[3] if best and best[3] is not None else Decimal(1)

    def rub(x, r):
        return None if x is None else (x * r).quantize(Q, rounding=ROUND_HALF_UP)

    prev = defaultdict(list)
    for acc, ccy, bal in seed_rows:
        prev[acc].append((bal, rub(bal, rate_on(ccy, SEED) if ccy is not None else Decimal(1))))
    turnover, balances = [], []
    d = start
    while d <= end:
        legs = defaultdict(lambda: [[], []])
        for od, cr, db, ca, da in posts:
            if od == d:
                legs[cr][0].append(ca)
                legs[cr][1].append(Decimal(0))
                legs[db][0].append(Decimal(0))
                legs[db][1].append(da)
        day_turn = {}
        for acc, (cs, ds) in legs.items():
            c = sum((x for x in cs if x is not None), Decimal(0)) if any(x is not None for x in cs) else None
            dd = sum((x for x in ds if x is not None), Decimal(0)) if any(x is not None for x in ds) else None
            v = version_on(acc, d)
            r = rate_on(v[4], d) if v else Decimal(1)
            day_turn[acc] = (c, rub(c, r), dd, rub(dd, r))
            turnover.append((d, acc, c, rub(c, r), dd, rub(dd, r)))
        today = defaultdict(list)
        for acc in ACCOUNTS:
            v = version_on(acc, d)
            if not v:
                continue
            c, cr, dd, dr = day_turn.get(acc, (None, None, None, None))
            z = lambda x: x if x is not None else Decimal(0)
            for pb, pr in prev.get(acc) or [(None, None)]:
                if v[3] == ASSET:
                    b, br = z(pb) + z(dd) - z(c), z(pr) + z(dr) - z(cr)
                elif v[3] == LIABILITY:
                    b, br = z(pb) - z(dd) + z(c), z(pr) - z(dr) + z(cr)
                else:
                    b, br = None, None
                today[acc].append((b, br))
                balances.append((d, acc, b, br))
        prev = today
        d += dt.timedelta(days=1)
    return turnover, balances


def norm(rows):
    return sorted(tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vers=versions, posts=postings, rts=rates, seed_rows=snap)
def test_range_plans_equal_day_loop(spark, vers, posts, rts, seed_rows):
    vers = [(a, as_day(s), as_day(s + n), t, c) for a, s, n, t, c in vers]
    # Account versions are keyed by (account, start): keep the first of each key.
    seen, keyed = set(), []
    for v in vers:
        if (v[0], v[1]) not in seen:
            seen.add((v[0], v[1]))
            keyed.append(v)
    posts = [(as_day(d), c, b, ca, da) for d, c, b, ca, da in posts]
    rts = [(c, as_day(s), as_day(e) if e is not None else None, r) for c, s, e, r in rts]
    rts = list({(r[0], r[1]): r for r in rts}.values())
    accounts = spark.createDataFrame(
        [(s, e, a, f"{a:020d}", t, c, "643") for a, s, e, t, c in keyed], MD_ACCOUNT_D.schema
    )
    post_df = spark.createDataFrame(posts, FT_POSTING_F.schema)
    rate_df = spark.createDataFrame([(s, e, c, r, "840") for c, s, e, r in rts], MD_EXCHANGE_RATE_D.schema)
    snap_df = spark.createDataFrame([(SEED, a, c, b) for a, c, b in seed_rows], FT_BALANCE_F.schema)
    start, end = D0, as_day(DAYS - 1)

    want_turnover, want_balances = brute_force(keyed, posts, rts, seed_rows, start, end)
    got_turnover = turnover_range(post_df, accounts, rate_df, start, end)
    seed = seed_balances(snap_df, rate_df, SEED)
    got_balances = balance_range(accounts, seed, got_turnover, start, end)
    assert norm(tuple(r) for r in got_turnover.collect()) == norm(want_turnover)
    assert norm(tuple(r) for r in got_balances.collect()) == norm(want_balances)
