"""A small hand-built ledger whose expected marts were worked out by hand.

Accounts, rates, snapshot and postings cover: legs that differ in amount,
duplicate postings, NULL amounts, unknown and inactive accounts, a currency
without a rate, a rate that changes, an expired rate, a rounding tie, an
account closing and reopening, a type flip and an invalid (Latin) type.
"""

import datetime as dt
from decimal import Decimal

from daybook.schemas import (
    ASSET,
    FT_BALANCE_F,
    FT_POSTING_F,
    LIABILITY,
    MD_ACCOUNT_D,
    MD_EXCHANGE_RATE_D,
)

LATIN_A = "A"
D = dt.date
OPEN = D(2050, 12, 31)


def money(x):
    return None if x is None else Decimal(str(x))


def accounts(spark):
    rows = [
        (D(2017, 1, 1), OPEN, 10, ASSET, 1),
        (D(2017, 1, 1), OPEN, 20, LIABILITY, 2),
        (D(2017, 1, 1), D(2018, 1, 1), 30, ASSET, 1),
        (D(2018, 1, 3), OPEN, 30, ASSET, 1),
        (D(2018, 1, 2), OPEN, 40, ASSET, 1),
        (D(2017, 1, 1), D(2018, 1, 1), 50, ASSET, 1),
        (D(2018, 1, 2), D(2018, 1, 2), 50, LATIN_A, 1),
        (D(2018, 1, 3), OPEN, 50, LIABILITY, 1),
        (D(2017, 1, 1), D(2018, 1, 2), 60, ASSET, 3),
        (D(2018, 1, 3), OPEN, 60, LIABILITY, 3),
    ]
    full = [(a, b, rk, f"{rk:020d}", t, c, "810") for a, b, rk, t, c in rows]
    return spark.createDataFrame(full, MD_ACCOUNT_D.schema)


def rates(spark):
    rows = [
        (D(2017, 12, 1), D(2018, 1, 2), 2, money(60), "840"),
        (D(2018, 1, 3), None, 2, money(62.5), "840"),
        (D(2017, 12, 31), D(2018, 1, 1), 3, None, "978"),
        (D(2018, 1, 2), D(2018, 1, 2), 3, money(0.5), "978"),
    ]
    return spark.createDataFrame(rows, MD_EXCHANGE_RATE_D.schema)


def snapshots(spark):
    rows = [
        (D(2017, 12, 30), 10, 1, money(999)),
        (D(2017, 12, 31), 10, 1, money(100)),
        (D(2017, 12, 31), 20, 2, money(10)),
        (D(2017, 12, 31), 30, 1, money(50)),
        (D(2017, 12, 31), 40, 1, money(70)),
        (D(2017, 12, 31), 50, None, money(5)),
        (D(2017, 12, 31), 60, 3, None),
    ]
    return spark.createDataFrame(rows, FT_BALANCE_F.schema)


def postings(spark):
    rows = [
        (D(2018, 1, 1), 20, 10, money(1), money(60)),
        (D(2018, 1, 1), 20, 10, money(1), money(60)),
        (D(2018, 1, 1), 99, 30, None, money(7)),
        (D(2018, 1, 2), 30, 40, money(3), money(3)),
        (D(2018, 1, 2), 50, 60, money(4), money("0.00000001")),
        (D(2018, 1, 4), 10, 20, money(125), money(2)),
        (D(2018, 1, 4), 30, 30, money(9), money(4)),
        (D(2018, 1, 4), 50, 60, money(8), money(8)),
        (D(2018, 1, 4), 10, 99, None, money(1)),
    ]
    return spark.createDataFrame(rows, FT_POSTING_F.schema)


EXPECTED_SEED = {
    (10, money(100), money(100)),
    (20, money(10), money(600)),
    (30, money(50), money(50)),
    (40, money(70), money(70)),
    (50, money(5), money(5)),
    (60, None, None),
}

# (on_date, account_rk, credit, credit_rub, debit, debit_rub)
EXPECTED_TURNOVER = {
    (D(2018, 1, 1), 10, 0, 0, 120, 120),
    (D(2018, 1, 1), 20, 2, 120, 0, 0),
    (D(2018, 1, 1), 30, 0, 0, 7, 7),
    (D(2018, 1, 1), 99, None, None, 0, 0),
    (D(2018, 1, 2), 30, 3, 3, 0, 0),
    (D(2018, 1, 2), 40, 0, 0, 3, 3),
    (D(2018, 1, 2), 50, 4, 4, 0, 0),
    (D(2018, 1, 2), 60, 0, 0, "0.00000001", "0.00000001"),
    (D(2018, 1, 4), 10, 125, 125, 0, 0),
    (D(2018, 1, 4), 20, 0, 0, 2, 125),
    (D(2018, 1, 4), 30, 9, 9, 4, 4),
    (D(2018, 1, 4), 50, 8, 8, 0, 0),
    (D(2018, 1, 4), 60, 0, 0, 8, 8),
    (D(2018, 1, 4), 99, 0, 0, 1, 1),
}

_B = {
    10: [(220, 220), (220, 220), (220, 220), (95, 95)],
    20: [(12, 720), (12, 720), (12, 720), (10, 595)],
    30: [(57, 57), None, (0, 0), (-5, -5)],
    40: [None, (3, 3), (3, 3), (3, 3)],
    50: [(5, 5), (None, None), (0, 0), (8, 8)],
    60: [(0, 0), ("0.00000001", "0.00000001"), ("0.00000001", "0.00000001"), ("-7.99999999", "-7.99999999")],
}

EXPECTED_BALANCES = {
    (D(2018, 1, 1 + i), rk, money(cell[0]), money(cell[1]))
    for rk, cells in _B.items()
    for i, cell in enumerate(cells)
    if cell is not None
}
