"""Daily turnover mart: credit and debit totals per account and day.

For every day of a range, each account with a leg that day gets one row with
its credit and debit totals in account currency and in roubles. The rouble
amounts convert the day's totals at the rate of the currency of the account
version in force that day (1 when any link is missing), rounded once to 8
places. Unknown and inactive accounts keep their row at rate 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import in_roubles
from daybook.functions.sizing import broadcast_if_small
from daybook.operators.legs import leg_totals, posting_legs
from daybook.operators.rates import rates_covering
from daybook.operators.versions import attach_account_version
from daybook.sources.tables import scan_dates

TURNOVER_COLUMNS = (
    "on_date",
    "account_rk",
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)


def convert_totals(totals: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add rouble amounts to per-(on_date, account_rk) totals dated within [start, end]."""
    with_currency = attach_account_version(totals, accounts, fields=("currency_rk",))
    day_rates = broadcast_if_small(rates_covering(rates, start, end).select("on_date", "currency_rk", "reduced_cource"))
    joined = with_currency.join(day_rates, ["currency_rk", "on_date"], "left")
    rate = F.col("reduced_cource")
    return joined.select(
        "on_date",
        "account_rk",
        "credit_amount",
        in_roubles(F.col("credit_amount"), rate).alias("credit_amount_rub"),
        "debet_amount",
        in_roubles(F.col("debet_amount"), rate).alias("debet_amount_rub"),
    )


def turnover_range(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Turnover for every day of [start, end] in one plan.

    Equal to running the one-day turnover for each day and concatenating the
    results; empty when start > end. Postings outside the range or with a
    NULL date contribute nothing.
    """
    in_range = scan_dates(postings, "oper_date", start, end)
    totals = leg_totals(posting_legs(in_range))
    return convert_totals(totals, accounts, rates, start, end)


def daily_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame, on_date: dt.date) -> DataFrame:
    """Turnover of one business day."""
    return turnover_range(postings, accounts, rates, on_date, on_date)
