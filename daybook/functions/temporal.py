"""Validity intervals of versioned dimensions.

Intervals include both ends. A NULL end means open-ended where the table
allows it (rates, currencies, ledger accounts); account versions always carry
an end date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import OPEN_END


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def interval_end(end: Column, open_ended: bool = True) -> Column:
    return F.coalesce(end, F.lit(OPEN_END)) if open_ended else end


def valid_on(start: Column, end: Column, day: dt.date | Column, open_ended: bool = True) -> Column:
    """start <= day <= end, a NULL end meaning open-ended if ``open_ended``."""
    d = as_date(day)
    return (start <= d) & (d <= interval_end(end, open_ended))


def usable(start: Column, end: Column, open_ended: bool = True) -> Column:
    """A version whose start is not after its end."""
    return start <= interval_end(end, open_ended)


def overlaps(start: Column, end: Column, lo: dt.date | Column, hi: dt.date | Column, open_ended: bool = True) -> Column:
    """The interval [start, end] shares at least one day with [lo, hi]; never when lo is after hi."""
    return (start <= as_date(hi)) & (as_date(lo) <= interval_end(end, open_ended)) & (as_date(lo) <= as_date(hi))


def clipped_days(start: Column, end: Column, lo: dt.date, hi: dt.date, open_ended: bool = True) -> Column:
    """Array of the days of [start, end] inside [lo, hi].

    Callers keep only usable versions that overlap [lo, hi], so the sequence
    never runs backwards.
    """
    return F.sequence(
        F.greatest(start, as_date(lo)),
        F.least(interval_end(end, open_ended), as_date(hi)),
    )


def month_start(day: Column) -> Column:
    return F.trunc(day, "month").cast("date")


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Calendar days from start to end inclusive; empty when start > end."""
    n = (end - start).days
    return [start + dt.timedelta(days=i) for i in range(n + 1)] if n >= 0 else []
