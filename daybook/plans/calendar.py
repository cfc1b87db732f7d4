"""Business dates of the ledger's reporting year.

The opening snapshot is taken on the last day of the previous year; the
marts are built for every calendar day of the reporting year.
"""

import datetime as dt

SEED_DATE = dt.date(2017, 12, 31)
YEAR_START = dt.date(2018, 1, 1)
YEAR_END = dt.date(2018, 12, 31)

# Single days used by the one-day jobs and point-in-time views.
REPORT_DAY = dt.date(2018, 6, 29)
BALANCE_STEP_DAY = dt.date(2018, 2, 1)

def month_bounds(year: int = 2018) -> list[tuple[dt.date, dt.date]]:
    out = []
    for m in range(1, 13):
        first = dt.date(year, m, 1)
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append((first, nxt - dt.timedelta(days=1)))
    return out


MONTH_ENDS = [last for _, last in month_bounds()]
