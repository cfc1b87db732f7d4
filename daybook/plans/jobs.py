"""Jobs that build and store the marts, with an audit trail.

``backfill`` builds a whole date range with one plan per mart (optionally in
chunks that commit one after the other); ``run_days`` reproduces the
day-by-day run in which each day's turnover and balance are stored before
the next day starts. Both write through :meth:`Warehouse.replace_dates`, so
any job can be rerun: a rerun replaces its dates and nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.temporal import as_date, day_range
from daybook.operators.balances import balance_chains, seed_balances
from daybook.operators.checks import check_interval_overlap, union_all
from daybook.operators.histories import balance_runs, days_by_date, tasks_for_days
from daybook.operators.rates import rates_covering
from daybook.operators.revaluation import revalued_balances
from daybook.operators.turnover import turnover_range
from daybook.plans.audit_log import AuditedRun
from daybook.schemas import DM_ACCOUNT_BALANCE_F, DM_ACCOUNT_REVALUATION_F, DM_ACCOUNT_TURNOVER_F, ETL_LOG, TableSpec
from daybook.sources.tables import SourceTables
from daybook.sources.warehouse import Warehouse, ensure_checkpoint_dir

TURNOVER_PROCESS = "fill_account_turnover_f"
BALANCE_PROCESS = "fill_account_balance_f"
REVALUATION_PROCESS = "fill_account_revaluation_f"

# Called with (process, start, end) after START is logged and before the write.
WriteHook = Callable[[str, dt.date, dt.date], None]


def seed_process(seed_date: dt.date) -> str:
    return f"seed_balance_{seed_date:%Y_%m_%d}"


class BackfillStopped(RuntimeError):
    """Raised by a write hook to stop a multi-day build, as an operator kill would."""


def audited_write(
    warehouse: Warehouse,
    process: str,
    spec: TableSpec,
    df: DataFrame,
    start: dt.date,
    end: dt.date,
    start_extra: str | None = None,
    per_date_extra: bool = True,
    before_write: WriteHook | None = None,
    by_date: bool = False,
) -> dict[dt.date, int]:
    """Replace dates [start, end] of ``spec`` with ``df``, logging START and END per date.

    On failure an ERROR row per date records the message and the error is
    raised again; the dates keep their old rows.
    """
    run = AuditedRun(warehouse, process, spec.qualified, day_range(start, end), start_extra=start_extra)
    run.start()
    try:
        if before_write is not None:
            before_write(process, start, end)
        counts = warehouse.replace_dates(df, spec, start, end, by_date)
    except Exception as exc:
        run.error(str(exc))
        raise
    run.end(counts, per_date_extra=per_date_extra)
    return counts


def store_seed(warehouse: Warehouse, src: SourceTables, seed_date: dt.date) -> dict[dt.date, int]:
    """Store the opening balances of ``seed_date`` in the balance mart."""
    return audited_write(
        warehouse,
        seed_process(seed_date),
        DM_ACCOUNT_BALANCE_F,
        seed_balances(src.snapshots, src.rates, seed_date),
        seed_date,
        seed_date,
        start_extra="init from ds.ft_balance_f",
        per_date_extra=False,
    )


def store_turnover(
    warehouse: Warehouse,
    src: SourceTables,
    start: dt.date,
    end: dt.date,
    before_write: WriteHook | None = None,
) -> dict[dt.date, int]:
    """Build and store the turnover mart for [start, end]."""
    df = turnover_range(src.postings, src.accounts, src.rates, start, end)
    return audited_write(warehouse, TURNOVER_PROCESS, DM_ACCOUNT_TURNOVER_F, df, start, end, before_write=before_write)


def stored_balance_runs(warehouse: Warehouse, src: SourceTables, start: dt.date, end: dt.date) -> DataFrame:
    """Balances of [start, end] from the stored balances of ``start - 1`` and the stored turnover, as runs of days."""
    opening = warehouse.read(DM_ACCOUNT_BALANCE_F).where(F.col("on_date") == F.lit(start - dt.timedelta(days=1)))
    turnover = warehouse.read(DM_ACCOUNT_TURNOVER_F).where(F.col("on_date").between(F.lit(start), F.lit(end)))
    tasks = tasks_for_days(warehouse.spark, src.accounts.count(), start, end)
    return balance_runs(src.accounts, opening, turnover, start, end, tasks)


def balances_to_store(warehouse: Warehouse, src: SourceTables, start: dt.date, end: dt.date) -> DataFrame:
    """The rows of :func:`stored_balance_runs` for each day, laid out by date."""
    return days_by_date(stored_balance_runs(warehouse, src, start, end), src.accounts.count(), start, end)


def store_balances(
    warehouse: Warehouse,
    src: SourceTables,
    start: dt.date,
    end: dt.date,
    before_write: WriteHook | None = None,
) -> dict[dt.date, int]:
    """Build and store balances for [start, end] from the stored marts.

    Reads the stored balances of ``start - 1`` and the stored turnover of the
    range, so the turnover must be stored first.
    """
    if start > end:
        return {}
    df = balances_to_store(warehouse, src, start, end)
    return audited_write(
        warehouse, BALANCE_PROCESS, DM_ACCOUNT_BALANCE_F, df, start, end, before_write=before_write, by_date=True
    )


def store_revaluation(warehouse: Warehouse, src: SourceTables, start: dt.date, end: dt.date, seed_date: dt.date) -> dict[dt.date, int]:
    """Revalue the balances of [start, end] at each day's rate and store them.

    Balances are followed from the stored opening of ``seed_date`` and the
    stored turnover since, so both must be there; only [start, end] is replaced.
    """
    first = seed_date + dt.timedelta(days=1)
    opening = warehouse.read(DM_ACCOUNT_BALANCE_F).where(F.col("on_date") == as_date(seed_date))
    turnover = warehouse.read(DM_ACCOUNT_TURNOVER_F).where(F.col("on_date").between(as_date(first), as_date(end)))
    chains = balance_chains(src.accounts, opening, turnover, first, end)
    revalued = revalued_balances(chains, rates_covering(src.rates, first, end), first)
    return audited_write(warehouse, REVALUATION_PROCESS, DM_ACCOUNT_REVALUATION_F, revalued, start, end)


def version_overlaps(src: SourceTables) -> DataFrame:
    """Overlapping versions in the account and rate dimensions."""
    return union_all(
        [
            check_interval_overlap(src.accounts, "md_account_d", "account_rk", "data_actual_date", "data_actual_end_date"),
            check_interval_overlap(src.rates, "md_exchange_rate_d", "currency_rk", "data_actual_date", "data_actual_end_date"),
        ]
    )


def month_chunks(start: dt.date, end: dt.date, months: int) -> list[tuple[dt.date, dt.date]]:
    """Split [start, end] at calendar month boundaries into pieces of ``months`` months."""
    chunks = []
    lo = start
    while lo <= end:
        y, m = lo.year, lo.month - 1 + months
        nxt = dt.date(y + m // 12, m % 12 + 1, 1)
        hi = min(end, nxt - dt.timedelta(days=1))
        chunks.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return chunks


def mart_summary(warehouse: Warehouse, start: dt.date, end: dt.date, seed_date: dt.date | None) -> DataFrame:
    """(process, on_date, rows_affected): rows each mart holds per date of the run."""
    turnover = warehouse.row_counts(DM_ACCOUNT_TURNOVER_F, start, end)
    balances = warehouse.row_counts(DM_ACCOUNT_BALANCE_F, start, end)
    rows = [(TURNOVER_PROCESS, d, turnover.get(d, 0)) for d in day_range(start, end)]
    rows += [(BALANCE_PROCESS, d, balances.get(d, 0)) for d in day_range(start, end)]
    if seed_date is not None:
        seed_rows = warehouse.row_counts(DM_ACCOUNT_BALANCE_F, seed_date, seed_date)
        rows.append((seed_process(seed_date), seed_date, seed_rows.get(seed_date, 0)))
    return warehouse.spark.createDataFrame(rows, "process string, on_date date, rows_affected bigint")


def backfill(
    warehouse: Warehouse,
    src: SourceTables,
    start: dt.date,
    end: dt.date,
    seed_date: dt.date | None = None,
    chunk_months: int | None = None,
    before_write: WriteHook | None = None,
) -> DataFrame:
    """Build and store the seed, turnover and balance marts for [start, end].

    Overlapping account or rate versions are stored as a side output under
    ``checks/version_overlaps``, in a folder of their own per run. With ``chunk_months`` the range is built in
    pieces that commit in order, so a failure keeps the pieces before it.
    Returns the rows each mart holds per process and date afterwards.
    """
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version_overlaps(src).write.mode("errorifexists").parquet(
        f"{warehouse.extra_path('checks', 'version_overlaps')}/run={run}"
    )
    if seed_date is not None:
        store_seed(warehouse, src, seed_date)
    pieces = month_chunks(start, end, chunk_months) if chunk_months else ([(start, end)] if start <= end else [])
    for lo, hi in pieces:
        store_turnover(warehouse, src, lo, hi, before_write)
        store_balances(warehouse, src, lo, hi, before_write)
    return mart_summary(warehouse, start, end, seed_date)


def run_days(
    warehouse: Warehouse,
    src: SourceTables,
    start: dt.date,
    end: dt.date,
    seed_date: dt.date | None = None,
) -> DataFrame:
    """Seed, then for each day in order store its turnover and then its balance.

    Each day is committed before the next starts, so a failure keeps every
    completed day. One plan per day and mart.
    """
    if seed_date is not None:
        store_seed(warehouse, src, seed_date)
    for day in day_range(start, end):
        store_turnover(warehouse, src, day, day)
        store_balances(warehouse, src, day, day)
    return mart_summary(warehouse, start, end, seed_date)


def incomplete_dates(warehouse: Warehouse, process: str, start: dt.date, end: dt.date) -> list[dt.date]:
    """Dates of [start, end] whose latest logged event for ``process`` is not END."""
    log = warehouse.read(ETL_LOG).where(F.col("process") == process)
    named = log.select(
        F.to_date(F.regexp_extract("extra", r"on_date=(\d{4}-\d{2}-\d{2})", 1)).alias("on_date"),
        "event",
        "created_at",
        "log_id",
    ).where(F.col("on_date").between(F.lit(start), F.lit(end)))
    latest = named.groupBy("on_date").agg(
        F.max_by("event", F.struct("created_at", F.col("event") == "END", "log_id")).alias("event")
    )
    done = {r.on_date for r in latest.where(F.col("event") == "END").collect()}
    return [d for d in day_range(start, end) if d not in done]


def resume_backfill(
    warehouse: Warehouse,
    src: SourceTables,
    start: dt.date,
    end: dt.date,
    seed_date: dt.date | None = None,
    chunk_months: int | None = None,
) -> DataFrame:
    """Restart a stopped backfill of [start, end] from its first incomplete date.

    Completed dates before it are reused. Balances chain from day to day, so
    both marts are rebuilt from the first date either of them left
    incomplete; replacing whole dates guarantees that no date keeps rows of
    both attempts.
    """
    if seed_date is not None:
        seed_log = warehouse.read(ETL_LOG).where(
            (F.col("process") == seed_process(seed_date)) & (F.col("event") == "END")
        )
        if seed_log.limit(1).count() == 0:
            store_seed(warehouse, src, seed_date)
    todo = incomplete_dates(warehouse, TURNOVER_PROCESS, start, end) + incomplete_dates(
        warehouse, BALANCE_PROCESS, start, end
    )
    if todo:
        first = min(todo)
        pieces = month_chunks(first, end, chunk_months) if chunk_months else [(first, end)]
        for lo, hi in pieces:
            store_turnover(warehouse, src, lo, hi)
            store_balances(warehouse, src, lo, hi)
    return mart_summary(warehouse, start, end, seed_date)


def mart_row_counts(warehouse: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """Rows per calendar date of [first, last] in the turnover and balance marts, 0 when empty."""
    turnover = warehouse.row_counts(DM_ACCOUNT_TURNOVER_F, first, last)
    balances = warehouse.row_counts(DM_ACCOUNT_BALANCE_F, first, last)
    rows = [(d, turnover.get(d, 0), balances.get(d, 0)) for d in day_range(first, last)]
    return warehouse.spark.createDataFrame(rows, "on_date date, turnover_rows bigint, balance_rows bigint")


def store_report(warehouse: Warehouse, report: DataFrame, spec: TableSpec, start: dt.date, end: dt.date) -> DataFrame:
    """Store a period report and return its stored rows.

    Only rows of exactly this period are replaced. The table is partitioned
    by the period's first day, so reports of other periods that begin on the
    same day are written along with it.
    """
    ensure_checkpoint_dir(warehouse.spark)
    first_day = F.col("from_date") == as_date(start)
    others = warehouse.read(spec).where(first_day & (F.col("to_date") != as_date(end))).checkpoint()
    warehouse.replace_dates(report.unionByName(others), spec, start, start)
    return warehouse.read(spec).where(first_day & (F.col("to_date") == as_date(end)))
