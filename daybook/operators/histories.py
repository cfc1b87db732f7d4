"""Balances on chosen days, without a row for every account and day.

The rules are those of :mod:`daybook.operators.balances`. A balance is a
running sum within a *segment*: the days since the account last restarted from
0. Segments depend on the account's versions alone, so they are found as spans
of days. Only days with turnover and the days asked for become rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import is_known_type, signed_change, to_money, zero_money
from daybook.functions.temporal import as_date, overlaps
from daybook.operators.versions import spans_in_force, usable_versions

VERSION_DETAILS = ("char_type", "currency_rk", "account_number")
AGE_LIMITS = (30, 90, 180)
DAYS_PER_TASK = 14
ROWS_PER_TASK = 4_000_000  # of the daily mart, that a task follows or sorts by date and writes
POSTING_BYTES_PER_TASK = 4 << 20  # as stored; in memory, following balances takes some fifty times that


def account_spans(accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Spans of days in [start, end] on which one version of an account is in force.

    Columns: account_rk, first_day, last_day, the version's char_type,
    currency_rk and account_number, ``segment`` (counted per account) with its
    first day ``segment_start``, and whether the opening balance reaches the
    span: ``opening_run`` when the account has had a row every day since
    ``start``, ``opening_segment`` when it has not restarted either.
    """
    lo, hi = as_date(start), as_date(end)
    versions = usable_versions(accounts).where(
        overlaps(F.col("data_actual_date"), F.col("data_actual_end_date"), start, end, open_ended=False)
    )
    first_day, last_day = F.greatest("data_actual_date", lo), F.least("data_actual_end_date", hi)
    spans = spans_in_force(versions, first_day, last_day, VERSION_DETAILS)
    by_day = Window.partitionBy("account_rk").orderBy("first_day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = is_known_type(F.col("version.char_type"))
    gap = F.coalesce(F.date_add(F.lag("last_day").over(by_day), 1) != F.col("first_day"), F.lit(True))
    restarts = gap | ~F.lag(valid).over(by_day)
    spans = spans.select("*", gap.alias("gap"), restarts.alias("restarts"), F.min("first_day").over(so_far).alias("earliest"))
    spans = spans.select(
        "account_rk",
        "first_day",
        "last_day",
        *[f"version.{c}" for c in VERSION_DETAILS],
        F.count_if("restarts").over(so_far).alias("segment"),
        F.max(F.when(F.col("restarts"), F.col("first_day"))).over(so_far).alias("segment_start"),
        ((F.count_if("gap").over(so_far) == 1) & (F.col("earliest") == lo)).alias("opening_run"),
    )
    return spans.withColumn("opening_segment", F.col("opening_run") & (F.col("segment") == 1))


def balance_events(
    spans: DataFrame, opening: DataFrame, turnover: DataFrame, days: Sequence[dt.date] | None = None, tasks: int | None = None
) -> DataFrame:
    """Everything that moves or asks for a balance, in rows with the running balance after each.

    ``opening`` and ``turnover`` are as for ``balance_chains``; a repeated
    opening row starts a ``chain`` of its own. ``asked`` marks the rows that
    stand for one of ``days``, or for the first day of each span if none are
    given; they come last on their day and move nothing. The accounts are
    spread over ``tasks``, or over as many as Spark is set to use.
    """
    if tasks is not None:
        spans, turnover = (rows.repartition(tasks, "account_rk") for rows in (spans, turnover))
    moves = turnover.select("account_rk", "on_date", "debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub")
    moved = spans.join(moves, "account_rk").where(F.col("on_date").between(F.col("first_day"), F.col("last_day")))
    kind = F.col("char_type")
    moved = moved.select(
        *spans.columns,
        "on_date",
        F.lit(False).alias("asked"),
        signed_change(kind, F.col("debet_amount"), F.col("credit_amount")).alias("movement"),
        signed_change(kind, F.col("debet_amount_rub"), F.col("credit_amount_rub")).alias("movement_rub"),
    )
    if days is None:
        wanted = F.array("first_day")
    else:
        wanted = F.filter(F.array(*[as_date(d) for d in days]), lambda d: d.between(F.col("first_day"), F.col("last_day")))
    asked = spans.select("*", F.explode(wanted).alias("on_date"), F.lit(True).alias("asked"))
    asked = asked.withColumns({"movement": zero_money(), "movement_rub": zero_money()})
    events = moved.unionByName(asked)

    per_account = Window.partitionBy("account_rk").orderBy("balance_out", "balance_out_rub")
    chains = opening.select(
        F.col("account_rk").alias("_account"),
        F.row_number().over(per_account).alias("chain"),
        F.col("balance_out").alias("opened"),
        F.col("balance_out_rub").alias("opened_rub"),
    )
    events = events.join(chains, (F.col("account_rk") == F.col("_account")) & F.col("opening_run"), "left").drop("_account")
    so_far = Window.partitionBy("account_rk", "chain", "segment").orderBy("on_date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.when(F.col("opening_segment"), F.lit(1)).otherwise(F.lit(0))

    def balance(movement: str, opened: str) -> F.Column:
        first = F.when(reached == 1, F.coalesce(F.col(opened), zero_money())).otherwise(zero_money())
        return F.when(is_known_type(kind), to_money(F.sum(movement).over(so_far) + first))

    return events.select(
        "*", balance("movement", "opened").alias("balance_out"), balance("movement_rub", "opened_rub").alias("balance_out_rub")
    )


def balances_on(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, start: dt.date, end: dt.date, days: Sequence[dt.date]
) -> DataFrame:
    """The rows of ``balance_chains`` for [start, end] that fall on ``days``, without the details of each step."""
    events = balance_events(account_spans(accounts, start, end), opening, turnover, days)
    return events.where("asked").select("on_date", "account_rk", *VERSION_DETAILS, "balance_out", "balance_out_rub")


def tasks_for_days(spark: SparkSession, accounts: int, start: dt.date, end: dt.date) -> int | None:
    """Over how many tasks to follow the balances of [start, end], None if one could do it and Spark may choose.

    Left to itself, Spark merges tasks until each reads 64 MB of compressed rows,
    which take about a gigabyte once they are joined and sorted.
    """
    tasks = math.ceil(accounts * ((end - start).days + 1) / ROWS_PER_TASK)
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))) if tasks > 1 else None


def balance_runs(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, start: dt.date, end: dt.date, tasks: int | None = None
) -> DataFrame:
    """The balances of [start, end] as runs of days on which they stay the same.

    Columns: account_rk, first_day, last_day, balance_out, balance_out_rub. A
    run ends where the account has turnover or another version comes into
    force. Repeated opening rows give runs of their own. ``tasks`` is as for
    :func:`balance_events`.
    """
    events = balance_events(account_spans(accounts, start, end), opening, turnover, tasks=tasks)
    in_order = Window.partitionBy("account_rk", "chain", "segment").orderBy("on_date", "asked")
    last_day = F.coalesce(F.date_sub(F.lead("on_date").over(in_order), 1), F.col("last_day"))
    runs = events.select("account_rk", F.col("on_date").alias("first_day"), last_day.alias("last_day"), "balance_out", "balance_out_rub")
    return runs.where("first_day <= last_day")


def days_of_runs(runs: DataFrame) -> DataFrame:
    """One balance mart row for each day of each run."""
    days = F.explode(F.sequence("first_day", "last_day")).alias("on_date")
    return runs.select(days, *[c for c in runs.columns if c not in ("first_day", "last_day")])


def days_by_date(runs: DataFrame, accounts: int, start: dt.date, end: dt.date) -> DataFrame:
    """Like :func:`days_of_runs` for runs within [start, end], with the days of a fortnight in a few tasks of their own.

    That is how a mart stored by date is written. Only the runs are shuffled,
    cut at the ends of fortnights, and a task gets about ``ROWS_PER_TASK`` rows of
    the given number of accounts.
    """
    part = lambda day: F.floor(F.datediff(day, as_date(start)) / DAYS_PER_TASK).cast("int")
    cut = runs.withColumn("part", F.explode(F.sequence(part(F.col("first_day")), part(F.col("last_day")))))
    part_start = F.date_add(as_date(start), F.col("part") * DAYS_PER_TASK)
    part_end = F.date_add(part_start, DAYS_PER_TASK - 1)
    cut = cut.withColumns({"first_day": F.greatest("first_day", part_start), "last_day": F.least("last_day", part_end)})
    shares = math.ceil(max(accounts, 1) * DAYS_PER_TASK / ROWS_PER_TASK)
    parts = (end - start).days // DAYS_PER_TASK + 1
    task = F.col("part") * shares + F.pmod(F.hash("account_rk"), F.lit(shares))
    # Keys in order take much less room in the files. Sorting the few runs by account
    # first leaves only the dates to be sorted, which is much faster for so many days.
    by_account = cut.repartitionById(parts * shares, task.cast("int")).drop("part").sortWithinPartitions("account_rk")
    return days_of_runs(by_account).sortWithinPartitions("on_date")


def balance_ageing(events: DataFrame, opened_on: dt.date) -> DataFrame:
    """How long the money in each positive balance has been there, for the days that ``events`` asks for.

    The oldest money leaves first. What is left is then the money that
    arrived last, so a balance is compared with what has arrived within each
    age. Money that only repays a balance below 0 does not stay, and flows
    within a day offset each other. A positive opening balance arrived on
    ``opened_on``. The four parts add up to ``balance_out``.
    """
    events = events.where("balance_out is not null").withColumn("day", F.unix_date("on_date"))
    held, held_before = (F.greatest(b, zero_money()) for b in (F.col("balance_out"), F.col("balance_out") - F.col("movement")))
    # As money again, so that sums keep all eight places.
    arrived = to_money(F.greatest(held - held_before, zero_money()))
    per_chain = Window.partitionBy("account_rk", "chain", "segment").orderBy("day")
    opened = F.when(F.col("opening_segment"), F.greatest(F.coalesce(F.col("opened"), zero_money()), zero_money())).otherwise(zero_money())

    def younger(days: int) -> F.Column:
        """What is left of the money that arrived within so many days."""
        at_opening = F.when(F.datediff("on_date", as_date(opened_on)) <= days, opened).otherwise(zero_money())
        return to_money(F.least(F.col("balance_out"), F.sum("arrived").over(per_chain.rangeBetween(-days, 0)) + at_opening))

    aged = events.withColumn("arrived", arrived).select("*", *[younger(n).alias(f"within_{n}") for n in AGE_LIMITS])
    steps = [zero_money(), *[F.col(f"within_{n}") for n in AGE_LIMITS], F.col("balance_out")]
    names = ["days_0_30", "days_31_90", "days_91_180", "days_over_180"]
    parts = [to_money(older - newer).alias(name) for newer, older, name in zip(steps, steps[1:], names, strict=False)]
    return aged.where("asked and balance_out > 0").select("on_date", "account_rk", "balance_out", *parts)
