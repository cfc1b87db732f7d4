"""Daily balance mart: closing balance of every active account and day.

The balance of a day is the previous calendar day's stored balance moved by
the day's turnover: asset accounts add debits and subtract credits, liability
accounts the reverse, any other type gives NULL. An account without a row on
the previous day, or whose previous balance is NULL, restarts from 0. The
rouble balance is its own running total of rounded rouble turnover and is
never revalued.

:func:`balance_range` computes a whole range without a day loop. Within one
account, a *segment* is a maximal run of consecutive days whose previous day
has a valid balance; inside a segment the balance is a running sum of daily
movements, plus the opening balance in the segment that starts on the first
day of the range. Repeated opening rows of an account give that many chains,
which all continue for as long as the account keeps a row every day.
Stored marts get the same rows from :mod:`daybook.operators.histories`, which
follows balances from one change to the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import in_roubles, is_known_type, signed_change, to_money, zero_money
from daybook.functions.sizing import broadcast_if_small
from daybook.functions.temporal import as_date, overlaps
from daybook.operators.rates import rates_for_pairs
from daybook.operators.versions import account_days, usable_versions

BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")


def snapshot_rates(snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Each snapshot row with the rate valid on its own date for its own currency.

    rate is 1 when the currency is NULL, no rate row covers the date or the
    rate is NULL; balance_out_rub = balance_out x rate, rounded once. The
    account dimension is not consulted.
    """
    pairs = snapshots.where(F.col("currency_rk").isNotNull()).select("currency_rk", "on_date").distinct()
    found = broadcast_if_small(rates_for_pairs(pairs, rates).select("currency_rk", "on_date", "reduced_cource"))
    joined = snapshots.join(found, ["currency_rk", "on_date"], "left")
    rate = F.coalesce(F.col("reduced_cource"), F.lit(1).cast("decimal(14,8)"))
    return joined.select(
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        rate.alias("rate"),
        in_roubles(F.col("balance_out"), F.col("reduced_cource")).alias("balance_out_rub"),
    )


def seed_balances(snapshots: DataFrame, rates: DataFrame, on_date: dt.date) -> DataFrame:
    """Opening balances: the snapshot of ``on_date`` in account currency and roubles.

    Every snapshot row of the date gives a row, repeats included.
    """
    day = snapshots.where(F.col("on_date") == as_date(on_date))
    return snapshot_rates(day, rates).select(*BALANCE_COLUMNS)


def _account_timeline(
    accounts: DataFrame,
    turnover: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Active account-days of [start, end] with the day's version and turnover.

    Account versions and turnover rows are brought together by account in a
    single shuffle of the (small) versions and the (sparse) turnover; the
    versions are expanded to days only after it, so the dense frame is never
    shuffled. Within an account, rows are sorted by day with the day's
    turnover row first and its versions after it, latest start first; the
    first version row of each day takes the turnover row just before it. That
    sort is the one the balance windows reuse, so no aggregation is needed to
    merge a day. Days on which an account has no valid version are dropped
    together with their turnover. ``turnover`` holds at most one row per
    (on_date, account_rk), as the turnover mart does.
    """
    versions = usable_versions(accounts).where(
        overlaps(F.col("data_actual_date"), F.col("data_actual_end_date"), start, end, open_ended=False)
    )
    null_money = F.lit(None).cast("decimal(23,8)")
    version_events = versions.select(
        "account_rk",
        F.greatest("data_actual_date", as_date(start)).alias("_first"),
        F.least("data_actual_end_date", as_date(end)).alias("_last"),
        F.col("data_actual_date").alias("_from"),
        "char_type",
        "currency_rk",
        "account_number",
        *[null_money.alias(c) for c in _AMOUNTS],
        F.lit(1).alias("_kind"),
    )
    turnover_events = turnover.where(F.col("on_date").between(as_date(start), as_date(end))).select(
        "account_rk",
        F.col("on_date").alias("_first"),
        F.col("on_date").alias("_last"),
        F.lit(None).cast("date").alias("_from"),
        F.lit(None).cast("string").alias("char_type"),
        F.lit(None).cast("bigint").alias("currency_rk"),
        F.lit(None).cast("string").alias("account_number"),
        *_AMOUNTS,
        F.lit(0).alias("_kind"),
    )
    # With a stated number, Spark does not merge partitions that are small only until they are expanded.
    partitions = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = version_events.unionByName(turnover_events).repartition(partitions, "account_rk")
    days = events.select("*", F.explode(F.sequence("_first", "_last")).alias("on_date")).drop("_first", "_last")
    in_day = Window.partitionBy("account_rk").orderBy("on_date", "_kind", F.desc("_from"))
    tagged = days.select(
        "account_rk",
        "on_date",
        "_kind",
        "char_type",
        "currency_rk",
        "account_number",
        F.lag("on_date").over(in_day).alias("_prev_row_day"),
        F.lag("_kind").over(in_day).alias("_prev_row_kind"),
        *[F.lag(c).over(in_day).alias(c) for c in _AMOUNTS],
    )
    same_day = F.coalesce(F.col("_prev_row_day") == F.col("on_date"), F.lit(False))
    after_turnover = same_day & (F.col("_prev_row_kind") == 0)
    first_version = (F.col("_kind") == 1) & (~same_day | after_turnover)
    return tagged.where(first_version).select(
        "account_rk",
        "on_date",
        "char_type",
        "currency_rk",
        "account_number",
        *[F.when(after_turnover, F.col(c)).alias(c) for c in _AMOUNTS],
    )


_AMOUNTS = ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")


def balance_chains(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Balances of [start, end] with the details of each step.

    ``opening`` holds the balance rows of the day before ``start``
    (account_rk, balance_out, balance_out_rub), possibly several per account.
    ``turnover`` holds the turnover mart rows for the range.

    Columns: on_date, account_rk, char_type, currency_rk and account_number
    (of the version in force that day), balance_in, balance_in_rub (the
    previous balance this chain used, NULL when there was no previous row),
    debet_amount, credit_amount and their rouble forms (NULL without
    turnover), balance_out, balance_out_rub, restart ('no_prior_row',
    'null_prior' or NULL).
    """
    timeline = _account_timeline(accounts, turnover, start, end)
    valid = is_known_type(F.col("char_type"))
    mv = signed_change(F.col("char_type"), F.col("debet_amount"), F.col("credit_amount"))
    mv_rub = signed_change(F.col("char_type"), F.col("debet_amount_rub"), F.col("credit_amount_rub"))
    by_day = Window.partitionBy("account_rk").orderBy("on_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Level 1: everything that needs only the day's own values. One select, so
    # Spark evaluates these window functions in a single pass over the sort.
    level1 = timeline.select(
        "*",
        valid.alias("_valid"),
        F.coalesce(mv, zero_money()).alias("_mv"),
        F.coalesce(mv_rub, zero_money()).alias("_mv_rub"),
        F.lag("on_date").over(by_day).alias("_prev_day"),
        F.lag(valid).over(by_day).alias("_prev_valid"),
        F.first("on_date").over(running).alias("_first_day"),
        F.sum(F.coalesce(mv, zero_money())).over(running).alias("_cum"),
        F.sum(F.coalesce(mv_rub, zero_money())).over(running).alias("_cum_rub"),
    )
    gap = F.col("_prev_day").isNull() | (F.col("_prev_day") != F.date_sub(F.col("on_date"), 1))
    flagged = level1.withColumn("_gap", gap).withColumn("_break", F.col("_gap") | ~F.col("_prev_valid"))
    # Level 2: segment counters and the running total at each segment start.
    brk = F.col("_break")
    steps = flagged.select(
        "*",
        F.sum(F.col("_gap").cast("int")).over(running).alias("_run"),
        F.sum(brk.cast("int")).over(running).alias("_segment"),
        F.last(F.when(brk, F.col("_cum") - F.col("_mv")), ignorenulls=True).over(running).alias("_base"),
        F.last(F.when(brk, F.col("_cum_rub") - F.col("_mv_rub")), ignorenulls=True).over(running).alias("_base_rub"),
    )
    steps = (
        steps.withColumn("_in_segment", F.col("_cum") - F.col("_base"))
        .withColumn("_in_segment_rub", F.col("_cum_rub") - F.col("_base_rub"))
        .withColumn("_opening_run", (F.col("_run") == 1) & (F.col("_first_day") == as_date(start)))
        .withColumn("_opening_segment", F.col("_opening_run") & (F.col("_segment") == 1))
    )
    # Level 3, only used for the step details (pruned when just balances are read).
    steps = steps.select(
        "*",
        F.lag("_in_segment").over(by_day).alias("_prev_in_segment"),
        F.lag("_in_segment_rub").over(by_day).alias("_prev_in_segment_rub"),
        F.lag("_opening_segment").over(by_day).alias("_prev_opening_segment"),
    )

    open_rows = opening.select(
        F.col("account_rk").alias("_o_acc"),
        F.col("balance_out").alias("_ob"),
        F.col("balance_out_rub").alias("_ob_rub"),
        F.lit(True).alias("_has_opening"),
    )
    open_stats = opening.groupBy(F.col("account_rk").alias("_s_acc")).agg(
        F.count("balance_out").alias("_open_nonnull")
    )
    chained = steps.join(
        open_rows,
        (F.col("account_rk") == F.col("_o_acc")) & F.col("_opening_run"),
        "left",
    ).join(
        open_stats,
        (F.col("account_rk") == F.col("_s_acc")) & (F.col("on_date") == as_date(start)),
        "left",
    )

    ob = F.coalesce(F.col("_ob"), zero_money())
    ob_rub = F.coalesce(F.col("_ob_rub"), zero_money())
    add_open = F.when(F.col("_opening_segment"), ob).otherwise(zero_money())
    add_open_rub = F.when(F.col("_opening_segment"), ob_rub).otherwise(zero_money())
    balance = F.when(F.col("_valid"), F.col("_in_segment") + add_open)
    balance_rub = F.when(F.col("_valid"), F.col("_in_segment_rub") + add_open_rub)

    first_of_range = F.col("on_date") == as_date(start)
    prev_open = F.when(F.col("_prev_opening_segment"), ob).otherwise(zero_money())
    prev_open_rub = F.when(F.col("_prev_opening_segment"), ob_rub).otherwise(zero_money())
    balance_in = F.when(
        F.col("_gap"),
        F.when(first_of_range & F.col("_has_opening"), F.col("_ob")),
    ).otherwise(F.when(F.col("_prev_valid"), F.col("_prev_in_segment") + prev_open))
    balance_in_rub = F.when(
        F.col("_gap"),
        F.when(first_of_range & F.col("_has_opening"), F.col("_ob_rub")),
    ).otherwise(F.when(F.col("_prev_valid"), F.col("_prev_in_segment_rub") + prev_open_rub))

    opened_on_start = first_of_range & F.col("_s_acc").isNotNull()
    restart = (
        F.when(F.col("_gap") & ~opened_on_start, F.lit("no_prior_row"))
        .when(opened_on_start & (F.col("_open_nonnull") == 0), F.lit("null_prior"))
        .when(~F.col("_gap") & ~F.col("_prev_valid"), F.lit("null_prior"))
    )

    return chained.select(
        "on_date",
        "account_rk",
        "char_type",
        "currency_rk",
        "account_number",
        to_money(balance_in).alias("balance_in"),
        to_money(balance_in_rub).alias("balance_in_rub"),
        "debet_amount",
        "debet_amount_rub",
        "credit_amount",
        "credit_amount_rub",
        to_money(balance).alias("balance_out"),
        to_money(balance_rub).alias("balance_out_rub"),
        restart.alias("restart"),
    )


def balance_range(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Daily balances for [start, end], equal to chaining the one-day step.

    ``opening`` is the balance mart of ``start - 1`` (e.g. the seed),
    ``turnover`` the turnover mart rows of the range.
    """
    return balance_chains(accounts, opening, turnover, start, end).select(*BALANCE_COLUMNS)


def daily_balance(accounts: DataFrame, previous: DataFrame, turnover: DataFrame, on_date: dt.date) -> DataFrame:
    """One balance step: the active accounts of ``on_date`` moved from ``previous``."""
    return balance_range(accounts, previous, turnover, on_date, on_date)


def balance_inputs(accounts: DataFrame, previous: DataFrame, turnover: DataFrame, on_date: dt.date) -> DataFrame:
    """Active accounts of a day with their previous balances and the day's turnover.

    One row per active account (latest version), once per previous row or
    once if none. Missing values stay NULL.
    """
    active = account_days(accounts, on_date, on_date, fields=("char_type",))
    prev = previous.select(
        "account_rk",
        F.col("balance_out").alias("prev_balance_out"),
        F.col("balance_out_rub").alias("prev_balance_out_rub"),
    )
    turn = turnover.where(F.col("on_date") == as_date(on_date)).select(
        "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"
    )
    return active.join(prev, "account_rk", "left").join(turn, "account_rk", "left").select(
        "account_rk",
        "char_type",
        "prev_balance_out",
        "prev_balance_out_rub",
        "credit_amount",
        "credit_amount_rub",
        "debet_amount",
        "debet_amount_rub",
    )


def signed_movement(turnover_with_type: DataFrame) -> DataFrame:
    """Net change by account type for turnover rows carrying char_type.

    movement = debit - credit for assets, credit - debit for liabilities,
    NULL for any other or missing type; missing amounts count 0.
    """
    ct = F.col("char_type")
    return turnover_with_type.select(
        "on_date",
        "account_rk",
        "char_type",
        signed_change(ct, F.col("debet_amount"), F.col("credit_amount")).cast("decimal(24,8)").alias("movement"),
        signed_change(ct, F.col("debet_amount_rub"), F.col("credit_amount_rub")).cast("decimal(24,8)").alias("movement_rub"),
    )
