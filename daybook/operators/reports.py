"""Reports over the turnover and balance marts.

Monthly and per-ledger summaries of the turnover mart, control totals against
the postings, and the period report by ledger account: opening balance,
debit and credit turnover and closing balance in roubles, split between
accounts in the home currency and in foreign currencies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import unit_rate
from daybook.functions.sizing import broadcast_if_small
from daybook.functions.skew import hot_keys, salted_join
from daybook.functions.temporal import day_range, interval_end, month_start
from daybook.operators.legs import posting_legs
from daybook.operators.rates import rates_covering
from daybook.operators.versions import attach_account_version, usable_versions
from daybook.schemas import F101_MEASURES, MONEY
from daybook.sources.tables import scan_dates

# Buckets used to pre-rank candidates before a per-group top-k.
RANK_BUCKETS = 64


def monthly_turnover(turnover: DataFrame) -> DataFrame:
    """Monthly sums of the four turnover amounts per account, and its active days."""
    return turnover.groupBy(month_start(F.col("on_date")).alias("month_start"), "account_rk").agg(
        *[F.sum(c).cast("decimal(33,8)").alias(c) for c in ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")],
        F.count(F.lit(1)).alias("active_days"),
    )


def turnover_by_ledger(typed_turnover: DataFrame) -> DataFrame:
    """Daily rouble turnover per ledger account (first five characters of the account number)."""
    return typed_turnover.groupBy("on_date", F.substring("account_number", 1, 5).alias("ledger_account")).agg(
        F.sum("debet_amount_rub").cast("decimal(38,8)").alias("debet_amount_rub"),
        F.sum("credit_amount_rub").cast("decimal(38,8)").alias("credit_amount_rub"),
        F.count(F.lit(1)).alias("accounts"),
    )


def chapter_of(rows: DataFrame, ledger: DataFrame, date_col: str) -> tuple[DataFrame, str, str]:
    """Join each row to the ledger account versions in force on ``date_col``.

    Rows carry ``ledger_account`` as the 5-character prefix string; a prefix
    that is not five digits, or has no version in force, matches nothing.
    Returns the joined rows and the names of the chapter and version-start
    columns, so callers pick the latest version per row. The chart of
    accounts is small and broadcast after a size check.
    """
    chart = broadcast_if_small(
        ledger.select(
            F.col("ledger_account").alias("_l_acc"),
            F.col("start_date").alias("_l_from"),
            interval_end(F.col("end_date")).alias("_l_to"),
            F.col("chapter").alias("_chapter"),
        )
    )
    keyed = rows.withColumn("_ledger_no", F.when(F.col("ledger_account").rlike(r"^[0-9]{5}$"), F.col("ledger_account").cast("int")))
    cond = (
        (F.col("_ledger_no") == F.col("_l_acc"))
        & (F.col("_l_from") <= F.col(date_col))
        & (F.col(date_col) <= F.col("_l_to"))
    )
    return keyed.join(chart, cond, "left"), "_chapter", "_l_from"


def turnover_rollup(typed_turnover: DataFrame, ledger: DataFrame) -> DataFrame:
    """Monthly rouble turnover with subtotals by chapter and ledger account and a grand total.

    level 3: (month, chapter, ledger); 2: (month, chapter); 1: month; 0: all.
    ``typed_turnover`` rows are unique per (on_date, account_rk).
    """
    sums = [F.sum(c).alias(c) for c in ("debet_amount_rub", "credit_amount_rub")]
    # A ledger account has one chapter a day, so it is looked up after summing, for few rows.
    daily = typed_turnover.groupBy("on_date", F.substring("account_number", 1, 5).alias("ledger_account")).agg(*sums)
    joined, chapter_col, from_col = chapter_of(daily, ledger, "on_date")
    picked = joined.groupBy("on_date", "ledger_account").agg(
        F.first("debet_amount_rub").alias("debet_amount_rub"),
        F.first("credit_amount_rub").alias("credit_amount_rub"),
        F.max_by(chapter_col, from_col).alias("chapter"),
    )
    grouped = picked.rollup(month_start(F.col("on_date")).alias("month_start"), "chapter", "ledger_account").agg(
        F.sum("debet_amount_rub").cast("decimal(38,8)").alias("debet_amount_rub"),
        F.sum("credit_amount_rub").cast("decimal(38,8)").alias("credit_amount_rub"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return grouped.select(
        level.cast("int").alias("level"), "month_start", "chapter", "ledger_account", "debet_amount_rub", "credit_amount_rub"
    )


def top_accounts_monthly(turnover: DataFrame, top: int) -> DataFrame:
    """The ``top`` accounts by gross rouble turnover in each month.

    Accounts are ranked inside hash buckets first; only each bucket's best
    ``top`` reach the final per-month ranking, so no task holds a whole month.
    """
    zero = F.lit(0).cast(MONEY)
    gross = turnover.groupBy(month_start(F.col("on_date")).alias("month_start"), "account_rk").agg(
        F.sum(F.coalesce("debet_amount_rub", zero) + F.coalesce("credit_amount_rub", zero)).cast("decimal(38,8)").alias("gross_rub")
    )
    order = [F.desc("gross_rub"), F.asc("account_rk")]
    bucket = F.pmod(F.xxhash64("account_rk"), F.lit(RANK_BUCKETS))
    local = gross.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("month_start", "_b").orderBy(*order))
    ).where(F.col("_r") <= top)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month_start").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("month_start", F.col("rank").cast("int").alias("rank"), "account_rk", "gross_rub")


def posting_imbalance_by_day(turnover: DataFrame) -> DataFrame:
    """Daily rouble debit and credit totals across all accounts and their difference."""
    # Sums of decimal(23,8) are decimal(33,8); their difference is an exact
    # decimal(34,8). Widening to (38,8) first would make Spark drop a digit.
    zero = F.lit(0).cast("decimal(33,8)")
    sums = turnover.groupBy("on_date").agg(
        F.coalesce(F.sum("debet_amount_rub"), zero).alias("_deb"),
        F.coalesce(F.sum("credit_amount_rub"), zero).alias("_cre"),
    )
    return sums.select(
        "on_date",
        F.col("_deb").cast("decimal(38,8)").alias("debit_rub"),
        F.col("_cre").cast("decimal(38,8)").alias("credit_rub"),
        (F.col("_deb") - F.col("_cre")).cast("decimal(38,8)").alias("difference"),
    )


def turnover_control_totals(postings: DataFrame, turnover: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day with postings: posting sums by side against the turnover mart's sums."""
    zero = F.lit(0).cast("decimal(38,8)")
    posted = (
        scan_dates(postings, "oper_date", start, end)
        .groupBy(F.col("oper_date").alias("on_date"))
        .agg(
            F.coalesce(F.sum("credit_amount").cast("decimal(38,8)"), zero).alias("posting_credit"),
            F.coalesce(F.sum("debet_amount").cast("decimal(38,8)"), zero).alias("posting_debit"),
        )
    )
    mart = turnover.groupBy("on_date").agg(
        F.coalesce(F.sum("credit_amount").cast("decimal(38,8)"), zero).alias("turnover_credit"),
        F.coalesce(F.sum("debet_amount").cast("decimal(38,8)"), zero).alias("turnover_debit"),
    )
    joined = posted.join(mart, "on_date", "left").select(
        "on_date",
        "posting_credit",
        F.coalesce("turnover_credit", zero).alias("turnover_credit"),
        "posting_debit",
        F.coalesce("turnover_debit", zero).alias("turnover_debit"),
    )
    return joined.withColumn(
        "matches", (F.col("posting_credit") == F.col("turnover_credit")) & (F.col("posting_debit") == F.col("turnover_debit"))
    )


# ------------------------------------------------------------ period report


def ledger_correspondence(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Postings and rouble sums per month, debited and credited ledger account.

    The ledger account is the start of the number that the account has on the
    posting's day, NULL when it has none. Amounts are converted one by one and
    rounded once, after summing.
    """
    rows = scan_dates(postings, "oper_date", start, end)
    pairs = posting_legs(rows).select("on_date", "account_rk").distinct()
    versions = attach_account_version(pairs, accounts, fields=("account_number", "currency_rk"))
    day_rates = broadcast_if_small(rates_covering(rates, start, end).select("on_date", "currency_rk", "reduced_cource"))
    known = versions.join(day_rates, ["on_date", "currency_rk"], "left").select(
        F.col("on_date").alias("oper_date"),
        "account_rk",
        F.substring("account_number", 1, 5).alias("ledger"),
        F.coalesce(F.col("reduced_cource"), unit_rate()).alias("rate"),
    )
    year = rows
    for side in ("debet", "credit"):
        key = ["oper_date", f"{side}_account_rk"]
        rows = salted_join(rows, known.toDF(*key, f"{side}_ledger", f"{side}_rate"), key, "left", hot=hot_keys(year, key))
    sums = {f"{s}_amount_rub": F.sum(F.col(f"{s}_amount") * F.col(f"{s}_rate")).cast("decimal(38,8)") for s in ("debet", "credit")}
    return rows.groupBy(month_start(F.col("oper_date")).alias("month_start"), "debet_ledger", "credit_ledger").agg(
        F.count(F.lit(1)).alias("postings"), *[total.alias(name) for name, total in sums.items()]
    )


def f101_periods(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    periods: Sequence[tuple[dt.date, dt.date]],
    home_codes: Sequence[str],
) -> DataFrame:
    """Period report by ledger account for each (from_date, to_date) period, in one job.

    ``balances`` must hold the balance mart rows of every ``from_date - 1``
    and ``to_date``; ``turnover`` the turnover mart rows of the periods.
    Each account is classified by its version with the latest start among
    those overlapping the period: ledger account = first five characters of
    the account number, characteristic = type, home when its currency code is
    a home code. The chapter is that of the ledger version in force on
    ``to_date``. Accounts without an overlapping version are left out. Every
    measure is in roubles and 0 when nothing contributes.
    """
    spark = balances.sparkSession
    days = F.broadcast(
        spark.createDataFrame(
            [(lo, hi, day) for lo, hi in periods for day in day_range(lo, hi)], "from_date date, to_date date, on_date date"
        )
    )
    # Each period reads balances on two days: the day before it (opening) and
    # its last day (closing). One join tags every balance row with the
    # periods it opens or closes, so the balance plan is consumed once.
    boundaries = F.broadcast(
        spark.createDataFrame(
            [(lo, hi, lo - dt.timedelta(days=1), True) for lo, hi in periods]
            + [(lo, hi, hi, False) for lo, hi in periods],
            "from_date date, to_date date, _day date, _opening boolean",
        )
    )
    at_bounds = balances.join(boundaries, F.col("on_date") == F.col("_day")).select(
        "from_date",
        "to_date",
        "account_rk",
        F.when(F.col("_opening"), F.col("balance_out_rub")).alias("_bin"),
        F.lit(None).cast(MONEY).alias("_deb"),
        F.lit(None).cast(MONEY).alias("_cre"),
        F.when(~F.col("_opening"), F.col("balance_out_rub")).alias("_bout"),
    )
    moved = turnover.join(days, "on_date").select(
        "from_date",
        "to_date",
        "account_rk",
        F.lit(None).cast(MONEY).alias("_bin"),
        F.col("debet_amount_rub").alias("_deb"),
        F.col("credit_amount_rub").alias("_cre"),
        F.lit(None).cast(MONEY).alias("_bout"),
    )
    measures = ("_bin", "_deb", "_cre", "_bout")
    per_account = (
        at_bounds.unionByName(moved)
        .groupBy("from_date", "to_date", "account_rk")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )

    every = F.array(*[F.struct(F.lit(lo).alias("from_date"), F.lit(hi).alias("to_date")) for lo, hi in periods])
    overlapping = F.filter(
        every, lambda p: (F.col("data_actual_date") <= p.to_date) & (p.from_date <= F.col("data_actual_end_date"))
    )
    versions = usable_versions(accounts).select("*", F.inline(overlapping))
    classified = versions.groupBy("from_date", "to_date", "account_rk").agg(
        F.max_by(F.struct("account_number", "char_type", "currency_code"), "data_actual_date").alias("_v")
    ).select(
        "from_date",
        "to_date",
        "account_rk",
        F.substring("_v.account_number", 1, 5).alias("ledger_account"),
        F.col("_v.char_type").alias("characteristic"),
        F.coalesce(F.col("_v.currency_code").isin(*home_codes), F.lit(False)).alias("_home"),
    )
    with_chapter, chapter_col, from_col = chapter_of(classified, ledger, "to_date")
    classified = with_chapter.groupBy("from_date", "to_date", "account_rk").agg(
        F.first("ledger_account").alias("ledger_account"),
        F.first("characteristic").alias("characteristic"),
        F.first("_home").alias("_home"),
        F.max_by(chapter_col, from_col).alias("chapter"),
    )

    rows = classified.join(per_account, ["from_date", "to_date", "account_rk"], "left")
    zero = F.lit(0).cast(MONEY)

    def split(measure: str, name: str) -> list[Column]:
        v = F.col(measure)
        return [
            F.coalesce(F.sum(F.when(F.col("_home"), v)), zero).cast(MONEY).alias(f"{name}_rub"),
            F.coalesce(F.sum(F.when(~F.col("_home"), v)), zero).cast(MONEY).alias(f"{name}_val"),
            F.coalesce(F.sum(v), zero).cast(MONEY).alias(f"{name}_total"),
        ]

    report = rows.groupBy("from_date", "to_date", "chapter", "ledger_account", "characteristic").agg(
        *split("_bin", "balance_in"),
        *split("_deb", "turn_deb"),
        *split("_cre", "turn_cre"),
        *split("_bout", "balance_out"),
    )
    return report.select("from_date", "to_date", "chapter", "ledger_account", "characteristic", *F101_MEASURES)


CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def export_report(report: DataFrame, path: str) -> None:
    """Write the report as delimited text that round-trips NULLs, blanks and decimals."""
    report.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def import_report(spark, path: str, schema) -> DataFrame:
    """Read an exported report back with the declared schema, nothing inferred."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def verify_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Row counts of both sides and rows of each missing from the other, as multisets."""
    spark = original.sparkSession
    rows = [
        ("original", original.count()),
        ("copy", copy.count()),
        ("missing_in_copy", original.exceptAll(copy).count()),
        ("extra_in_copy", copy.exceptAll(original).count()),
    ]
    return spark.createDataFrame(rows, "direction string, rows bigint")
