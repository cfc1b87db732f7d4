"""Posting legs and their per-account daily totals.

A posting names a credit account and a debit account, each with its own
amount (the two can differ, e.g. across currencies). Every turnover figure is
a sum over legs: the credit leg carries the credit amount and a debit of 0,
the debit leg the debit amount and a credit of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import to_money, zero_money


def posting_legs(postings: DataFrame) -> DataFrame:
    """Two legs per posting, from a single scan.

    Columns: on_date, account_rk, side ('C' or 'D'), credit_amount,
    debet_amount. NULL dates and amounts are carried as they are; repeated
    postings give repeated legs.
    """
    credit = F.struct(
        F.col("credit_account_rk").alias("account_rk"),
        F.lit("C").alias("side"),
        to_money(F.col("credit_amount")).alias("credit_amount"),
        zero_money().alias("debet_amount"),
    )
    debit = F.struct(
        F.col("debet_account_rk").alias("account_rk"),
        F.lit("D").alias("side"),
        zero_money().alias("credit_amount"),
        to_money(F.col("debet_amount")).alias("debet_amount"),
    )
    # The date stays outside the legs, so that a filter on it reaches the scan.
    return postings.select(F.col("oper_date").alias("on_date"), F.inline(F.array(credit, debit)))


def leg_totals(legs: DataFrame) -> DataFrame:
    """Credit and debit sums per (on_date, account_rk), NULLs skipped.

    A side is NULL only when every value summed for it is NULL. The
    aggregation runs map-side first, so an account that sits on a large share
    of all postings still reaches the shuffle as one row per day and task.
    """
    return (
        legs.where(F.col("on_date").isNotNull())
        .groupBy("on_date", "account_rk")
        .agg(
            to_money(F.sum("credit_amount")).alias("credit_amount"),
            to_money(F.sum("debet_amount")).alias("debet_amount"),
        )
    )
