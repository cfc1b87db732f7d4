"""Small daily summaries of the postings that answer questions about any period.

A day's summary holds two sketches that can be merged: one of the accounts on
either leg (HyperLogLog, error about 1 %), one of the debit amounts (KLL, rank
error below 0.5 %). A period is answered from a few kilobytes a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.schemas import MONEY, TableSpec
from daybook.sources.tables import scan_dates

ACCOUNT_SKETCH_BITS = 14
AMOUNT_SKETCH_SIZE = 800
QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}

POSTING_SUMMARY = TableSpec(
    "dm",
    "dm_posting_summary_f",
    T.StructType([T.StructField("on_date", T.DateType()), T.StructField("accounts", T.BinaryType()), T.StructField("amounts", T.BinaryType())]),
    date_column="on_date",
)


def daily_summaries(postings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One summary for each day of [start, end] that has postings, in the form of ``POSTING_SUMMARY``."""
    rows = scan_dates(postings, "oper_date", start, end)
    credit = F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(None).cast("double").alias("amount"))
    debit = F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("debet_amount").cast("double").alias("amount"))
    legs = rows.select(F.col("oper_date").alias("on_date"), F.inline(F.array(credit, debit)))
    return legs.groupBy("on_date").agg(
        F.hll_sketch_agg("account_rk", ACCOUNT_SKETCH_BITS).alias("accounts"),
        F.kll_sketch_agg_double("amount", AMOUNT_SKETCH_SIZE).alias("amounts"),
    )


def period_answers(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct accounts and quantiles of the debit amounts of each period, from the daily summaries alone."""
    wanted = F.broadcast(summaries.sparkSession.createDataFrame(list(periods), "period_start date, period_end date"))
    inside = F.col("on_date").between(F.col("period_start"), F.col("period_end"))
    merged = summaries.join(wanted, inside).groupBy("period_start", "period_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias("approx_accounts"),
        F.kll_merge_agg_double("amounts").alias("amounts"),
    )
    some = F.kll_sketch_get_n_double("amounts") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_double("amounts", F.lit(q))).cast(MONEY).alias(name) for name, q in QUANTILES.items()]
    return wanted.join(merged, ["period_start", "period_end"], "left").select(
        "period_start", "period_end", F.coalesce("approx_accounts", F.lit(0.0)).alias("approx_accounts"), *quantiles
    )
