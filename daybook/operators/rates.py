"""Exchange-rate lookups.

A rate row gives roubles per unit of a currency over [data_actual_date,
data_actual_end_date], a NULL end meaning open-ended. The row in force on a
day is the covering row with the latest data_actual_date. A missing row or a
NULL rate converts at 1; there is no fallback to an earlier rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.temporal import as_date, clipped_days, overlaps, usable


def usable_rates(rates: DataFrame) -> DataFrame:
    return rates.where(usable(F.col("data_actual_date"), F.col("data_actual_end_date")))


def rates_covering(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The rate row in force per (currency, day) for days of [start, end] that have one.

    Columns: on_date, currency_rk, reduced_cource (NULL when the row in force
    has no rate), source_date (that row's data_actual_date). The result has at
    most currencies x days rows whatever the size of the fact tables.
    """
    r = usable_rates(rates).where(overlaps(F.col("data_actual_date"), F.col("data_actual_end_date"), start, end))
    days = r.select(
        "currency_rk",
        "data_actual_date",
        "reduced_cource",
        F.explode(clipped_days(F.col("data_actual_date"), F.col("data_actual_end_date"), start, end)).alias("on_date"),
    )
    latest = days.groupBy("currency_rk", "on_date").agg(
        F.max_by("reduced_cource", "data_actual_date").alias("reduced_cource"),
        F.max("data_actual_date").alias("source_date"),
    )
    return latest.select("on_date", "currency_rk", "reduced_cource", "source_date")


def rates_daily(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per currency of the rate table and day of [start, end].

    reduced_cource and source_date come from the row in force and are NULL
    when no row covers the day. No default and no fallback are applied.
    """
    calendar = (
        rates.select("currency_rk")
        .distinct()
        .select("currency_rk", F.explode(F.sequence(as_date(start), as_date(end))).alias("on_date"))
    )
    return calendar.join(rates_covering(rates, start, end), ["currency_rk", "on_date"], "left").select(
        "on_date", "currency_rk", "reduced_cource", "source_date"
    )


def rates_for_pairs(pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate in force for each distinct (currency_rk, on_date) pair.

    Used where the days of interest are scattered (e.g. snapshot dates), so
    expanding rates over a whole span would be wasteful. Pairs without a
    covering row are absent from the result.
    """
    r = usable_rates(rates).select(
        F.col("currency_rk").alias("_cur"),
        F.col("data_actual_date").alias("_from"),
        F.coalesce(F.col("data_actual_end_date"), F.lit(dt.date(9999, 12, 31))).alias("_to"),
        "reduced_cource",
    )
    cond = (
        (F.col("currency_rk") == F.col("_cur"))
        & (F.col("_from") <= F.col("on_date"))
        & (F.col("on_date") <= F.col("_to"))
    )
    joined = pairs.join(r, cond, "inner")
    latest = joined.groupBy("currency_rk", "on_date").agg(
        F.max_by("reduced_cource", "_from").alias("reduced_cource"),
        F.max("_from").alias("source_date"),
    )
    return latest.select("currency_rk", "on_date", "reduced_cource", "source_date")
