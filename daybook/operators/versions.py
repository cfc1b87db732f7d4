"""Point-in-time lookups in the versioned account dimension.

Account versions carry [data_actual_date, data_actual_end_date], both ends
included. Where versions of one account overlap, the version with the latest
data_actual_date is the one in force. Versions whose start is after their end
are never in force.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.sizing import broadcast_if_small
from daybook.functions.temporal import clipped_days, interval_end, overlaps, usable, valid_on
from daybook.schemas import OPEN_END

VERSION_FIELDS = ("char_type", "currency_rk", "account_number", "currency_code")


def usable_versions(accounts: DataFrame) -> DataFrame:
    return accounts.where(usable(F.col("data_actual_date"), F.col("data_actual_end_date"), open_ended=False))


def accounts_valid_at(accounts: DataFrame, on_date: dt.date) -> DataFrame:
    """Every account version in force on ``on_date``, overlapping ones included."""
    return accounts.where(
        valid_on(F.col("data_actual_date"), F.col("data_actual_end_date"), on_date, open_ended=False)
    )


def account_days(
    accounts: DataFrame,
    start: dt.date,
    end: dt.date,
    fields: Sequence[str] = ("char_type", "currency_rk"),
) -> DataFrame:
    """One row per account and day of [start, end] on which a version is valid.

    Overlapping versions give the day once, with the fields of the version
    with the latest data_actual_date. Versions are hash-partitioned by
    account before they are expanded to days, so the per-day deduplication and
    any later window over an account's days need no shuffle of the expanded
    rows.
    """
    versions = usable_versions(accounts).where(
        overlaps(F.col("data_actual_date"), F.col("data_actual_end_date"), start, end, open_ended=False)
    )
    days = versions.repartition("account_rk").select(
        "account_rk",
        "data_actual_date",
        *fields,
        F.explode(
            clipped_days(F.col("data_actual_date"), F.col("data_actual_end_date"), start, end, open_ended=False)
        ).alias("on_date"),
    )
    latest = days.groupBy("account_rk", "on_date").agg(
        F.max_by(F.struct(*fields), "data_actual_date").alias("_v")
    )
    return latest.select("on_date", "account_rk", *[F.col(f"_v.{f}").alias(f) for f in fields])


def spans_in_force(versions: DataFrame, first_day: Column, last_day: Column, fields: Sequence[str]) -> DataFrame:
    """Spans of days on which one version of an account is in force, so that no two of an account overlap.

    ``first_day`` and ``last_day`` bound the days of each version. Columns:
    account_rk, first_day, last_day and ``version`` with the fields.
    """
    version = F.struct(F.col("data_actual_date").alias("valid_from"), first_day.alias("first_day"), last_day.alias("last_day"), *fields)
    known = versions.groupBy("account_rk").agg(F.collect_list(version).alias("versions"))
    # The version in force changes only where one starts or the day after one ends.
    changes = F.flatten(F.transform("versions", lambda v: F.array(v["first_day"], F.date_add(v["last_day"], 1))))
    known = known.withColumn("changes", F.array_sort(F.array_distinct(changes)))

    def span(first_day: Column, place: Column) -> Column:
        covering = F.filter("versions", lambda v: (v["first_day"] <= first_day) & (first_day <= v["last_day"]))
        last_day = F.date_sub(F.get("changes", place + 1), 1)
        return F.struct(first_day.alias("first_day"), last_day.alias("last_day"), F.array_max(covering).alias("version"))

    return known.select("account_rk", F.inline(F.transform("changes", span))).where("version is not null")


def attach_account_version(
    facts: DataFrame,
    accounts: DataFrame,
    date_col: str = "on_date",
    account_col: str = "account_rk",
    fields: Sequence[str] = ("currency_rk",),
) -> DataFrame:
    """Add fields of the account version in force on each fact's own date.

    Facts without a version keep their row with NULL fields. The versions are
    cut so that none overlap before they are joined: a fact then meets one at
    most, and the facts need not be brought together again. The dimension is
    broadcast only when its size is proven small; otherwise the interval join
    runs as a sort-merge join on the account key with the interval as a
    residual condition.
    """
    spans = spans_in_force(usable_versions(accounts), F.col("data_actual_date"), F.col("data_actual_end_date"), fields)
    v = broadcast_if_small(
        spans.select(
            F.col("account_rk").alias("_acc"),
            F.col("first_day").alias("_from"),
            F.col("last_day").alias("_to"),
            *[F.col(f"version.{f}").alias(f"_v_{f}") for f in fields],
        )
    )
    cond = (
        (F.col(account_col) == F.col("_acc"))
        & (F.col("_from") <= F.col(date_col))
        & (F.col(date_col) <= F.col("_to"))
    )
    return facts.join(v, cond, "left").select(*facts.columns, *[F.col(f"_v_{f}").alias(f) for f in fields])


def account_version_on(
    facts: DataFrame,
    accounts: DataFrame,
    date_col: str = "on_date",
    account_col: str = "account_rk",
    fields: Sequence[str] = ("char_type",),
) -> DataFrame:
    """Like :func:`attach_account_version` for facts that repeat their key.

    The lookup runs on the distinct (account, date) pairs and is joined back,
    so repeated rows keep their multiplicity.
    """
    pairs = facts.select(account_col, date_col).distinct()
    looked_up = attach_account_version(
        pairs, accounts, date_col=date_col, account_col=account_col, fields=fields
    )
    return facts.join(looked_up, [account_col, date_col], "left")


def version_runs(dimension: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Runs of days on which one version of a key is in force, so that no two overlap.

    A day belongs to the covering version with the latest start. A version
    interrupted by a later one has two runs, one that owns no day has none.
    Both ends are included, a NULL end is open. Columns: key_id,
    version_start, valid_from, valid_to.
    """
    versions = (
        dimension.where(usable(F.col(start), F.col(end)))
        .groupBy(F.col(key).cast("long").alias("key_id"), F.unix_date(start).alias("_start"))
        .agg(F.max(F.unix_date(interval_end(F.col(end)))).alias("_end"))
    )
    # The version in force can only change where one starts or the day after one ends.
    changes = versions.select("key_id", F.explode(F.array("_start", F.col("_end") + 1)).alias("_from")).distinct()
    in_key = Window.partitionBy("key_id").orderBy("_from")
    spans = changes.withColumn("_to", F.lead("_from").over(in_key) - 1)
    covered = spans.join(versions, "key_id").where("_start <= _from and _from <= _end")
    owned = covered.groupBy("key_id", "_from", "_to").agg(F.max("_start").alias("_start"))
    in_version = Window.partitionBy("key_id", "_start").orderBy("_from")
    resumed = F.coalesce(F.lag("_to").over(in_version) + 1 != F.col("_from"), F.lit(True))
    runs = owned.withColumn("_resumed", resumed).withColumn("_run", F.count_if("_resumed").over(in_version))
    day = F.date_from_unix_date
    return runs.groupBy("key_id", "_start", "_run").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to")).select(
        "key_id", day("_start").alias("version_start"), day("_from").alias("valid_from"), day("_to").alias("valid_to")
    )


def cut_versions(dimension: DataFrame, runs: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The versions of a dimension with the dates of their runs; all other columns as they were.

    An open end stays NULL. Of versions with the same start the longest
    gives the other columns.
    """
    columns = F.struct(*dimension.columns)
    longest = (
        dimension.where(usable(F.col(start), F.col(end)))
        .groupBy(F.col(key).cast("long").alias("key_id"), F.col(start).alias("version_start"))
        .agg(F.max_by(columns, interval_end(F.col(end))).alias("_version"))
    )
    was_open = F.col(f"_version.{end}").isNull() & (F.col("valid_to") == F.lit(OPEN_END))
    dates = {start: F.col("valid_from"), end: F.when(~was_open, F.col("valid_to"))}
    return longest.join(runs, ["key_id", "version_start"]).select(
        *[dates.get(c, F.col(f"_version.{c}")).alias(c) for c in dimension.columns]
    )
