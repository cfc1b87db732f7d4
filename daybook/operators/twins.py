"""Accounts whose daily turnover moves together.

Comparing all pairs of accounts is out of reach, so series are hashed: the
side of a random plane on which a series lies agrees for two series the more
often, the higher their correlation. Accounts that agree on all planes of a
group meet in one task, which compares them exactly. Few planes make large
meetings but need few groups, so each series is sent only a few times.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.temporal import as_date

LEAST_DAYS = 20
LEAST_CORRELATION = 0.8
MISSED = 0.01  # share of pairs at the least correlation that no group of planes may bring together
MEETING = 8192  # accounts that meet if the planes divide them evenly
ROWS_AT_ONCE = 2048
PAIRS_AT_ONCE = 16384


def turnover_series(turnover: DataFrame, start: dt.date) -> DataFrame:
    """``account_rk``, the days since ``start`` with gross rouble turnover above 0 and ln(1 + turnover) on each, for accounts with enough such days."""
    gross = F.coalesce("credit_amount_rub", F.lit(0)) + F.coalesce("debet_amount_rub", F.lit(0))
    day = F.datediff("on_date", as_date(start)).cast("short")
    active = turnover.select("account_rk", day.alias("day"), F.log1p(gross.cast("double")).alias("size"), gross.alias("gross")).where("gross > 0")
    series = active.groupBy("account_rk").agg(F.collect_list(F.struct("day", "size")).alias("series"))
    return series.where(F.size("series") >= LEAST_DAYS).select("account_rk", F.col("series.day").alias("days"), F.col("series.size").alias("sizes"))


def planes_for(accounts: int) -> tuple[int, int]:
    """Planes in a group, so that about ``MEETING`` accounts meet, and groups, so that few twins are missed."""
    agree = 1 - math.acos(LEAST_CORRELATION) / math.pi
    planes = min(15, max(4, math.ceil(math.log2(max(accounts, 1) / MEETING))))
    return planes, math.ceil(math.log(MISSED) / math.log1p(-(agree**planes)))


def centred(rows: pd.DataFrame, length: int) -> np.ndarray:
    """Each row's series over all days with mean 0 and length 1, so that products are correlations; 0 if it is constant."""
    values = np.zeros((len(rows), length))
    values[np.repeat(np.arange(len(rows)), rows["days"].str.len()), np.concatenate(rows["days"].to_numpy())] = np.concatenate(rows["sizes"].to_numpy())
    constant = np.ptp(values, axis=1) == 0
    values -= values.mean(axis=1, keepdims=True)
    values[constant] = 0
    return values / np.where(constant, 1, np.linalg.norm(values, axis=1))[:, None]


def account_twins(turnover: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Pairs of accounts with a correlation of at least ``LEAST_CORRELATION`` over all days of the range.

    At least nine in ten such pairs are found, and no others. Accounts with a
    constant series have none. Needs a checkpoint folder.
    """
    length = (end - start).days + 1
    series = turnover_series(turnover, start).checkpoint()
    planes, groups = planes_for(series.count())

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = np.random.default_rng(7).standard_normal((length, planes * groups)).astype(np.float32)
        weights = 1 << np.arange(planes)
        for batch in batches:
            if not batch.empty:
                above = centred(batch, length).astype(np.float32) @ sides > 0
                keys = above.reshape(len(batch), groups, planes) @ weights
                yield batch.assign(keys=list(keys.astype(np.int16)))

    def compared(met: pd.DataFrame) -> pd.DataFrame:
        met = met.sort_values("account_rk")
        accounts, values = met["account_rk"].to_numpy(), centred(met, length)
        # Accounts that agree in an earlier group, too, are compared there.
        earlier = np.stack(met["keys"].to_numpy())[:, : met["group"].iloc[0]]
        rough = values.astype(np.float32)
        found = [(accounts[:0], accounts[:0], np.zeros(0))]
        for first in range(0, len(met), ROWS_AT_ONCE):
            near = rough[first : first + ROWS_AT_ONCE] @ rough[first:].T >= LEAST_CORRELATION - 1e-4
            pairs = np.argwhere(np.triu(near, 1)) + first
            for lo in range(0, len(pairs), PAIRS_AT_ONCE):
                a, b = pairs[lo : lo + PAIRS_AT_ONCE].T
                correlation = np.einsum("ij,ij->i", values[a], values[b])
                twins = (correlation >= LEAST_CORRELATION) & ~(earlier[a] == earlier[b]).any(axis=1)
                found.append((accounts[a[twins]], accounts[b[twins]], correlation[twins]))
        return pd.DataFrame(dict(zip(("account_a", "account_b", "correlation"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    known = series.mapInPandas(hashed, "account_rk long, days array<short>, sizes array<double>, keys array<short>")
    meetings = known.select("*", F.posexplode("keys").alias("group", "key")).groupBy("group", "key")
    return meetings.applyInPandas(compared, "account_a long, account_b long, correlation double")
