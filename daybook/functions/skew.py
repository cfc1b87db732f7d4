"""Joins that stay balanced when a few keys hold a large share of the rows.

A key is hot when it holds more rows than an even shuffle gives one task. It
is then split over as many tasks as its rows would fill, by a hash of the
whole row, and the other side's rows of that key are copied once for each.
There are fewer hot keys than shuffle partitions, so their list is safe to
broadcast. All other keys join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import sizing


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values with more rows than one task's share, and over how many tasks (``_salts``) to split them."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.select(F.count(F.lit(1))).scalar()
    salts = F.ceil(F.col("_n") * F.lit(partitions) / total).cast("int")
    return counts.select(*keys, salts.alias("_salts")).where("_salts > 1")


def salted_join(
    big: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """``big.join(other, keys, how)`` with the hot keys of ``big`` split over several tasks.

    ``hot`` names them, as :func:`hot_keys` does, where ``big`` is costly to
    count. When ``other`` is proven small it is simply broadcast instead.
    """
    if sizing.has_at_most(other):
        return big.join(F.broadcast(other), list(keys), how)
    hot = F.broadcast(hot if hot is not None else hot_keys(big, keys))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.coalesce("_salts", F.lit(1)))
    spread = big.join(hot, list(keys), "left").withColumn("_salt", salt).drop("_salts")
    every = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1).cast("array<long>")
    copies = other.join(hot, list(keys), "left").withColumn("_salt", F.explode(every)).drop("_salts")
    return spread.join(copies, [*keys, "_salt"], how).drop("_salt")
