"""Tight groups of accounts that trade more with each other than chance would have it.

Groups are rated by modularity: the share of postings that stay inside a group,
less the share expected if every account kept its number of postings but chose
its partners at random. Accounts with very many postings therefore do not pull
all others into one group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.tables import scan_dates

LEAST_GAIN = 0.001  # a rating is better from this much on; ratings lie below 1
PATIENCE = 2  # rounds without a better rating before moves end


def trading_pairs(postings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``src``, ``dst`` and the number of postings between them (``weight``), in both directions."""
    paid = scan_dates(postings, "oper_date", start, end).where("debet_account_rk <> credit_account_rk")
    pair = F.least("debet_account_rk", "credit_account_rk"), F.greatest("debet_account_rk", "credit_account_rk")
    pairs = paid.groupBy(pair[0].alias("src"), pair[1].alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return pairs.union(pairs.select("dst", "src", "weight"))


def moved_together(edges: DataFrame) -> tuple[DataFrame, float]:
    """``node`` and ``community`` after single nodes have moved to where the rating gains most, and that rating.

    In each round half of the nodes may move, so that two never swap places
    for ever. An edge from a node to itself is what an earlier merge put
    inside it. The best rated state is returned.
    """
    weights = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree")).checkpoint()
    total = weights.agg(F.sum("degree")).first()[0] or 1.0
    within = edges.where("src = dst").agg(F.sum("weight")).first()[0] or 0.0
    between = edges.where("src <> dst")
    state = weights.withColumn("community", F.col("node"))
    best, best_rating, since, turn = state, float("-inf"), 0, 0
    while since <= PATIENCE:
        volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
        there = state.select(F.col("node").alias("dst"), "community")
        offers = between.join(there, "dst").select(F.col("src").alias("node"), "community", "weight")
        offers = offers.union(state.select("node", "community", F.lit(0.0))).groupBy("node", "community").agg(F.sum("weight").alias("inside"))
        own = state.select("node", "degree", F.col("community").alias("own"))
        offers = offers.join(own, "node").join(volumes, "community")
        stays = F.col("community") == F.col("own")
        others = F.col("volume") - F.when(stays, F.col("degree")).otherwise(F.lit(0.0))
        gain = F.round(F.col("inside") - F.col("degree") * others / total, 9)
        choice = offers.groupBy("node").agg(
            F.first("degree").alias("degree"),
            F.first("own").alias("own"),
            F.max_by("community", F.struct(gain, stays, -F.col("community"))).alias("choice"),
            F.sum(F.when(stays, F.col("inside"))).alias("inside"),
            F.sum(F.when(stays, F.col("degree") * F.col("volume"))).alias("expected"),
        )
        choice = choice.checkpoint()
        inside, expected = choice.agg(F.sum("inside"), F.sum("expected")).first()
        rating = ((inside or 0.0) + within) / total - (expected or 0.0) / total**2
        if rating > best_rating + LEAST_GAIN:
            best, best_rating, since = choice.select("node", F.col("own").alias("community")), rating, 0
        else:
            since += 1
        may_move = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
        state = choice.select("node", "degree", F.when(may_move, F.col("choice")).otherwise(F.col("own")).alias("community"))
        turn += 1
    return best, best_rating


def account_communities(pairs: DataFrame) -> DataFrame:
    """The group of every account that trades with another, its size and how closed it is.

    After accounts have moved one by one, each group becomes a single node and
    groups move in the same way, until the rating no longer gains.
    ``inside_share`` is the share of the group's postings that stay in it;
    ``modularity`` is the group's part of the rating. ``community`` is the
    smallest account of the group.
    """
    edges = pairs.checkpoint()
    members, rating = None, float("-inf")
    merged = edges
    while True:
        moved, new_rating = moved_together(merged)
        if new_rating <= rating + LEAST_GAIN:
            break
        rating = new_rating
        moved = moved.checkpoint()
        if members is None:
            members = moved
        else:
            members = members.withColumnRenamed("community", "group").join(moved.withColumnRenamed("node", "group"), "group").select("node", "community").checkpoint()
        source, target = (moved.select(F.col("node").alias(end), F.col("community").alias(f"{end}_community")) for end in ("src", "dst"))
        merged = merged.join(source, "src").join(target, "dst").groupBy(F.col("src_community").alias("src"), F.col("dst_community").alias("dst"))
        merged = merged.agg(F.sum("weight").alias("weight")).checkpoint()
    names = members.groupBy("community").agg(F.min("node").alias("name"), F.count(F.lit(1)).alias("accounts"))
    source = members.select(F.col("node").alias("src"), "community")
    target = members.select(F.col("node").alias("dst"), F.col("community").alias("other"))
    traded = edges.join(source, "src").join(target, "dst").groupBy("community")
    traded = traded.agg(F.sum("weight").alias("volume"), F.sum(F.when(F.col("other") == F.col("community"), F.col("weight")).otherwise(F.lit(0.0))).alias("inside"))
    total = edges.agg(F.sum("weight")).first()[0] or 1.0
    part = F.col("inside") / total - F.pow(F.col("volume") / total, F.lit(2))
    return members.join(names.join(traded, "community"), "community").select(
        F.col("node").alias("account_rk"),
        F.col("name").alias("community"),
        "accounts",
        (F.col("inside") / F.col("volume")).alias("inside_share"),
        part.alias("modularity"),
    )
