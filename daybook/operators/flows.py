"""How money moves on from account to account.

A posting leads from its debit account to its credit account. A few internal
accounts stand on a large share of all postings, so postings are summed or made
distinct before anything is joined, and no step compares all postings of an
account with each other.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.schemas import FT_POSTING_F
from daybook.sources.tables import scan_dates

ONWARD_DAYS = 3
ONWARD_PERCENT = 1
BAND = 1.5  # the highest amount of a band over its lowest


def amount_band(amount: Column) -> Column:
    return F.floor(F.ln(amount) / math.log(BAND))


def bands_asked(amount: Column) -> Column:
    """The bands with all amounts that are near enough to ``amount``: mostly one, two near the edge of a band."""
    reach = 2 * ONWARD_PERCENT / 100
    return F.sequence(amount_band(amount.cast("double") * (1 - reach)), amount_band(amount.cast("double") * (1 + reach)))


def reached_backwards(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """All nodes from which one of the ``reached`` can be reached over the edges ``src``, ``dst``; with the latter."""
    newest = reached
    while True:
        before = edges.join(newest.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node")).distinct()
        newest = before.join(reached, "node", "left_anti").checkpoint()
        if newest.isEmpty():
            return reached
        reached = reached.union(newest)


def least_sources(edges: DataFrame) -> DataFrame:
    """For each ``node`` its ``colour``: the smallest node from which it can be reached, itself included."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    colours = nodes.withColumn("colour", F.col("node")).checkpoint()
    while True:
        incoming = edges.join(colours.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("colour").alias("incoming"))
        lower = colours.join(incoming, "node", "left").select("node", F.least("colour", "incoming").alias("colour"), (F.col("incoming") < F.col("colour")).alias("changed"))
        lower = lower.checkpoint()
        colours = lower.select("node", "colour")
        if lower.where("changed").isEmpty():
            return colours


def strong_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for all nodes of the distinct edges ``src``, ``dst`` that lie on a cycle.

    Each node first takes the smallest node that leads to it as its colour.
    The nodes of a colour that lead back to that node are its component. Edges
    between colours lie on no cycle, nor do those at finished components, so
    they are dropped before the next round.
    """
    found = None
    while True:
        colours = least_sources(edges)
        start = colours.withColumnsRenamed({"node": "src", "colour": "component"})
        end = colours.withColumnsRenamed({"node": "dst", "colour": "dst_component"})
        inside = edges.join(start, "src").join(end, "dst").where("component = dst_component").select("src", "dst").checkpoint()
        roots = colours.where("node = colour").select("node")
        members = reached_backwards(inside, roots).checkpoint()
        component = colours.join(members, "node").withColumnRenamed("colour", "component")
        found = component if found is None else found.union(component)
        for end in ("src", "dst"):
            inside = inside.join(members.withColumnRenamed("node", end), end, "left_anti")
        edges = inside.checkpoint()
        if edges.isEmpty():
            sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
            return found.join(sizes, "component")


def circular_flows(postings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Accounts between which money can go round, with their group, its accounts and the postings inside it."""
    paid = scan_dates(postings, "oper_date", start, end).where("debet_account_rk <> credit_account_rk")
    edges = paid.groupBy(F.col("debet_account_rk").alias("src"), F.col("credit_account_rk").alias("dst")).agg(F.count(F.lit(1)).alias("postings"))
    edges = edges.checkpoint()
    groups = strong_components(edges.select("src", "dst")).checkpoint()
    source = groups.select(F.col("node").alias("src"), F.col("component").alias("flow_group"))
    target = groups.select(F.col("node").alias("dst"), F.col("component").alias("other_group"))
    inside = edges.join(source, "src").join(target, "dst").where("flow_group = other_group")
    totals = inside.groupBy("flow_group").agg(F.sum("postings").alias("postings"))
    return groups.join(totals, F.col("component") == F.col("flow_group")).select(
        F.col("node").alias("account_rk"), "flow_group", F.col("size").alias("accounts"), "postings"
    )


def best_continuations(postings: DataFrame) -> DataFrame:
    """``id`` of each distinct posting with a continuation, and ``next``, the ``id`` of its best one.

    Which continuation is best depends on account, day and amount alone, so
    each such combination asks once. Amounts are put in bands much wider than
    the tolerance, so that most ask in one band only; within a band, account
    and day, the best is the next lower or the next higher amount.
    """
    asked = postings.select(F.col("credit_account_rk").alias("account"), F.col("oper_date").alias("paid"), F.col("credit_amount").alias("amount")).distinct()
    bands = F.explode(bands_asked(F.col("amount"))).alias("band")
    none = F.lit(None).cast("struct<credit_account_rk:bigint,credit_amount:decimal(23,8),id:bigint>")
    asking = asked.select("account", "amount", "paid", F.lit(None).cast("date").alias("offered"), bands, none.alias("target"))
    offers = postings.groupBy(F.col("debet_account_rk").alias("account"), F.col("debet_amount").alias("amount"), F.col("oper_date").alias("offered"))
    offers = offers.agg(F.min(F.struct("credit_account_rk", "credit_amount", "id")).alias("target"))
    offers = offers.select("account", "amount", F.lit(None).cast("date").alias("paid"), "offered", amount_band(F.col("amount").cast("double")).alias("band"), "target")
    # Each asks on several days, but is shuffled once.
    asked_days = F.transform(F.sequence(F.lit(1), F.lit(ONWARD_DAYS)), lambda d: F.date_add("paid", d.cast("int")))
    days = F.explode(F.when(F.col("paid").isNull(), F.array("offered")).otherwise(asked_days)).alias("day")
    both = asking.unionByName(offers).repartition("account", "band").select("account", "amount", "paid", "band", "target", days)

    by_amount = Window.partitionBy("account", "day", "band").orderBy("amount")
    offer = F.when(F.col("target").isNotNull(), F.struct("amount", "target"))
    lower = F.last(offer, ignorenulls=True).over(by_amount.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    higher = F.first(offer, ignorenulls=True).over(by_amount.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    near = both.select("*", F.array(lower, higher).alias("offers")).where("paid is not null")
    near = near.select("account", "amount", "paid", "day", F.explode("offers").alias("offer")).where("offer is not null")
    gap = F.abs(F.col("offer.amount") - F.col("amount"))
    near = near.withColumn("gap", gap).where(F.col("gap") * 100 <= F.col("amount") * ONWARD_PERCENT)
    best = near.groupBy("account", "amount", "paid").agg(F.min(F.struct("gap", "day", "offer.amount", "offer.target")).alias("best"))
    key = [F.col("credit_account_rk") == F.col("account"), F.col("oper_date") == F.col("paid"), F.col("credit_amount") == F.col("amount")]
    return postings.join(best, key).select("id", F.col("best.target.id").alias("next"))


def onward_transfers(postings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Chains of postings that pass nearly the same amount on within ``ONWARD_DAYS`` days.

    Each posting is followed by its best continuation: the one with the
    smallest difference in amount, then the earliest. A chain starts at a
    posting that continues no other. Chains may share their later part.
    """
    columns = FT_POSTING_F.schema.fieldNames()
    usable = "credit_amount > 0 and debet_amount > 0 and credit_account_rk <> debet_account_rk"
    distinct = scan_dates(postings, "oper_date", start, end).where(usable).select(*columns).distinct()
    distinct = distinct.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    steps = best_continuations(distinct).checkpoint()
    starts = steps.join(steps.select(F.col("next").alias("id")).distinct(), "id", "left_anti").select("id")
    # Each round doubles the steps taken; dates rise along a chain, so it ends.
    ahead = steps.select("id", F.col("next").alias("last"), F.lit(2).cast("long").alias("hops"))
    while True:
        onward = ahead.select(F.col("id").alias("last"), F.col("last").alias("further"), (F.col("hops") - 1).alias("more"))
        ahead = ahead.join(onward, "last", "left").checkpoint()
        ended = ahead.where("further is not null").isEmpty()
        ahead = ahead.select("id", F.coalesce("further", "last").alias("last"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))
        if ended:
            break
    last = distinct.select(F.col("id").alias("last"), F.col("oper_date").alias("end_date"), F.col("credit_account_rk").alias("end_account_rk"), F.col("credit_amount").alias("end_amount"))
    chains = ahead.join(starts, "id", "left_semi").join(last, "last")
    return distinct.join(chains, "id").select(*columns, "hops", "end_date", "end_account_rk", "end_amount")
