"""How much of all money flow ends up passing through each account."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from daybook.functions.money import to_money, unit_rate, zero_money
from daybook.functions.sizing import broadcast_if_small, small_partitions
from daybook.operators.rates import rates_covering
from daybook.operators.versions import attach_account_version
from daybook.sources.tables import scan_dates

FOLLOWED = 0.85
PRECISION = 1e-10
PAIRS_PER_TASK = 6_000_000


def money_flows(postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Roubles that went from account ``src`` to account ``dst`` over the range, where that is above 0.

    The debit amount counts, at the rate of the debit account on the day.
    Postings are brought together by day and payer once, so that finding the
    payers and joining their rates needs no other shuffle of all postings.
    """
    paid = scan_dates(postings, "oper_date", start, end).where("debet_account_rk <> credit_account_rk")
    paid = paid.select(
        F.col("oper_date").alias("on_date"),
        F.col("debet_account_rk").alias("src"),
        F.col("credit_account_rk").alias("dst"),
        to_money(F.coalesce("debet_amount", zero_money())).alias("amount"),
    )
    paid = small_partitions(paid, "on_date", "src")
    payers = attach_account_version(paid.select("on_date", F.col("src").alias("account_rk")).distinct(), accounts)
    day_rates = broadcast_if_small(rates_covering(rates, start, end).select("on_date", "currency_rk", "reduced_cource"))
    payers = payers.join(day_rates, ["on_date", "currency_rk"]).select("on_date", F.col("account_rk").alias("src"), "reduced_cource")
    rate = F.coalesce("reduced_cource", unit_rate())
    flow = paid.join(payers, ["on_date", "src"], "left").groupBy("src", "dst").agg(F.sum(F.col("amount") * rate).alias("flow"))
    return flow.where("flow > 0").withColumn("flow", F.col("flow").cast("double"))


def account_influence(nodes: DataFrame, flows: DataFrame) -> DataFrame:
    """Weighted PageRank of all ``nodes`` (account_rk) over ``flows`` (src, dst, flow).

    An account passes ``FOLLOWED`` of its influence on to where its money
    goes, in proportion. The rest, and all that accounts without outgoing flow
    hold, is spread evenly. Rounds go on until no account changes by more than
    ``PRECISION`` of its value.

    The pairs are kept by payer and stay where they are: a round only moves one
    value per account to them and sums from them. The fewer tasks hold the
    pairs, the more of these sums are combined before they are sent. A hub
    adds one pair per partner to its task, never more than there are accounts.
    """
    nodes = nodes.select("account_rk").distinct().checkpoint()
    count = nodes.count()
    flows = flows.persist()
    tasks = max(flows.sparkSession.sparkContext.defaultParallelism, math.ceil(flows.count() / PAIRS_PER_TASK))
    share = F.col("flow") / F.sum("flow").over(Window.partitionBy("src"))
    shares = flows.repartition(tasks, "src").select("src", "dst", share.alias("share")).persist()
    shares.count()  # Spark knows how kept rows are laid out only once they are there
    flows.unpersist()

    received, total = nodes.withColumn("received", F.lit(0.0)), 0.0
    while True:
        # What no one received is held by accounts without outgoing flow.
        even = (1 - FOLLOWED + FOLLOWED * (1 - total)) / max(count, 1)
        influence = received.select("account_rk", "received", (even + FOLLOWED * F.col("received")).alias("influence"))
        passed = shares.join(influence.select(F.col("account_rk").alias("src"), "influence").repartition(tasks, "src"), "src")
        passed = passed.groupBy(F.col("dst").alias("account_rk")).agg(F.sum(F.col("influence") * F.col("share")).alias("now"))
        now = F.coalesce("now", F.lit(0.0))
        change = F.abs(now - F.col("received")) / F.col("influence")
        seen = Observation()
        moved = influence.join(passed, "account_rk", "left").select("account_rk", now.alias("received"), change.alias("change"))
        moved = moved.observe(seen, F.sum("received").alias("total"), F.max("change").alias("change"))
        received = moved.select("account_rk", "received").checkpoint()
        new_total, change = (seen.get[c] or 0.0 for c in ("total", "change"))
        settled = change < PRECISION and abs(new_total - total) < PRECISION
        total = new_total
        if settled:
            shares.unpersist()
            even = (1 - FOLLOWED + FOLLOWED * (1 - total)) / max(count, 1)
            return received.select("account_rk", (even + FOLLOWED * F.col("received")).alias("influence"))
