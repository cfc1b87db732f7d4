"""Account activity, counterparty structure and sampling over the postings.

Everything aggregates map-side before shuffling; where a result ranks or
samples within a group, candidates are cut down per hash bucket first so that
no single task has to hold a whole month or a whole hot account.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.skew import salted_join
from daybook.functions.temporal import as_date, month_start
from daybook.operators.legs import posting_legs
from daybook.sources.tables import scan_dates
from daybook.sources.warehouse import ensure_checkpoint_dir

def account_activity_summary(postings: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Legs, active days, first and last leg date and version count per account."""
    legs = posting_legs(scan_dates(postings, "oper_date", start, end))
    per_day = legs.groupBy("account_rk", "on_date").agg(F.count(F.lit(1)).alias("_n"))
    per_account = per_day.groupBy("account_rk").agg(
        F.sum("_n").alias("legs"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("on_date").alias("first_date"),
        F.max("on_date").alias("last_date"),
    )
    versions = accounts.groupBy("account_rk").agg(F.count(F.lit(1)).alias("versions"))
    return per_account.join(versions, "account_rk", "left").select(
        "account_rk", "legs", "active_days", "first_date", "last_date", F.coalesce("versions", F.lit(0)).alias("versions")
    )


def dormant_accounts(postings: DataFrame, open_accounts: DataFrame, as_of: dt.date, quiet_days: int) -> DataFrame:
    """Accounts open on ``as_of`` without any leg in the last ``quiet_days`` days.

    last_leg_date is the latest leg date up to ``as_of``, NULL if none.
    """
    legs = posting_legs(postings.where(F.col("oper_date") <= as_date(as_of)))
    last = legs.groupBy("account_rk").agg(F.max("on_date").alias("last_leg_date"))
    since = as_of - dt.timedelta(days=quiet_days - 1)
    return (
        open_accounts.join(last, "account_rk", "left")
        .where(F.col("last_leg_date").isNull() | (F.col("last_leg_date") < as_date(since)))
        .select("account_rk", "last_leg_date")
    )


def top_counterparty_pairs(postings: DataFrame, start: dt.date, end: dt.date, top: int) -> DataFrame:
    """The ``top`` most frequent (debit, credit) account pairs with counts and debit sums."""
    pairs = (
        scan_dates(postings, "oper_date", start, end)
        .groupBy("debet_account_rk", "credit_account_rk")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum("debet_amount").cast("decimal(38,8)").alias("debet_amount_sum"),
        )
    )
    order = [F.desc("postings"), F.asc("debet_account_rk"), F.asc("credit_account_rk")]
    best = pairs.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "debet_account_rk",
        "credit_account_rk",
        "postings",
        "debet_amount_sum",
    )


def approx_active_accounts(postings: DataFrame, start: dt.date, end: dt.date, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct accounts with a leg on each day.

    One sketch of 2^``sketch_bits`` registers per day keeps the shuffle at a
    few kilobytes per day and task whatever the volume; with 14 bits the
    relative error is about 1 %, and small days come out exact.
    """
    legs = posting_legs(scan_dates(postings, "oper_date", start, end))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("account_rk", sketch_bits))
    return legs.groupBy("on_date").agg(estimate.cast("double").alias("approx_accounts"))


def approx_amount_quantiles(
    postings: DataFrame, start: dt.date, end: dt.date, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of debit amounts per month (rank error about 1/accuracy)."""
    rows = scan_dates(postings, "oper_date", start, end).where(F.col("debet_amount").isNotNull())
    per_month = rows.groupBy(month_start(F.col("oper_date")).alias("month_start")).agg(
        F.percentile_approx("debet_amount", list(quantiles), accuracy).alias("_values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_month.select(
        "month_start", F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value")))
    ).select("month_start", F.col("q").cast("double").alias("q"), F.col("value").cast("decimal(23,8)").alias("value"))


def approx_hot_accounts(postings: DataFrame, start: dt.date, end: dt.date, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all legs of the range, with their leg counts.

    Counts are exact: partial aggregation keeps the shuffle at one row per
    account and task, so no sketch is needed to stay cheap. The total is a
    scalar subquery over the same legs.
    """
    legs = posting_legs(scan_dates(postings, "oper_date", start, end))
    counts = legs.groupBy("account_rk").agg(F.count(F.lit(1)).alias("approx_legs"))
    total = legs.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_legs") >= total * F.lit(share))


def audit_sample(postings: DataFrame, start: dt.date, end: dt.date, per_month: int, seed: int) -> DataFrame:
    """Exactly min(per_month, n) postings per month, uniformly without replacement.

    Every row's key is a hash of the seed, its date (files of different date
    folders may share a name) and its place in its file, so the
    same files and seed give the same sample however the scan is split;
    ``postings`` must be read from files. The sample is the ``per_month`` smallest keys of
    each month. A per-month threshold on the key, set from the month's size,
    cuts the candidates to a few times ``per_month`` before ranking, and is
    widened for any month that falls short, so the result is exact.
    """
    rows = scan_dates(postings, "oper_date", start, end).select(
        month_start(F.col("oper_date")).alias("month_start"),
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "credit_amount",
        "debet_amount",
        (F.pmod(F.xxhash64(F.lit(seed), "oper_date", "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 53)) / F.lit(1 << 53)).alias("_key"),
    )
    sizes = {r.month_start: r["count"] for r in rows.groupBy("month_start").count().collect()}
    slack = 4.0
    while True:
        limits = {
            m: (1.0 if n <= per_month else min(1.0, slack * (per_month + 10 * math.sqrt(per_month)) / n))
            for m, n in sizes.items()
        }
        spark = postings.sparkSession
        threshold = F.broadcast(
            spark.createDataFrame(list(limits.items()), "month_start date, _limit double")
        )
        candidates = rows.join(threshold, "month_start").where(F.col("_key") <= F.col("_limit"))
        ranked = candidates.withColumn(
            "_rank", F.row_number().over(Window.partitionBy("month_start").orderBy("_key"))
        ).where(F.col("_rank") <= per_month)
        got = {r.month_start: r["count"] for r in ranked.groupBy("month_start").count().collect()}
        if all(got.get(m, 0) >= min(per_month, n) for m, n in sizes.items()):
            return ranked.drop("_key", "_limit", "_rank")
        slack *= 4


def account_components(postings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Connected components of the posting graph, labelled by their smallest account.

    Runs the alternating large-star / small-star rounds of Kiveris et al.
    (SoCC 2014), which converge in O(log^2 n) rounds and emit edges linear in
    each vertex's degree (never all pairs of a neighbourhood). Each round's
    edges are checkpointed to the shared checkpoint folder to cut lineage.
    """
    ensure_checkpoint_dir(postings.sparkSession)
    rows = scan_dates(postings, "oper_date", start, end).select(
        F.col("credit_account_rk").alias("a"), F.col("debet_account_rk").alias("b")
    )
    vertices = rows.select(F.col("a").alias("v")).union(rows.select(F.col("b").alias("v"))).distinct()
    edges = _undirected(rows.where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    edges = edges.checkpoint()
    while True:
        after_large = _undirected(_large_star(edges)).checkpoint()
        after_small = _undirected(_small_star(after_large)).checkpoint()
        changed = not (
            after_small.exceptAll(edges).isEmpty() and edges.exceptAll(after_small).isEmpty()
        )
        edges = after_small
        if not changed:
            break
    root = edges.groupBy(F.col("src").alias("v")).agg(F.min("dst").alias("_m"))
    labelled = vertices.join(root, "v", "left").select(
        F.col("v").alias("account_rk"), F.least(F.col("v"), F.coalesce(F.col("_m"), F.col("v"))).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("account_rk", "component", "size")

# How many legs of the usual kind every account is taken to have besides its own.
PRIOR_LEGS = 5


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a vertex to the smallest vertex of its neighbourhood."""
    m = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_m"))
    return edges.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a vertex and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = smaller.join(m, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = m.select("src", F.col("_m").alias("dst"))
    return moved.union(own)


def account_profiles(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account of the legs: how many it has, size and spread of their amounts, and the intervals in which it is valid."""
    amount = F.when(F.col("side") == "C", F.col("credit_amount")).otherwise(F.col("debet_amount"))
    sizes = legs.select("account_rk", _log_size(amount).alias("size")).groupBy("account_rk")
    usual = sizes.agg(
        F.count(F.lit(1)).alias("legs"), F.count("size").alias("n"), F.avg("size").alias("mean"), F.var_pop("size").alias("variance")
    )
    interval = F.struct(F.col("data_actual_date").alias("first_day"), F.col("data_actual_end_date").alias("last_day"))
    return usual.join(accounts.groupBy("account_rk").agg(F.collect_list(interval).alias("valid")), "account_rk", "left")


def posting_anomaly_scores(postings: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Score each posting by how far its amounts sit from its accounts' usual sizes.

    An account's usual size is the mean of log10(1 + |amount|) over its legs,
    pulled towards that of all accounts as if it had ``PRIOR_LEGS`` more legs
    of their kind; the same holds for the spread. So a first posting counts as
    unusual when it would be unusual for the bank. Each leg gets its distance
    in standard deviations; the score is the larger one, plus 3 when either
    account has no version in force on the posting date. A NULL amount scores
    0 on its side.

    Postings are read twice: for the profiles, and to be scored. Accounts with
    a large share of all legs are split in the joins.
    """
    rows = scan_dates(postings, "oper_date", start, end)
    profiles = account_profiles(posting_legs(rows), accounts).checkpoint()
    weighted = F.sum(F.col("n") * F.col("mean")), F.sum(F.col("n") * (F.col("variance") + F.col("mean") * F.col("mean")))
    legs, n, total, squares = (v or 0 for v in profiles.agg(F.sum("legs"), F.sum("n"), *weighted).first())
    mean = total / max(n, 1)
    variance = max(squares / max(n, 1) - mean * mean, 0.0)
    partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = profiles.select("account_rk", F.ceil(F.col("legs") * 2 * partitions / max(legs, 1)).cast("int").alias("_salts")).where("_salts > 1")

    own, more = F.coalesce("n", F.lit(0)), F.lit(float(PRIOR_LEGS))
    off = F.coalesce(F.col("mean"), F.lit(mean)) - F.lit(mean)
    spread = (own * F.coalesce("variance", F.lit(0.0)) + more * F.lit(variance) + own * more / (own + more) * off * off) / (own + more)
    usual = profiles.select("account_rk", "valid", (F.lit(mean) + own * off / (own + more)).alias("usual"), F.sqrt(spread).alias("spread"))

    def with_side(df: DataFrame, account: str, amount: str, side: str) -> DataFrame:
        names = {"account_rk": account, "valid": f"{side}_valid", "usual": f"{side}_usual", "spread": f"{side}_spread"}
        joined = salted_join(df, usual.withColumnsRenamed(names), [account], "left", hot=hot.withColumnRenamed("account_rk", account))
        distance = F.try_divide(F.abs(_log_size(F.col(amount)) - F.col(f"{side}_usual")), F.col(f"{side}_spread"))
        active = F.exists(f"{side}_valid", lambda v: F.col("oper_date").between(v["first_day"], v["last_day"]))
        return joined.withColumns({f"{side}_z": F.coalesce(distance, F.lit(0.0)), f"{side}_active": F.coalesce(active, F.lit(False))})

    scored = with_side(with_side(rows, "debet_account_rk", "debet_amount", "debit"), "credit_account_rk", "credit_amount", "credit")
    inactive = F.when(F.col("debit_active") & F.col("credit_active"), F.lit(0.0)).otherwise(F.lit(3.0))
    score = (F.greatest("debit_z", "credit_z") + inactive).alias("score")
    return scored.select(*rows.columns, "debit_z", "credit_z", score)


def _log_size(amount) -> F.Column:
    return F.log10(F.abs(amount).cast("double") + 1.0)
