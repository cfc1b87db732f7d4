"""Circular flows and onward transfers against plain Python on random ledgers with a hub account."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.operators.flows import bands_asked, circular_flows, onward_transfers
from daybook.schemas import FT_POSTING_F

START, END = dt.date(2018, 1, 1), dt.date(2018, 12, 31)


@pytest.fixture(autouse=True)
def checkpoints(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)


def postings(seed, count, accounts, amounts, days=12):
    """Made-up postings; account 1 is on many of them, and some are repeated or unusable."""
    chance = random.Random(seed)
    pick = lambda: 1 if chance.random() < 0.1 else chance.randint(1, accounts)
    rows = [(START + dt.timedelta(days=chance.randint(0, days)), pick(), pick(), amounts(chance), amounts(chance)) for _ in range(count)]
    odd = [(None, 1, 2, Decimal(1), Decimal(1)), (dt.date(2017, 12, 30), 3, 1, Decimal(1), Decimal(1)), (START, 5, 5, None, Decimal(2))]
    return rows + rows[:10] + odd


def reachable(edges, node):
    seen, waiting = set(), [node]
    while waiting:
        for other in edges[waiting.pop()]:
            if other not in seen:
                seen.add(other)
                waiting.append(other)
    return seen


@pytest.mark.parametrize("count, accounts", [(60, 60), (90, 60), (0, 5)])
def test_circular_flows_equal_mutual_reachability(spark, count, accounts):
    rows = postings(count, count, accounts, lambda chance: Decimal(1))
    counted = [r for r in rows if r[0] and START <= r[0] <= END and r[1] != r[2]]
    edges = defaultdict(set)
    for _, credited, debited, _, _ in counted:
        edges[debited].add(credited)
    reach = {node: reachable(edges, node) for node in range(1, accounts + 1)}
    group = {a: frozenset(b for b in reach[a] if a in reach[b]) for a in reach}
    inside = Counter(min(group[c]) for _, c, d, _, _ in counted if d in group[c])
    expected = {(a, min(g), len(g), inside[min(g)]) for a, g in group.items() if len(g) > 1}
    found = [tuple(r) for r in circular_flows(spark.createDataFrame(rows, FT_POSTING_F.schema), START, END).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert not count or len({r[1] for r in expected}) >= 1


def plain_chains(rows):
    usable = {r for r in rows if r[0] and START <= r[0] <= END and r[3] and r[4] and r[3] > 0 and r[4] > 0 and r[1] != r[2]}
    best = {}
    for p in usable:
        fits = [
            (abs(q[4] - p[3]), q[0], q[4], q[1], q[3], q)
            for q in usable
            if q[2] == p[1] and 1 <= (q[0] - p[0]).days <= 3 and abs(q[4] - p[3]) * 100 <= p[3]
        ]
        if fits:
            best[p] = min(fits)[-1]
    for first in best.keys() - set(best.values()):
        hops, last = 1, first
        while last in best:
            hops, last = hops + 1, best[last]
        yield (*first, hops, last[0], last[1], last[3])


def amounts(chance):
    return chance.choice([Decimal(100), Decimal("100.5"), Decimal("99.01"), Decimal("101.00"), Decimal("0.00000003"), Decimal(-5), Decimal(5000) + chance.randint(0, 90)])


@pytest.mark.parametrize("seed, accounts", [(1, 25), (2, 60)])
def test_onward_transfers_equal_a_search_of_all_pairs(spark, seed, accounts):
    rows = postings(seed, 500, accounts, amounts)
    expected = Counter(plain_chains(rows))
    found = Counter(tuple(r) for r in onward_transfers(spark.createDataFrame(rows, FT_POSTING_F.schema), START, END).collect())
    assert found == expected
    assert max(r[5] for r in expected) > 3


def test_most_amounts_ask_in_one_band(spark):
    amounts = spark.range(1, 10_001).select((F.col("id") * 7).cast("decimal(23,8)").alias("amount"))
    assert amounts.select(F.sum(F.size(bands_asked(F.col("amount"))))).first()[0] < 12_000
