"""Account communities on made-up ledgers with planted groups and a hub."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from daybook.operators.communities import account_communities, trading_pairs
from daybook.schemas import FT_POSTING_F

START, END = dt.date(2018, 1, 1), dt.date(2018, 12, 31)


@pytest.fixture(autouse=True)
def checkpoints(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)


def test_planted_groups_are_found_around_a_hub(spark):
    chance = random.Random(4)
    groups = {account: account // 15 for account in range(15, 135)}
    rows = []
    for account, group in groups.items():
        partners = [other for other in range(group * 15, group * 15 + 15) if other != account]
        rows += [(account, chance.choice(partners)) for _ in range(8)]
        rows += [(account, chance.choice(list(groups))), (1, account), (1, account)]
    postings = spark.createDataFrame([(START, a, b, Decimal(1), None) for a, b in rows] + [(None, 500, 501, None, None)], FT_POSTING_F.schema)
    found = account_communities(trading_pairs(postings, START, END)).collect()
    community = {r.account_rk: r.community for r in found}
    assert len(found) == len(community) == len(groups) + 1

    members = defaultdict(set)
    for account, name in community.items():
        members[name].add(account)
    usual = [Counter(community[a] for a in groups if groups[a] == g).most_common(1)[0] for g in set(groups.values())]
    assert len({name for name, _ in usual}) == len(usual) and sum(n for _, n in usual) >= 0.95 * len(groups)

    # The figures of each group, counted plainly.
    ends = [(a, b) for a, b in rows if a != b]
    for r in found:
        assert r.community == min(members[r.community]) and r.accounts == len(members[r.community])
        volume = sum((a in members[r.community]) + (b in members[r.community]) for a, b in ends)
        inside = 2 * sum(a in members[r.community] and b in members[r.community] for a, b in ends)
        assert r.inside_share == pytest.approx(inside / volume)
        assert r.modularity == pytest.approx(inside / 2 / len(ends) - (volume / 2 / len(ends)) ** 2)


def test_no_postings_give_no_communities(spark):
    assert account_communities(trading_pairs(spark.createDataFrame([], FT_POSTING_F.schema), START, END)).isEmpty()
