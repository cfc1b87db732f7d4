"""Salted joins give the same rows as plain joins, hot keys included."""

from daybook.functions import sizing
from daybook.functions.skew import hot_keys, salted_join
from tests.compare import spark_rows


def test_salted_join_equals_plain_join(spark, monkeypatch):
    # Made-up rows: key 1 is hot (most rows), key 2 and 3 are ordinary, 4 has no partner.
    big = spark.createDataFrame(
        [(1, i) for i in range(200)] + [(2, 1), (2, 1), (3, 5), (4, 7), (None, 9)], "k bigint, v bigint"
    )
    other = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], "k bigint, w string")
    monkeypatch.setattr(sizing, "has_at_most", lambda df: False)
    # One of 8 tasks would take 26 of the 205 rows.
    assert {tuple(r) for r in hot_keys(big, ["k"]).collect()} == {(1, 8)}
    for how in ("left", "inner"):
        got = salted_join(big, other, ["k"], how)
        assert spark_rows(got.select("k", "v", "w")) == spark_rows(big.join(other, ["k"], how).select("k", "v", "w"))
