"""Counts of exceeded thresholds against a comparison of every pair."""

import random

import pytest

from emberline.plans import backtests


@pytest.mark.parametrize("list_size", [backtests.LIST_SIZE, 3])
def test_counts_equal_comparing_every_pair(spark, monkeypatch, list_size):
    monkeypatch.setattr(backtests, "LIST_SIZE", list_size)
    draw = random.Random(2)
    candidates = [0.4, 1.0, 1.001, 1.1, 1.1, 4.0, 1e9, -2.0]
    rows = [(draw.choice("abc"), draw.choice([None, *candidates, draw.uniform(0, 5)])) for _ in range(500)] + [("quiet", None)]
    found = backtests.exceeded(spark.createDataFrame(rows, "key string, ratio double"), "key", "ratio",
                               spark.createDataFrame([(c,) for c in candidates], "threshold double"))
    got = {(r.key, r.threshold): r.n_alerts for r in found.collect()}
    assert got == {(k, t): sum(key == k and x is not None and x > t for key, x in rows)
                   for k in ("a", "b", "c", "quiet") for t in set(candidates)}
