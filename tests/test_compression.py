"""Compressed contracts keep every balance, with the fewest and smallest obligations."""

from __future__ import annotations

import os
import random
from collections import Counter

from tradeloom.operators.netting import balances, settle
from tradeloom.plans.contract_compression import compress_contracts


def check(before, after):
    """``before`` and ``after``: (currency, who owes, who is owed, amount)."""
    totals = []
    for rows in (before, after):
        total = Counter()
        for currency, owes, owed, amount in rows:
            total[currency, owes] -= amount
            total[currency, owed] += amount
        totals.append({k: v for k, v in total.items() if v})
    assert totals[0] == totals[1]
    assert all(amount > 0 for *_, amount in after)
    assert not {(c, owes) for c, owes, _, _ in after} & {(c, owed) for c, _, owed, _ in after}
    for currency in {c for c, *_ in before}:
        parties = sum(c == currency for c, _ in totals[1])
        assert sum(c == currency for c, *_ in after) < max(parties, 1)


def test_settling_keeps_balances(spark):
    rng = random.Random(7)
    names = ["hot", *"abcdefghijk"]
    rows = [(rng.choice(["EUR", "USD"]), rng.choice(["hot", rng.choice(names)]), rng.choice(names), rng.choice([0, 1, 1, 2, 50]))
            for _ in range(300)]
    rows += [("GBP", "a", "b", 5), ("GBP", "b", "c", 5), ("GBP", "c", "a", 5), ("CHF", "a", "a", 9)]
    owed = spark.createDataFrame(rows, "c string, x string, y string, v long")
    for chunks in (1, 5):
        got = settle(balances(owed, ["c"], "x", "y", "v"), ["c"], "x", "y", "v", chunks)
        assert got.columns == ["c", "x", "y", "v"]
        check(rows, [tuple(r) for r in got.collect()])
    assert settle(balances(owed.limit(0), ["c"], "x", "y", "v"), ["c"], "x", "y", "v").count() == 0
