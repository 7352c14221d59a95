"""Party histories don't depend on how contracts are delivered; known attributes come from earlier contracts only."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from tradeloom.plans.party_attributes import PartyHistory, known_attributes, party_reports
from tradeloom.session import scratch_database


def made_up_contracts(spark, n=240):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        sides = [(rng.choice(["bank", "bank", "abcd", None]), rng.choice(["S", "T", None]), rng.choice(["PL", "DE"])) for _ in "12"]
        at = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(90))
        rows.append((f"{i:03}", at, *(x for pair in zip(*sides) for x in pair)))
    schema = "id string, reporting_timestamp timestamp, party_1 string, party_2 string, counterparty_sector_1 string, " \
             "counterparty_sector_2 string, counterparty_jurisdiction_1 string, counterparty_jurisdiction_2 string"
    return rows, spark.createDataFrame(rows, schema)


def test_history_is_the_same_for_any_deliveries(spark):
    rows, contracts = made_up_contracts(spark)
    best = {}
    for i, at, p1, p2, s1, s2, j1, j2 in rows:
        for side, party, sector, jurisdiction in ((1, p1, s1, j1), (2, p2, s2, j2)):
            if party:
                best[party, at] = max(best.get((party, at), ("",)), (i, side, sector, jurisdiction), key=lambda r: r[:2])
    runs = []
    for party, at in sorted(best):
        attributes = best[party, at][2:]
        if not runs or runs[-1][0] != party or tuple(runs[-1][1:3]) != attributes:
            if runs and runs[-1][0] == party:
                runs[-1][4] = at
            runs.append([party, *attributes, at, None])
    reports = party_reports(contracts)
    part = F.pmod(F.xxhash64("id"), F.lit(3))
    for order in ([0, 1, 2], [2, 0, 2, 1, 0]):
        history = PartyHistory(spark, scratch_database(spark, "t_history")[0])
        assert history.intervals().count() == 0
        changed = [history.apply(reports.where(part == delivery)) for delivery in order]
        assert sorted(map(list, history.intervals().collect()), key=str) == sorted(runs, key=str)
        assert changed[0] > 0 and (len(order) == 3 or changed[2] == changed[4] == 0)


def test_known_attributes_are_the_last_before(spark):
    rows, contracts = made_up_contracts(spark)
    reports = [(at, i, side, p, s, j) for i, at, p1, p2, s1, s2, j1, j2 in rows for side, p, s, j in ((1, p1, s1, j1), (2, p2, s2, j2)) if p]

    def last(party, before, column):
        values = [(r[0], r[1], r[2], r[column]) for r in reports if r[3] == party and r[0] < before and r[column] is not None]
        return max(values)[3] if values else None

    expected = [(i, *(last(p, at, c) for p in (p1, p2) for c in (4, 5))) for i, at, p1, p2, *_ in rows]
    for chunks in (1, 6):
        assert sorted(map(tuple, known_attributes(contracts, chunks).collect())) == sorted(expected)
    # Copies of a contract, as a repeated load leaves them, count once.
    assert sorted(map(tuple, known_attributes(contracts.union(contracts)).collect())) == sorted(expected)
