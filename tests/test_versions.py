"""Differences between table versions, against comparing all rows."""

from __future__ import annotations

import random

from tradeloom.operators.versions import compare_versions, only_differing_ranges


def test_differences_turn_the_old_version_into_the_new(spark):
    rng = random.Random(3)
    old = {i: [rng.choice([None, "", "a", "A", "a "]), rng.choice([None, "", "b"])] for i in range(2000)}
    new = {i: list(v) for i, v in old.items() if i % 97}
    for i in range(0, 2000, 31):
        if i in new:
            new[i] = rng.choice([new[i][::-1], ["c", new[i][1]], new[i]])
    new |= {5000 + i: ["x", None] for i in range(5)}
    before, after = (spark.createDataFrame([(i, *v) for i, v in rows.items()], "id long, a string, b string") for rows in (old, new))
    expected = [(i, "removed", None, None, None) for i in old if i not in new] + [(i, "added", None, None, None) for i in new if i not in old]
    expected += [(i, "changed", c, old[i][n], new[i][n]) for i in new if i in old for n, c in enumerate("ab") if old[i][n] != new[i][n]]
    assert sorted(map(tuple, compare_versions(before, after, "id").collect()), key=str) == sorted(expected, key=str)
    assert compare_versions(before, before, "id").count() == 0
    assert compare_versions(before.limit(0), after.limit(0), "id").count() == 0
    # only ranges with a difference go on, here hardly more than the rows that differ
    assert only_differing_ranges(before, after, "id")[0].count() < 2 * len({r[0] for r in expected})


def test_versions_that_differ_everywhere_are_not_shuffled_to_find_ranges(spark, capsys):
    before = spark.range(500).selectExpr("id", "'a' AS a")
    after = before.selectExpr("id", "'b' AS a")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to every task
    try:
        for version in only_differing_ranges(before, after, "id"):
            version.explain()
            assert "SortMergeJoin" not in capsys.readouterr().out
            assert version.count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
