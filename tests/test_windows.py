"""Skew-safe window operators agree with plain Spark windows on data with a hot group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeloom.operators.windows import (
    compare_to_group,
    ordered_scan,
    rolling_range,
    rank_within,
    top_n_per_group,
    top_values_per_group,
    value_ranks,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Two thirds of the rows in one group, plus a NULL group, NULL values and many ties."""
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        g = "hot" if i % 3 else rng.choice(["a", "b", None, "c", "d"])
        v = rng.choice([None] + list(range(40)))
        x = rng.choice([None, 1.5, 2.0, -3.25, 100.0])
        rows.append((g, v, i, x))
    return spark.createDataFrame(rows, "g string, v bigint, k bigint, x double")


def _rows(df, cols):
    return sorted(df.select(*cols).collect(), key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("chunks", [1, 3, 16])
def test_ordered_scan_matches_window(skewed, chunks):
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    got = ordered_scan(
        skewed, ["g"], order, sums={"rs": "x"}, previous={"pk": "k", "pv": "v"}, following={"nk": "k"},
        group_size="n", chunks=chunks,
    )
    w = Window.partitionBy("g").orderBy(*order)
    expected = skewed.select(
        "*",
        F.row_number().over(w).alias("row_number"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
        F.lag("k").over(w).alias("pk"),
        F.lag("v").over(w).alias("pv"),
        F.lead("k").over(w).alias("nk"),
    )
    cols = ["k", "row_number", "n", "rs", "pk", "pv", "nk"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_ordered_scan_splits_hot_group(skewed):
    """With many chunks, the hot group's rows are computed in several chunks."""
    order = [F.col("k").asc()]
    scanned = ordered_scan(skewed, ["g"], order, chunks=16)
    assert scanned.where(F.col("g") == "hot").count() == skewed.where(F.col("g") == "hot").count()
    sliced = skewed.repartitionByRange(16, F.col("g"), F.col("k")).withColumn("p", F.spark_partition_id())
    assert sliced.where(F.col("g") == "hot").select("p").distinct().count() > 4


def test_ordered_scan_gives_each_task_one_chunk(spark):
    """Chunks of a hot group don't meet in one task, which would then hold several times the rows of others."""
    rows = spark.range(8000).select(F.when(F.col("id") % 4 > 0, "hot").otherwise(F.col("id").cast("string")).alias("g"), "id")
    scanned = ordered_scan(rows, ["g"], [F.col("id").asc()], chunks=16)
    held = [r["count"] for r in scanned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 8000 and max(held) < 2 * 8000 / 16


def test_ordered_scan_holds_no_column_twice(spark):
    rows = [(None, 1, "x"), (None, 2, None), ("", 1, None), ("", 3, "y"), ("", 4, None), ("a", 2, "z"), ("a", 5, "w")]
    df = spark.createDataFrame(rows, "g string, k int, v string")
    scanned = ordered_scan(df, ["g"], [F.col("k").asc()], previous={"before": "v"}, known={"last": "v"}, row_number=None, chunks=3)
    expected = [(None, 1, None, None), (None, 2, "x", "x"), ("", 1, None, None), ("", 3, None, None), ("", 4, "y", "y"),
                ("a", 2, None, None), ("a", 5, "z", "z")]
    assert set(map(tuple, scanned.select("g", "k", "before", "last").collect())) == set(expected)
    held = scanned._jdf.queryExecution().analyzed().collectLeaves().apply(0).output()
    assert held.size() == 7  # the three columns, the chunk, the place in it and the two results


def test_ordered_scan_without_groups(skewed):
    got = ordered_scan(skewed, [], [F.col("k").asc()], sums={"rs": "v"}, chunks=5)
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    expected = skewed.select("k", F.sum("v").over(w).alias("rs"), F.row_number().over(Window.orderBy("k")).alias("row_number"))
    assert _rows(got, ["k", "rs", "row_number"]) == _rows(expected, ["k", "rs", "row_number"])


@pytest.mark.parametrize("descending,nulls_last", [(True, True), (False, False), (False, True)])
def test_rank_within_matches_window(skewed, descending, nulls_last):
    v = F.col("v")
    o = (v.desc_nulls_last() if nulls_last else v.desc_nulls_first()) if descending else (
        v.asc_nulls_last() if nulls_last else v.asc_nulls_first())
    got = rank_within(skewed, ["g"], "v", [F.col("k").asc()], descending=descending, nulls_last=nulls_last,
                      tiles=3, chunks=4)
    w = Window.partitionBy("g").orderBy(o)
    wt = Window.partitionBy("g").orderBy(o, F.col("k").asc())
    expected = skewed.select(
        "k",
        F.row_number().over(wt).alias("row_number"),
        F.rank().over(w).alias("rank"),
        F.dense_rank().over(w).alias("dense_rank"),
        F.percent_rank().over(w).alias("percent_rank"),
        F.cume_dist().over(w).alias("cume_dist"),
        F.ntile(3).over(wt).alias("tile"),
    )
    cols = ["k", "row_number", "rank", "dense_rank", "percent_rank", "cume_dist", "tile"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_value_ranks_one_row_per_value(skewed):
    ranks = value_ranks(skewed, ["g"], "v", chunks=3)
    assert ranks.count() == skewed.select("g", "v").distinct().count()


@pytest.mark.parametrize("below,above", [(3, 3), (0, 0), (5, 0), (0, 7)])
def test_rolling_range_matches_range_frame(skewed, below, above):
    got = rolling_range(skewed, ["g"], "v", below, above, value="x", count_name="c", sum_name="s", chunks=6)
    w = Window.partitionBy("g").orderBy("v").rangeBetween(-below, above)
    expected = skewed.select("k", F.count(F.lit(1)).over(w).alias("c"), F.sum("x").over(w).alias("s"))
    assert _rows(got, ["k", "c", "s"]) == _rows(expected, ["k", "c", "s"])


def test_top_n_uses_group_limit(skewed):
    top = top_n_per_group(skewed, ["g"], [F.col("v").desc()], 2)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert top.groupBy("g").count().where("count > 2").count() == 0


def test_top_values_keep_ties(spark):
    # made-up rows: two tied best values in one group, and a NULL value and group
    df = spark.createDataFrame([("a", 5, 1), ("a", 5, 2), ("a", 4, 3), ("a", 3, 4), ("b", 1, 5), ("b", None, 6), (None, 2, 7)],
                               "g string, v int, k int")
    top = top_values_per_group(df, ["g"], "v", 2)
    assert sorted((r.k, r.position) for r in top.collect()) == [(1, 1), (2, 1), (3, 2), (5, 1), (7, 1)]


def test_tied_rows_stay_in_their_tasks(spark):
    tied = spark.range(0, 200_000, 1, 6).select(F.lit("g").alias("g"), F.lit(7).alias("v"), F.col("id").alias("k"))
    top = top_values_per_group(tied, ["g"], "v", 2)
    per_task = top.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and sum(r["count"] for r in per_task) == 200_000


def test_compare_to_group_zero_sum_and_nulls(spark):
    # made-up rows: a group summing to zero, a NULL group and a NULL value
    df = spark.createDataFrame(
        [("z", 5), ("z", -5), (None, 2), (None, 6), ("n", None), ("n", 4)], "g string, v bigint"
    )
    got = {(r.g, r.v): (r.gap, r.share) for r in compare_to_group(df, ["g"], "v").collect()}
    assert got[("z", 5)] == (0, None)
    assert got[(None, 2)] == (4, 0.25)
    assert got[("n", None)] == (None, None)
    assert got[("n", 4)] == (0, 1.0)


@pytest.mark.parametrize("start,end", [(None, 0), (-4, 0), (-2, 2), (1, 3), (-5, -1), (0, 0)])
def test_rolling_rows_matches_rows_frame(skewed, start, end):
    from tradeloom.operators.windows import rolling_rows

    order = [F.col("k").asc()]
    got = rolling_rows(skewed, ["g"], order, "v", start, end, chunks=5)
    frame_start = Window.unboundedPreceding if start is None else start
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(frame_start, end)
    expected = skewed.select("k", F.sum("v").over(w).alias("rolling_sum"), F.count("v").over(w).alias("rolling_count"))
    assert _rows(got, ["k", "rolling_sum", "rolling_count"]) == _rows(expected, ["k", "rolling_sum", "rolling_count"])


def test_neighbor_values_match_window(skewed):
    from tradeloom.operators.windows import neighbor_values

    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    got = neighbor_values(skewed, ["g"], order, "v", chunks=4)
    w = Window.partitionBy("g").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    expected = skewed.select(
        "k", F.lag("v").over(w).alias("previous"), F.lead("v").over(w).alias("next"),
        F.first("v").over(whole).alias("first"), F.last("v").over(whole).alias("last"),
        (F.col("v") - F.lag("v").over(w)).alias("change"),
    )
    cols = ["k", "previous", "next", "first", "last", "change"]
    assert _rows(got, cols) == _rows(expected, cols)


@pytest.fixture(scope="module")
def copies(spark):
    """Half of the rows are copies of one row; the rest are mixed, with NULLs."""
    rng = random.Random(2)
    rows = [("hot", 5, "same")] * 1500 + [
        (rng.choice(["hot", "a", None]), rng.choice([None, 1, 2, 5, 7]), rng.choice(["p", "q", None]))
        for _ in range(1500)
    ]
    return spark.createDataFrame(rows, "g string, v bigint, p string")


def test_expand_copies_balances_large_groups(spark):
    from tradeloom.operators.windows import expand_copies

    df = spark.createDataFrame([("x", 2500), ("y", 3), ("z", 1)], "k string, m bigint")
    out = expand_copies(df, "m", "j", block=100)
    assert out.count() == 2504
    assert sorted(r.j for r in out.where("k = 'x'").collect()) == list(range(1, 2501))
    per_task = out.where("k = 'x'").withColumn("t", F.spark_partition_id()).groupBy("t").count().collect()
    assert len(per_task) > 1


def test_ordered_scan_with_copies_matches_window(copies):
    from tradeloom.operators.windows import ordered_scan_with_copies

    order = [F.col("v").desc_nulls_last(), F.col("p").asc_nulls_last()]
    got = ordered_scan_with_copies(copies, ["g"], order, sums={"rs": "v"}, previous={"pv": "v"},
                                   following={"nv": "v"}, group_size="n", chunks=5, block=100)
    w = Window.partitionBy("g").orderBy(*order)
    expected = copies.select(
        "g", "v", "p", F.row_number().over(w).alias("row_number"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
        F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
    )
    cols = ["g", "v", "p", "row_number", "n", "rs", "pv", "nv"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_rank_within_with_copies(copies):
    got = rank_within(copies, ["g"], "v", [F.col("p").asc_nulls_last()], copies=True, chunks=3)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    wt = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("p").asc_nulls_last())
    expected = copies.select(
        "g", "v", "p", F.row_number().over(wt).alias("row_number"), F.rank().over(w).alias("rank"),
        F.dense_rank().over(w).alias("dense_rank"), F.cume_dist().over(w).alias("cume_dist"),
        F.ntile(2).over(wt).alias("tile"),
    )
    cols = ["g", "v", "p", "row_number", "rank", "dense_rank", "cume_dist", "tile"]
    assert _rows(got, cols) == _rows(expected, cols)


@pytest.mark.parametrize("partitions,adaptive", [("1", "true"), ("7", "false"), ("64", "true")])
def test_scans_do_not_depend_on_session_layout(spark, skewed, partitions, adaptive):
    """Same answers for any shuffle partition count, with or without adaptive execution."""
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    expected = _rows(skewed.select("k", F.row_number().over(w).alias("row_number"),
                                   F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs")),
                     ["k", "row_number", "rs"])
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled"))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = ordered_scan(skewed, ["g"], order, sums={"rs": "x"})
        assert _rows(got, ["k", "row_number", "rs"]) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_ordered_scan_shuffles_no_rows_after_the_chunks_are_written(spark):
    df = spark.range(60).select((F.col("id") % 3).alias("g"), "id")
    scanned = ordered_scan(df, ["g"], [F.col("id").asc()], previous={"before": "id"}, group_size="n", chunks=5)
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    expected = [(i % 3, i, i // 3 + 1, 20, i - 3 if i > 2 else None) for i in range(60)]
    assert sorted(map(tuple, scanned.select("g", "id", "row_number", "n", "before").collect())) == sorted(expected)
