"""Layout laws: placement, balance, sortedness and bounds, checked against brute force."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tradeloom.operators import layout
from tradeloom.plans import layouts


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def hot_rows(spark):
    """A third of the rows on one key, a NULL key and a long tail."""
    rng = random.Random(3)
    rows = [(f"id{i}", "HOT" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rng.randrange(500)}")) for i in range(9000)]
    return spark.createDataFrame(rows, "id string, key string")


def test_hash_partition_places_keys_together(sf, spark):
    placed = layouts.hash_partition_contracts(spark, sf)
    assert placed.rdd.getNumPartitions() == 200
    assert placed.where(F.col("partition") != F.spark_partition_id()).count() == 0
    assert placed.groupBy("counterparty_id_1").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0
    assert placed.count() == spark.read.parquet(f"{sf}/contracts.parquet").count()


def test_range_partition_laws(sf, spark):
    placed = layouts.range_partition_contracts(spark, sf)
    n = placed.count()
    stats = placed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("c"), F.min("notional_amount").alias("lo"), F.max("notional_amount").alias("hi"),
        F.sum(F.when(F.col("notional_amount").isNull(), 1).otherwise(0)).alias("nulls"),
    ).orderBy("partition").collect()
    assert all(r.c <= 2 * n / 64 for r in stats)
    assert all(r.nulls == 0 for r in stats if r.partition != 0)
    his = [r for r in stats if r.hi is not None]
    assert all(a.hi < b.lo for a, b in zip(his, his[1:]))
    ordered = placed.withColumn("pid", F.spark_partition_id()).rdd.mapPartitions(
        lambda it: [all(a is None or b is None or a <= b for a, b in zip(*(lambda v: (v, v[1:]))([r.notional_amount for r in it])))]
    ).collect()
    assert all(ordered)


def test_partition_by_bounds(sf, spark):
    bounds = [10_000_000.0, 25_000_000.0, 50_000_000.0, 75_000_000.0]
    placed = layouts.partition_by_bounds(spark, sf, bounds)
    assert placed.where(F.col("partition") != F.spark_partition_id()).count() == 0
    for r in placed.select("notional_amount", "partition").collect():
        a = r.notional_amount
        assert r.partition == (0 if a is None else sum(1 for b in bounds if a > b))


def test_bucket_edges(spark):
    # made-up amounts on and around the bounds, plus a negative and a NULL
    df = spark.createDataFrame([(v,) for v in [None, -1.0, 10.0, 10.5, 20.0, 20.5]], "a double")
    got = [r.p for r in df.select(layout.bucket_by_bounds("a", [10.0, 20.0]).alias("p")).collect()]
    assert got == [0, 0, 0, 1, 1, 2]


def test_set_parallelism_exact_partitions(sf, spark):
    df = layouts.set_parallelism(spark, sf, 16)
    sizes = df.withColumn("p", F.spark_partition_id()).groupBy("p").count().collect()
    assert df.rdd.getNumPartitions() == 16 and len(sizes) == 16


def test_partition_profile_laws(sf, spark):
    prof = layouts.partition_profile(spark, sf).collect()
    c = spark.read.parquet(f"{sf}/contracts.parquet")
    assert sum(r.rows for r in prof) == c.count()
    assert sum(r.distinct_keys for r in prof) == c.select("counterparty_id_1").distinct().count()
    top = c.groupBy("counterparty_id_1").count().orderBy(F.desc("count")).first()
    assert max(r.rows for r in prof) >= top["count"]


def test_spread_hot_keys_laws(hot_rows):
    n = 20
    placed = layout.spread_hot_keys(hot_rows, "key", n, salt_from="id")
    total = hot_rows.count()
    assert placed.count() == total
    assert placed.where(F.col("partition") != F.spark_partition_id()).count() == 0
    per_key = placed.groupBy("key").agg(F.count(F.lit(1)).alias("r"), F.count_distinct("partition").alias("parts")).collect()
    for r in per_key:
        if r.r * n > total:
            assert r.parts >= min(n, math.ceil(r.r * n / total))
        else:
            assert r.parts == 1
    per_slot = placed.groupBy("key", "partition").count().agg(F.max("count")).first()[0]
    assert per_slot <= 2 * total / n


def test_equal_depth_bounds_brute_force(spark):
    rng = random.Random(11)
    # made-up values with ties and NULLs
    values = [rng.choice([None, 1.0, 2.0, 2.0, 3.5]) if i % 5 == 0 else float(rng.randrange(1000)) for i in range(2001)]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = {r.bound_no: (r.upper_bound, r.rows_at_or_below) for r in layout.equal_depth_bounds(df, "a", 4, chunks=5).collect()}
    present = sorted(v for v in values if v is not None)
    n = len(present)
    for j in range(1, 4):
        v = min(x for x in present if sum(1 for y in present if y <= x) * 4 >= j * n)
        assert got[j] == (v, sum(1 for y in present if y <= v))


def test_hot_key_layout_comparison(sf, spark):
    rows = {r.layout: r for r in layouts.hot_key_layout_comparison(spark, sf).collect()}
    c = spark.read.parquet(f"{sf}/contracts.parquet")
    total = c.count()
    hottest = c.groupBy("counterparty_id_1").count().agg(F.max("count")).first()[0]
    assert set(rows) == {"hash", "spread"}
    assert rows["hash"].max_rows >= hottest
    assert rows["spread"].max_rows < rows["hash"].max_rows
    for r in rows.values():
        assert abs(r.mean_rows * r.partitions - total) < 1e-6 * total
        assert abs(r.max_share - r.max_rows / total) < 1e-12


def test_sql_murmur3_matches_spark_hash(spark):
    import duckdb

    # made-up strings: every tail length, multi-byte letters, an empty string and a long name
    words = ["", "a", "ab", "abc", "abcd", "abcde", "Łąkowa Bank", "Crédit Mutuel", "ééé", "日本", "x" * 251]
    con = duckdb.connect()
    con.execute("CREATE TABLE w (k VARCHAR)")
    con.executemany("INSERT INTO w VALUES (?)", [(w,) for w in words])
    got = dict(con.execute("WITH " + layouts.murmur3_ctes("t", "SELECT DISTINCT k FROM w") + " SELECT k, hs FROM t_hashed").fetchall())
    expected = {r[0]: r[1] for r in spark.createDataFrame([(w,) for w in words], "k string").select("k", F.hash("k")).collect()}
    assert got == expected
