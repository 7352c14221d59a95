"""Open totals, daily lists, clustering and close pairs against plain Python, with one group holding most rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from tradeloom.operators.clustering import cluster_rows, file_ranges, filter_reach
from tradeloom.operators.intervals import peak_open_total
from tradeloom.plans.notional_reports import open_lists, top_of_days, update_open_lists

START = dt.datetime(2026, 1, 1)


def test_peak_equals_summing_at_every_start(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        start = START + dt.timedelta(hours=rng.randrange(60))
        end = None if i % 50 == 0 else start + dt.timedelta(hours=rng.randrange(-1, 20))
        rows.append((rng.choice(["hot", "hot", "hot", "a", None]), start, end, rng.choice([0, 1, 5, 5, None])))
    df = spark.createDataFrame(rows, "g string, s timestamp, e timestamp, v long")
    expected = []
    for g in {r[0] for r in rows}:
        held = [(s, e, v) for h, s, e, v in rows if h == g and e and s < e and v is not None]
        totals = {t: sum(v for s, e, v in held if s <= t < e) for t, _, _ in held}
        best = max(totals.values())
        expected.append((g, best, min(t for t, total in totals.items() if total == best), len(held)))
    for chunks in (1, 7):
        got = peak_open_total(df, ["g"], "s", "e", "v", chunks=chunks).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert peak_open_total(df.limit(0), ["g"], "s", "e", "v").count() == 0


def test_daily_lists_are_the_same_when_updated_day_by_day(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        start = dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(20))
        end = start + dt.timedelta(days=rng.choice([-1, 0, 1, 3, 40, 300]))
        rows.append((f"{i:03}", rng.choice(["EUR", "EUR", "USD"]), float(rng.randrange(50)), dt.datetime.combine(start, dt.time(9)), end))
    clean = spark.createDataFrame(
        rows, "id string, notional_currency string, notional_amount float, reporting_timestamp timestamp, execution_date date")
    expected = []
    for currency in ("EUR", "USD"):
        for n in range(400):
            day = dt.date(2026, 1, 1) + dt.timedelta(days=n)
            held = sorted((-v, i) for i, c, v, s, e in rows if c == currency and s.date() <= day < e)[:3]
            expected += [(day, currency, place, i, -v) for place, (v, i) in enumerate(held, 1)]
    assert sorted(map(tuple, top_of_days(open_lists(clean, 3), 3).collect())) == sorted(expected)
    lists = open_lists(clean.limit(0), 3)
    for part in ("day(reporting_timestamp) < 5", "day(reporting_timestamp) BETWEEN 5 AND 9", "day(reporting_timestamp) > 9"):
        lists = update_open_lists(lists, clean.where(part), 3)
    assert sorted(map(tuple, top_of_days(lists, 3).collect())) == sorted(expected)


def test_clustered_files_are_even_and_skipped(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["hot", None, *map(str, range(200))]) if i % 10 else "hot", dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(90)),
             rng.choice([None, float("nan"), 0.0, rng.random()])) for i in range(6000)]
    df = spark.createDataFrame(rows, "party string, day date, amount double")
    placed = cluster_rows(df, df.columns, 27).withColumn("file", F.spark_partition_id()).checkpoint()
    assert placed.count() == 6000 and df.exceptAll(placed.drop("file")).count() == 0
    ranges = file_ranges(placed, df.columns)
    assert ranges.count() == 27 and ranges.agg(F.max("rows")).first()[0] <= math.ceil(2 * 6000 / 27)

    def sortable(value):
        return (value is not None, isinstance(value, float) and math.isnan(value), 0 if value is None or value != value else value)

    files = [[sortable(r[f"{end}_{c}"]) for c in df.columns for end in ("least", "largest")] for r in ranges.collect()]
    for i, column in enumerate(df.columns[:2]):
        keys = [(v[0], v[1], str(v[2])) for v in (sortable(r[i]) for r in rows)]
        ends = [[(v[0], v[1], str(v[2])) for v in f[2 * i : 2 * i + 2]] for f in files]
        read = sum(low <= key <= high for key in keys for low, high in ends) / len(keys) / 27
        assert math.isclose(filter_reach(placed, ranges, column).first().share_read, read) and read < 0.5


def test_clustering_keeps_copies_and_empty_tables(spark):
    same = spark.range(500).select(F.lit("x").alias("party"), F.lit(None).cast("double").alias("amount"))
    sizes = cluster_rows(same, ["party", "amount"], 5).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 5 and max(r["count"] for r in sizes) <= 200
    assert cluster_rows(same.limit(0), ["party", "amount"], 5).count() == 0
