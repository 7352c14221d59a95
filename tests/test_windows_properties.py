"""Property checks: on any small table, skew-safe scans equal plain windows for any chunk count."""

from __future__ import annotations

from statistics import median

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeloom.operators.windows import median_before, ordered_scan, rolling_range, rolling_rows

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
        st.one_of(st.none(), st.integers(min_value=-100, max_value=100)),
    ),
    min_size=1,
    max_size=60,
)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunks=st.integers(min_value=1, max_value=9))
def test_scan_equals_window(spark, rows, chunks):
    df = spark.createDataFrame([(g, v, x, i) for i, (g, v, x) in enumerate(rows)], "g string, v int, x int, k int")
    order = [F.col("v").asc_nulls_last(), F.col("k").desc()]
    got = ordered_scan(df, ["g"], order, sums={"s": "x"}, previous={"p": "x"}, following={"f": "k"},
                       known={"l": "x"}, chunks=chunks)
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.select(
        "k", F.row_number().over(w).alias("row_number"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.lag("x").over(w).alias("p"), F.lead("k").over(w).alias("f"),
        F.last("x", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("l"),
    )
    cols = ["k", "row_number", "s", "p", "f", "l"]
    assert _sorted(got.select(*cols).collect()) == _sorted(expected.select(*cols).collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, below=st.integers(0, 3), above=st.integers(0, 3), chunks=st.integers(1, 5))
def test_rolling_range_equals_range_frame(spark, rows, below, above, chunks):
    df = spark.createDataFrame([(g, v, x, i) for i, (g, v, x) in enumerate(rows)], "g string, v int, x int, k int")
    got = rolling_range(df, ["g"], "v", below, above, value="x", count_name="c", sum_name="s", chunks=chunks)
    w = Window.partitionBy("g").orderBy("v").rangeBetween(-below, above)
    expected = df.select("k", F.count(F.lit(1)).over(w).alias("c"), F.sum("x").over(w).alias("s"))
    assert _sorted(got.select("k", "c", "s").collect()) == _sorted(expected.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, start=st.integers(-7, 2), length=st.integers(0, 5), chunks=st.integers(1, 9))
def test_rolling_rows_equal_rows_frame(spark, rows, start, length, chunks):
    df = spark.createDataFrame([(g, x, i) for i, (g, _, x) in enumerate(rows)], "g string, x int, k int")
    got = rolling_rows(df, ["g"], [F.col("k").asc()], "x", start, start + length, chunks=chunks)
    w = Window.partitionBy("g").orderBy("k").rowsBetween(start, start + length)
    expected = df.select("k", F.sum("x").over(w), F.count("x").over(w))
    assert _sorted(got.select("k", "rolling_sum", "rolling_count").collect()) == _sorted(expected.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, size=st.integers(1, 12), chunks=st.integers(1, 9))
def test_median_before_equals_sorting_each_frame(spark, rows, size, chunks):
    df = spark.createDataFrame([(g, x, i) for i, (g, _, x) in enumerate(rows)], "g string, x int, k int")
    got = median_before(df, ["g"], [F.col("k").asc()], "x", size, chunks=chunks)
    expected = []
    for k, (g, _, _) in enumerate(rows):
        frame = [x for h, _, x in rows[:k] if h == g][-size:]
        values = [x for x in frame if x is not None]
        expected.append((k, median(values) if values else None, len(frame)))
    assert sorted(map(tuple, got.select("k", "median", "earlier_rows").collect())) == expected
