"""Profiles and sketches against exact brute-force answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradeloom.operators.profile import approx_distinct, approx_quantiles, column_profile, heavy_hitters, hot_values
from tradeloom.plans import contract_reports


@pytest.fixture(scope="module")
def contracts(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "contracts.parquet"))


def test_column_profile_matches_pandas(spark):
    # made-up rows: blanks, white space, NULLs and non-ASCII text
    df = spark.createDataFrame(
        [("a", 1.5), ("", None), ("  ", 2.0), (None, 2.0), ("é", -1.0), ("Z", 1.5)], "s string, x double"
    )
    prof = {r.column_name: r for r in column_profile(df).collect()}
    s, x = prof["s"], prof["x"]
    assert (s.non_null, s.nulls, s.blanks, s.distinct_values, s.min_value, s.max_value) == (5, 1, 2, 5, "", "é")
    assert (x.non_null, x.nulls, x.blanks, x.distinct_values, x.min_value, x.max_value) == (5, 1, 0, 3, "-1.0", "2.0")


def test_contract_profile_has_every_column(spark, contracts):
    prof = column_profile(contracts).collect()
    assert [r.column_name for r in prof] == contracts.columns
    n = contracts.count()
    assert all(r.non_null + r.nulls == n for r in prof)


def test_hot_values_include_null_and_blank(spark):
    # made-up key column where NULL and '' are the heavy values
    df = spark.createDataFrame([(None,)] * 30 + [("",)] * 30 + [(f"v{i}",) for i in range(40)], "k string")
    got = {(r.value, r.rows) for r in hot_values(df, ["k"], 0.05).collect()}
    assert got == {(None, 30), ("", 30)}


def test_heavy_hitters_are_exact(contracts):
    n = contracts.count()
    exact = {r.counterparty_id_1: r["count"] for r in contracts.groupBy("counterparty_id_1").count().collect()}
    got = {r.counterparty_id_1: r.estimated_rows for r in heavy_hitters(contracts, "counterparty_id_1", 0.05).collect()}
    assert got == {k: v for k, v in exact.items() if v >= 0.05 * n}


def test_approx_distinct_within_five_percent(contracts):
    exact = {r[0]: r[1] for r in contracts.groupBy("counterparty_jurisdiction_1").agg(
        F.count_distinct("counterparty_id_1")).collect()}
    for r in approx_distinct(contracts, ["counterparty_jurisdiction_1"], "counterparty_id_1").collect():
        assert abs(r.distinct_estimate - exact[r.counterparty_jurisdiction_1]) <= 0.05 * exact[r.counterparty_jurisdiction_1] + 1


def test_approx_quantile_rank_error(spark, contracts):
    d = contracts.dropDuplicates(["id"]).where(F.col("notional_amount").isNotNull())
    values = {}
    for r in d.select("notional_currency", "notional_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx_quantiles(d, ["notional_currency"], "notional_amount", [0.25, 0.5, 0.75, 0.99]).collect():
        vs = sorted(values[r.notional_currency])
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = contract_reports.sample_contracts(spark, sf)
    b = contract_reports.sample_contracts(spark, sf)
    assert sorted(a.collect()) == sorted(b.collect())
    n = spark.read.parquet(f"{sf}/contracts.parquet").count()
    assert abs(a.count() - 0.01 * n) <= 5 * (0.01 * 0.99 * n) ** 0.5


def test_contract_profile_brute_force_on_odd_rows(spark):
    import re

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = spark.read.parquet(f"{sf}/contracts.parquet")
    prof = {r.column_name: r for r in column_profile(df).collect()}
    pdf = df.toPandas()
    for f in df.schema.fields:
        col = pdf[f.name]
        values = [v for v in col.tolist() if v is not None and v == v]
        r = prof[f.name]
        assert r.non_null == len(values) and r.nulls == len(col) - len(values), f.name
        if f.dataType.typeName() == "string":
            assert r.blanks == sum(1 for v in values if re.fullmatch(r"\s*", v)), f.name
            assert r.distinct_values == len(set(values)), f.name
            by_bytes = sorted(values, key=lambda v: v.encode("utf-8"))
            assert (r.min_value, r.max_value) == (by_bytes[0], by_bytes[-1]), f.name
        else:
            assert r.blanks == 0
