"""Generated columns: rates, bounds, layouts, uniqueness and independence of task count."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tradeloom.functions.draws import draw_bits, draw_int
from tradeloom.functions.generate import Choices, weighted_choices, with_choice, with_weighted_choice
from tradeloom.plans import generation
from tradeloom.plans.generation import ContractVocabulary, contract_rows
from tradeloom.sources.tables import generate_table

N = 100_000
ANCHOR = dt.date(2026, 6, 30)


def within_five_se(count: int, n: int, p: float) -> bool:
    return abs(count / n - p) <= 5 * math.sqrt(p * (1 - p) / n)


@pytest.fixture(scope="module")
def vocab(spark):
    return ContractVocabulary.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def contracts(spark, vocab):
    return contract_rows(spark, N, vocab, seed=42, anchor=ANCHOR).cache()


def test_draws_do_not_depend_on_task_count(spark):
    one = generate_table(spark, 5000, 0, 1).select("row_number", draw_bits(42, "t", "row_number").alias("h"))
    many = generate_table(spark, 5000, 0, 13).select("row_number", draw_bits(42, "t", "row_number").alias("h"))
    assert sorted(one.collect()) == sorted(many.collect())


def test_draw_int_bounds_and_uniformity(spark):
    df = generate_table(spark, N).select(draw_int(1, "d", 1, 6, "row_number").alias("x"))
    counts = {r.x: r["count"] for r in df.groupBy("x").count().collect()}
    assert set(counts) == set(range(1, 7))
    assert all(within_five_se(c, N, 1 / 6) for c in counts.values())


def test_contract_rows_are_reproducible_across_splits(spark, vocab):
    whole = contract_rows(spark, 3000, vocab, seed=7, anchor=ANCHOR, start=0, partitions=3)
    parts = contract_rows(spark, 1000, vocab, seed=7, anchor=ANCHOR, start=0, partitions=5).unionByName(
        contract_rows(spark, 2000, vocab, seed=7, anchor=ANCHOR, start=1000, partitions=2)
    )
    assert sorted(whole.collect()) == sorted(parts.collect())


def test_ids_unique_and_in_uuid_layout(contracts):
    assert contracts.select("id").distinct().count() == N
    pattern = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    assert contracts.where(~F.col("id").rlike(pattern)).count() == 0


def test_no_nulls(contracts):
    for c in contracts.columns:
        assert contracts.where(F.col(c).isNull()).count() == 0, c


def test_trade_id_rates_and_format(contracts):
    blank = contracts.where(F.col("trade_id") == "").count()
    assert within_five_se(blank, N, 0.4)
    numbers = contracts.where(F.col("trade_id") != "").select(
        F.regexp_extract("trade_id", r"^trade_([1-9][0-9]*)$", 1).cast("bigint").alias("n")
    )
    lo, hi = numbers.agg(F.min("n"), F.max("n")).first()
    assert 100_000 <= lo and hi <= 10_000_000
    assert numbers.where(F.col("n").isNull()).count() == 0


def test_counterparty_rates_and_fixed_attributes(contracts, vocab):
    pool = vocab.pool.table.collect()
    names = [p.name for p in pool]
    sectors = [r.value for r in vocab.sectors.table.collect()]
    for side in (1, 2):
        pooled = contracts.where(F.col(f"counterparty_id_{side}").isin(names))
        assert within_five_se(pooled.count(), N, 0.7)
        per_name = pooled.groupBy(f"counterparty_id_{side}").agg(
            F.count(F.lit(1)).alias("c"),
            F.count_distinct(f"counterparty_sector_{side}", f"counterparty_jurisdiction_{side}").alias("attrs"),
        ).collect()
        assert len(per_name) == 20
        assert all(r.attrs == 1 and within_five_se(r.c, N, 0.035) for r in per_name)
        expected = {p.name: (p.sector, p.jurisdiction) for p in pool}
        got = pooled.select(f"counterparty_id_{side}", f"counterparty_sector_{side}",
                            f"counterparty_jurisdiction_{side}").distinct().collect()
        assert all(expected[r[0]] == (r[1], r[2]) for r in got)
        tail = contracts.where(~F.col(f"counterparty_id_{side}").isin(names))
        assert tail.where(~F.col(f"counterparty_id_{side}").rlike("^[a-z]{4}$")).count() == 0
        assert tail.where(~F.col(f"counterparty_sector_{side}").isin(sectors)).count() == 0


def test_columns_bind_by_name(contracts, vocab):
    """Side 2's name column holds names, never sectors (the by-position mix-up)."""
    sectors, jurisdictions = vocab.sectors.table, vocab.jurisdictions.table
    assert contracts.join(sectors, contracts["counterparty_id_2"] == sectors["value"]).count() == 0
    misfiled = contracts["counterparty_jurisdiction_2"] == jurisdictions["value"]
    assert contracts.join(jurisdictions, misfiled, "left_anti").count() == 0


def test_currency_rates(contracts):
    counts = {r.notional_currency: r["count"] for r in contracts.groupBy("notional_currency").count().collect()}
    assert len(counts) == 11
    for code, c in counts.items():
        p = 0.3 if code in ("EUR", "GBP", "USD") else 0.0125
        assert within_five_se(c, N, p), code


def test_amount_bounds_and_mean(contracts):
    lo, hi, mean = contracts.agg(F.min("notional_amount"), F.max("notional_amount"), F.avg("notional_amount")).first()
    assert 0 <= lo and hi <= 100_000_001
    sd = 100_000_001 / math.sqrt(12)
    assert abs(mean - 50_000_000.5) <= 5 * sd / math.sqrt(N)


def test_timestamps_in_office_hours_and_window(contracts):
    stats = contracts.select(
        F.to_date("reporting_timestamp").alias("d"),
        F.hour("reporting_timestamp").alias("h"),
        (F.unix_micros("reporting_timestamp") % 1_000_000).alias("frac"),
        "execution_date",
    ).agg(F.min("d"), F.max("d"), F.min("h"), F.max("h"), F.max("frac"), F.min("execution_date"),
          F.max("execution_date"), F.count_distinct("d"), F.count_distinct("execution_date")).first()
    assert stats[0] == ANCHOR - dt.timedelta(days=100) and stats[1] == ANCHOR + dt.timedelta(days=99)
    assert stats[2] == 8 and stats[3] == 15 and stats[4] == 0
    assert stats[5] == ANCHOR - dt.timedelta(days=100) and stats[6] == ANCHOR + dt.timedelta(days=99)
    assert stats[7] == 200 and stats[8] == 200


def test_report_date_independent_of_execution_date(contracts):
    early = contracts.where(F.to_date("reporting_timestamp") < F.col("execution_date")).count()
    assert within_five_se(early, N, 0.4975)


def test_orders_keyed_columns(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    orders = spark.read.parquet(f"{sf}/orders.parquet").count()
    ids = generation.add_unique_id(spark, sf)
    assert ids.count() == orders and ids.select("id").distinct().count() == orders
    tokens = generation.add_random_token(spark, sf)
    assert tokens.where(~F.col("token").rlike("^[a-z]{4}$")).count() == 0
    days = generation.add_random_date(spark, sf)
    lo, hi = days.agg(F.min("day"), F.max("day")).first()
    assert lo >= ANCHOR - dt.timedelta(days=100) and hi <= ANCHOR + dt.timedelta(days=99)
    ts = generation.add_business_timestamp(spark, sf).agg(F.min(F.hour("ts")), F.max(F.hour("ts"))).first()
    assert ts[0] >= 8 and ts[1] <= 15


def test_entity_pool_depends_on_name_only(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = generation.build_entity_pool(spark, sf, seed=5)
    b = generation.build_entity_pool(spark, sf, seed=5).repartition(7).orderBy(F.desc("name"))
    assert sorted(a.collect()) == sorted(b.collect())
    c = generation.build_entity_pool(spark, sf, seed=6)
    assert sorted(a.collect()) != sorted(c.collect())


def test_vocabularies_of_any_size(spark):
    values = spark.range(10_001).select(F.concat(F.lit("v"), "id").alias("value"), F.lit(1.0).alias("weight"))
    keys = generate_table(spark, N, column="k")
    drawn = with_choice(keys, "v", "k", 3, Choices.of(values.select("value")))
    drawn = with_weighted_choice(drawn, "w", "k", 3, weighted_choices(values))
    rows, v, w, nulls = drawn.agg(
        F.count("*"), F.count_distinct("v"), F.count_distinct("w"), F.count_if(F.isnull("v") | F.isnull("w"))
    ).first()
    assert (rows, nulls) == (N, 0)
    assert min(v, w) > 9_900  # 10 draws a value leave out fewer than one in 20,000


def test_weights_are_kept(spark):
    # made-up weights: one value spans several cells, others share a cell, one is never drawn
    weights = {"a": 7.0, "b": 0.5, "c": 0.5, "d": 2.0, "e": 0.0}
    table = spark.createDataFrame(list(weights.items()), "value string, weight double")
    drawn = with_weighted_choice(generate_table(spark, N, column="k"), "v", "k", 9, weighted_choices(table))
    counts = {r.v: r["count"] for r in drawn.groupBy("v").count().collect()}
    assert sum(counts.values()) == N and "e" not in counts
    assert all(within_five_se(counts[v], N, w / 10) for v, w in weights.items() if w)


def test_generate_contracts_continues_from_a_row(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    whole = generation.generate_contracts(spark, sf, rows=50)
    tail = generation.generate_contracts(spark, sf, rows=20, first_row=30)
    assert (whole.count(), tail.count()) == (50, 20) and tail.exceptAll(whole).count() == 0
