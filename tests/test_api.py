"""The column-generator functions and table helpers used directly as a library."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tradeloom.functions import generate as g
from tradeloom.operators.layout import set_parallelism
from tradeloom.session import scratch_database
from tradeloom.sources.tables import append_table, generate_table, scan_table

ANCHOR = dt.date(2026, 6, 30)


def test_with_functions_add_typed_columns(spark):
    df = generate_table(spark, 2000, column="k")

    def choices(rows, schema="value string"):
        return g.Choices.of(spark.createDataFrame(rows, schema))

    banks = [("Alpha Bank", "Telecom", "DE"), ("Beta Bank", "Utilities", "PL")]
    pool = choices(banks, "name string, sector string, jurisdiction string")
    letters, sectors, places = choices([("a",), ("b",), ("c",)]), choices([("s1",)]), choices([("j1",)])
    weights = [("x", 0.9), ("y", 0.05), ("z", 0.05)]
    tiers = g.weighted_choices(spark.createDataFrame(weights, "value string, weight double"))
    out = (
        df.transform(lambda d: g.with_unique_id(d, "id", "k", 1))
        .transform(lambda d: g.with_sparse_key(d, "trade", "k", 1))
        .transform(lambda d: g.with_random_string(d, "token", "k", 1, length=6))
        .transform(lambda d: g.with_choice(d, "sector", "k", 1, letters))
        .transform(lambda d: g.with_weighted_choice(d, "tier", "k", 1, tiers))
        .transform(lambda d: g.with_amount(d, "amount", "k", 1, 10, 20, "double"))
        .transform(lambda d: g.with_random_date(d, "day", "k", 1, ANCHOR, 5, 5))
        .transform(lambda d: g.with_business_timestamp(d, "ts", "k", 1, ANCHOR))
        .transform(lambda d: g.with_entity(d, "party", "k", 1, pool, sectors, places, tail_rate=0.5))
    )
    types = dict(out.dtypes)
    assert types["id"] == "string" and types["amount"] == "double" and types["day"] == "date"
    assert types["ts"] == "timestamp" and types["party_sector"] == "string"
    stats = out.agg(
        F.count_distinct("id"), F.min("amount"), F.max("amount"), F.min("day"), F.max("day"),
        F.max(F.length("token")), F.sum(F.when(F.col("tier") == "x", 1).otherwise(0)),
    ).first()
    assert stats[0] == 2000 and 10 <= stats[1] and stats[2] < 21
    assert stats[3] == ANCHOR - dt.timedelta(days=5) and stats[4] == ANCHOR + dt.timedelta(days=4)
    assert stats[5] == 6 and 1700 < stats[6] < 1900
    pooled = out.where(F.col("party").isin("Alpha Bank", "Beta Bank"))
    assert pooled.where((F.col("party") == "Alpha Bank") & (F.col("party_sector") != "Telecom")).count() == 0
    assert out.where(~F.col("party").isin("Alpha Bank", "Beta Bank")).where(F.col("party_sector") != "s1").count() == 0


def test_scan_table_projects_and_filters(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    db, _ = scratch_database(spark, "t_scan")
    append_table(spark.read.parquet(f"{sf}/contracts.parquet"), db, "c")
    df = scan_table(spark, db, "c", ["id", "notional_amount"], F.col("notional_currency") == "EUR")
    assert df.columns == ["id", "notional_amount"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "notional_currency" in plan
    expected = spark.read.parquet(f"{sf}/contracts.parquet").where(F.col("notional_currency") == "EUR").count()
    assert df.count() == expected


def test_set_parallelism_without_shuffle_only_lowers(spark):
    df = generate_table(spark, 1000, partitions=12)
    assert set_parallelism(df, 4, shuffle=False).rdd.getNumPartitions() == 4
    assert set_parallelism(df, 30, shuffle=False).rdd.getNumPartitions() == 12
    assert set_parallelism(df, 30).rdd.getNumPartitions() == 30
