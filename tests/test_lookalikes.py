"""Lookalike contracts are new and valid, and as skewed as the contracts that they are learned from."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from tradeloom.plans.lookalikes import (
    generate_lookalike_contracts,
    learn_patterns,
    write_lookalikes,
)
from tradeloom.session import scratch_database

SAME = ["counterparty_id_1", "counterparty_id_2", "notional_amount", "reporting_timestamp"]
TRAITS = [
    ["counterparty_id_1"], ["counterparty_id_2"], ["counterparty_sector_1"], ["counterparty_sector_2"],
    ["counterparty_jurisdiction_1"], ["counterparty_jurisdiction_2"], ["notional_currency"],
    ["counterparty_id_1", "notional_currency"], ["reported"], ["executed"], ["no_trade_id"], ["quarter"],
]


def shares(contracts, quartiles):
    """Share of rows per trait and value."""
    quarter = sum((F.col("notional_amount") > F.get("q", F.lit(i))).cast("int") for i in range(3))
    marked = contracts.join(quartiles, "notional_currency").select(
        "*", F.date_format("reporting_timestamp", "yyyy-MM").alias("reported"), F.date_format("execution_date", "yyyy-MM").alias("executed"),
        F.col("trade_id").isNull().alias("no_trade_id"), quarter.alias("quarter"),
    ).cache()
    n = marked.count()
    found = {(tuple(t), *r[:-1]): r["count"] / n for t in TRAITS for r in marked.groupBy(*t).count().collect()}
    marked.unpersist()
    return found, n


def test_rows_that_repeat_the_source_are_drawn_anew(spark):
    """With two parties, one amount and one hour, many draws hit contracts of the source."""
    source = spark.range(500).selectExpr(
        "uuid() id", "string(null) trade_id", "'a' counterparty_id_1", "'b' counterparty_id_2", "'DE' counterparty_jurisdiction_1",
        "'FR' counterparty_jurisdiction_2", "'x' counterparty_sector_1", "'y' counterparty_sector_2", "'EUR' notional_currency",
        "float(5) notional_amount", "timestamp_seconds(1767254400 + id) reporting_timestamp", "date'2026-01-01' execution_date",
    ).checkpoint()
    banks = spark.createDataFrame([], "name string, sector string, jurisdiction string")
    patterns = learn_patterns(source).checkpoint()
    runs = []
    for tasks in ("3", "8"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        made = write_lookalikes(source, patterns, banks, 100, scratch_database(spark, "lookalikes")[0])
        runs.append(sorted(map(tuple, made.collect()), key=str))
        spark.conf.set("spark.sql.shuffle.partitions", before)
        assert made.count() == 100 and made.join(source, SAME, "left_semi").isEmpty()
    assert runs[0] == runs[1]
