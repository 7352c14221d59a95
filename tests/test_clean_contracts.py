"""Clean contracts, parties, repeated loads and the inventory, on a few rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from test_quality import contract
from tradeloom.plans.contract_reports import repeated_stretches, sizing_plan
from tradeloom.schemas import CONTRACTS_SCHEMA


@pytest.fixture(scope="module")
def vocab(spark):
    rows = [("sector", "Telecom"), ("sector", "Utilities"), ("jurisdiction", "DE"), ("jurisdiction", "PL"), ("currency", "EUR")]
    return spark.createDataFrame(rows, "kind string, value string")


@pytest.fixture(scope="module")
def banks(spark):
    return spark.createDataFrame([("Alpha Bank", "Utilities", "PL")], "name string, sector string, jurisdiction string")


def dealt(spark, *pairs, **columns):
    """Made-up contracts between pairs of parties, each with an id of its own."""
    rows = [contract(id=f"id{i}", counterparty_id_1=a, counterparty_id_2=b, **columns) for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, CONTRACTS_SCHEMA)


def test_repeated_stretches(spark):
    def made_up_id(time: int, tail: int = 0) -> str:
        digits = f"{time:015x}"
        return f"{digits[7:]}-{digits[3:7]}-1{digits[:3]}-8000-{tail:012x}"

    # Unix time 0 is the first id; times 2 and 5 occur once and end the stretches.
    start = 0x1B21DD213814000
    stored = {0: 2, 1: 3, 2: 1, 3: 2, 5: 1}
    ids = [(made_up_id(start + 10 * t),) for t, n in stored.items() for _ in range(n)] + [("no id",), (None,)]
    rows = repeated_stretches(spark.createDataFrame(ids, "id string"), chunks=3).orderBy("first_created").collect()
    assert [(r.first_id, r.last_id, r.contracts, r.extra_rows) for r in rows] == [
        (made_up_id(start), made_up_id(start + 10), 2, 3), (made_up_id(start + 30), made_up_id(start + 30), 1, 1)
    ]
    assert [r.us for r in repeated_stretches(spark.createDataFrame(ids, "id string")).select(
        F.unix_micros("last_created").alias("us")).orderBy("us").collect()] == [1, 3]


def test_sizing_plan(spark):
    rows = spark.range(100)  # 800 bytes
    plan = sizing_plan(rows, target_bytes=30, cores_per_executor=2, partitions_per_core=3, memory_factor=4).first()
    assert tuple(plan) == (100, 800, 27, 30, 5, 2, 10, 240)
    assert tuple(sizing_plan(rows.limit(0)).first()) == (0, 0, 1, 0, 1, 4, 4, 0)
