"""Stops, restarts and changed inputs must not lose, repeat or hide rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tradeloom.operators.windows import ordered_scan
from tradeloom.plans import contract_reports
from tradeloom.session import scratch_database, scratch_path
from tradeloom.sources.catalog import drop_dataset
from tradeloom.streaming import contracts_stream as cs


@pytest.fixture(scope="module")
def sf():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_a_replaced_input_shows_in_the_next_scan(spark):
    path = scratch_path(spark, "t-replaced")
    for n in (3, 7):
        spark.range(n).select(F.lit("g").alias("g"), "id").coalesce(1).write.mode("overwrite").parquet(path)
        rows = ordered_scan(spark.read.parquet(path), ["g"], [F.col("id")], sums={"total": "id"}).collect()
        assert sorted((r.row_number, r.total) for r in rows) == [(i + 1, i * (i + 1) // 2) for i in range(n)]


def test_a_temporary_view_does_not_keep_an_empty_database(spark):
    db, _ = scratch_database(spark, "t_view")
    spark.range(1).createOrReplaceTempView("t_some_view")
    try:
        assert drop_dataset(spark, db, ["contracts"])[-1] == (db, "database", True, False)
    finally:
        spark.catalog.dropTempView("t_some_view")


def test_streams_read_a_table_of_part_files(spark, sf, tmp_path):
    source = spark.read.parquet(f"{sf}/contracts.parquet")
    source.repartition(3).write.parquet(f"{tmp_path}/contracts.parquet")
    assert cs.stream_contracts_to_table(spark, str(tmp_path)).count() == source.count()
    assert cs.streaming_dedupe_contracts(spark, str(tmp_path)).count() == source.select("id").distinct().count()


def test_a_partial_attempt_to_publish_totals_is_ignored(spark, sf):
    out = scratch_path(spark, "t-totals")
    cs.maintain_totals(
        cs.currency_day_totals(cs.contract_file_stream(spark, sf)), out, scratch_path(spark, "t-totals-checkpoint")
    ).awaitTermination()
    whole = cs.latest_totals(spark, out)
    whole.limit(1).write.parquet(f"{out}/epoch=0/attempt=0")
    whole.limit(1).write.parquet(f"{out}/epoch=9/attempt=0")
    assert cs.latest_totals(spark, out).count() == whole.count() > 1


def test_a_sample_does_not_depend_on_the_split_size(spark, sf):
    found, before = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted(r.id for r in contract_reports.sample_contracts(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]
