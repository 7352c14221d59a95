"""Streaming jobs: exactly-once ingestion across restarts, running totals, de-duplication."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tradeloom.schemas import CONTRACTS_SCHEMA
from tradeloom.session import scratch_database, scratch_path
from tradeloom.sources.tables import conform, qualified
from tradeloom.streaming import contracts_stream as cs


@pytest.fixture()
def landing(spark):
    """A landing folder for contract files of this test."""
    return tempfile.mkdtemp(prefix="landing-")


def _drop_file(spark, rows, folder, name):
    out = tempfile.mkdtemp(prefix="part-")
    rows.coalesce(1).write.mode("overwrite").parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(out, part), os.path.join(folder, name))


def test_ingest_survives_restart(spark, landing):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = conform(spark.read.parquet(f"{sf}/contracts.parquet"), CONTRACTS_SCHEMA)
    first, second = rows.where(F.pmod(F.xxhash64("id"), F.lit(2)) == 0), rows.where(F.pmod(F.xxhash64("id"), F.lit(2)) == 1)
    _drop_file(spark, first, landing, "contracts-1.parquet")
    db, _ = scratch_database(spark, "t_stream")
    ckpt = scratch_path(spark, "t-stream-ckpt")
    cs.ingest_to_table(cs.contract_file_stream(spark, landing), db, "c", ckpt).awaitTermination()
    cs.ingest_to_table(cs.contract_file_stream(spark, landing), db, "c", ckpt).awaitTermination()
    assert spark.table(qualified(db, "c")).count() == first.count()
    _drop_file(spark, second, landing, "contracts-2.parquet")
    cs.ingest_to_table(cs.contract_file_stream(spark, landing), db, "c", ckpt).awaitTermination()
    table = spark.table(qualified(db, "c"))
    assert table.count() == rows.count()
    assert table.exceptAll(rows).count() == 0 and rows.exceptAll(table).count() == 0


def test_dedupe_across_files_and_restarts(spark, landing):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = conform(spark.read.parquet(f"{sf}/contracts.parquet"), CONTRACTS_SCHEMA)
    _drop_file(spark, rows, landing, "contracts-1.parquet")
    db, _ = scratch_database(spark, "t_dedupe")
    ckpt = scratch_path(spark, "t-dedupe-ckpt")
    cs.dedupe_to_table(spark, cs.contract_file_stream(spark, landing), db, "c", ckpt).awaitTermination()
    _drop_file(spark, rows.limit(50), landing, "contracts-2.parquet")
    cs.dedupe_to_table(spark, cs.contract_file_stream(spark, landing), db, "c", ckpt).awaitTermination()
    table = spark.table(qualified(db, "c"))
    assert table.count() == rows.select("id").distinct().count() == table.select("id").distinct().count()


def test_totals_do_not_double_count_after_restart(spark, landing):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = conform(spark.read.parquet(f"{sf}/contracts.parquet"), CONTRACTS_SCHEMA)
    _drop_file(spark, rows, landing, "contracts-1.parquet")
    out, ckpt = scratch_path(spark, "t-totals"), scratch_path(spark, "t-totals-ckpt")
    for _ in range(2):
        cs.maintain_totals(cs.currency_day_totals(cs.contract_file_stream(spark, landing)), out, ckpt).awaitTermination()
    assert cs.latest_totals(spark, out).agg(F.sum("rows")).first()[0] == rows.count()
    _drop_file(spark, rows.limit(10), landing, "contracts-2.parquet")
    cs.maintain_totals(cs.currency_day_totals(cs.contract_file_stream(spark, landing)), out, ckpt).awaitTermination()
    assert cs.latest_totals(spark, out).agg(F.sum("rows")).first()[0] == rows.count() + 10


def test_totals_over_many_micro_batches(spark, landing):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = conform(spark.read.parquet(f"{sf}/contracts.parquet"), CONTRACTS_SCHEMA)
    for part in range(3):
        _drop_file(spark, rows.where(F.pmod(F.xxhash64("id"), F.lit(3)) == part), landing, f"contracts-{part}.parquet")
    out, ckpt = scratch_path(spark, "t-many"), scratch_path(spark, "t-many-ckpt")
    stream = cs.contract_file_stream(spark, landing, files_per_trigger=1)
    cs.maintain_totals(cs.currency_day_totals(stream), out, ckpt).awaitTermination()
    epochs = spark.read.parquet(out).select("epoch").distinct().count()
    assert epochs == 3
    totals = cs.latest_totals(spark, out)
    assert totals.agg(F.sum("rows")).first()[0] == rows.count()
    expected = rows.groupBy("notional_currency", F.to_date("reporting_timestamp").alias("day")).count()
    assert totals.select("notional_currency", "day", F.col("rows").alias("count")).exceptAll(expected).count() == 0
