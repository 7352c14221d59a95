"""Managed-table lifecycle: create, append, partition replace, merge, compaction, drop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tradeloom.plans.table_jobs import write_checked
from tradeloom.schemas import CONTRACTS_SCHEMA
from tradeloom.session import read_table, scratch_database
from tradeloom.sources.catalog import drop_dataset
from tradeloom.sources.tables import (
    append_new_keys,
    append_table,
    compact_table,
    conform,
    create_empty_table,
    data_file_count,
    overwrite_partitions,
    qualified,
    table_exists,
    table_layout,
    write_bucketed,
    write_partitioned,
)


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def contracts(spark, sf):
    return conform(read_table(spark, sf, "contracts"), CONTRACTS_SCHEMA)


def test_append_creates_then_appends_by_name(spark, contracts):
    db, _ = scratch_database(spark, "t_append")
    append_table(contracts, db, "c")
    shuffled = contracts.select(*reversed(contracts.columns))
    append_table(shuffled, db, "c")
    table = spark.table(qualified(db, "c"))
    assert table.count() == 2 * contracts.count()
    assert table.exceptAll(contracts.unionByName(contracts)).count() == 0


def test_partition_overwrite_keeps_other_partitions(spark, contracts):
    db, _ = scratch_database(spark, "t_parts")
    write_partitioned(contracts, db, "c", ["execution_date"])
    name = qualified(db, "c")
    before = {r.execution_date: r["count"] for r in spark.table(name).groupBy("execution_date").count().collect()}
    day = dt.date(2026, 6, 30)
    replacement = contracts.where(F.col("execution_date") == day).dropDuplicates(["id"])
    overwrite_partitions(replacement, db, "c")
    after = {r.execution_date: r["count"] for r in spark.table(name).groupBy("execution_date").count().collect()}
    assert after[day] == replacement.count()
    assert {k: v for k, v in after.items() if k != day} == {k: v for k, v in before.items() if k != day}
    assert None in after
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_merge_by_key_is_idempotent(spark, contracts):
    db, _ = scratch_database(spark, "t_merge")
    create_empty_table(spark, db, "c", CONTRACTS_SCHEMA)
    append_new_keys(contracts, db, "c")
    append_new_keys(contracts, db, "c")
    table = spark.table(qualified(db, "c"))
    assert table.count() == contracts.select("id").distinct().count()
    assert table.select("id").distinct().count() == table.count()


def test_compaction_file_count(spark, contracts):
    db, _ = scratch_database(spark, "t_compact")
    append_table(contracts.repartition(9), db, "c")
    assert data_file_count(spark, db, "c") >= 2
    files = compact_table(spark, db, "c", target_bytes=128 * 1024 * 1024)
    assert files == 1 and data_file_count(spark, db, "c") == 1
    assert spark.table(qualified(db, "c")).exceptAll(contracts).count() == 0
    assert spark.table(qualified(db, "c")).count() == contracts.count()


def test_compaction_keeps_partitions_and_buckets(spark, contracts):
    db, _ = scratch_database(spark, "t_compact_layout")
    write_partitioned(contracts, db, "by_day", ["execution_date"])
    write_bucketed(contracts, db, "by_id", "id", 3)
    for table in ("by_day", "by_id"):
        before = table_layout(spark, db, table)
        compact_table(spark, db, table)
        assert table_layout(spark, db, table) == before
        rows = spark.table(qualified(db, table)).select(*contracts.columns)
        assert rows.count() == contracts.count() and rows.exceptAll(contracts).count() == 0
    assert table_layout(spark, db, "by_day").partitions == ["execution_date"]
    assert table_layout(spark, db, "by_id").buckets == 3


def test_merge_reads_a_bucketed_table_in_place(spark, contracts):
    db, _ = scratch_database(spark, "t_merge_buckets")
    create_empty_table(spark, db, "c", CONTRACTS_SCHEMA, key="id", buckets=4)
    for _ in range(2):
        append_new_keys(contracts, db, "c")
    table = spark.table(qualified(db, "c"))
    assert table.count() == contracts.select("id").distinct().count()
    assert table_layout(spark, db, "c").buckets == 4


def test_checked_contracts_without_failures(spark, contracts):
    db, location = scratch_database(spark, "t_checked")
    none = F.array().cast("array<string>")
    passing = contracts.limit(5).withColumns({"failed_checks": none, "passed": F.lit(True)})
    write_checked(passing, db, location)
    assert spark.table(qualified(db, "contracts_clean")).columns == contracts.columns
    assert spark.table(qualified(db, "contracts_clean")).count() == 5
    assert spark.table(qualified(db, "contracts_quarantine")).count() == 0


def test_drop_dataset_keeps_unrelated_tables(spark, contracts):
    db, _ = scratch_database(spark, "t_drop")
    for t in ("contracts", "products", "other"):
        append_table(contracts.limit(5), db, t)
    report = drop_dataset(spark, db, ["contracts", "products"])
    assert report == [("contracts", "table", True, False), ("products", "table", True, False), (db, "database", True, True)]
    assert table_exists(spark, db, "other")
    report = drop_dataset(spark, db, ["other"])
    assert report[-1] == (db, "database", True, False)
    assert drop_dataset(spark, db, ["contracts"]) == [("contracts", "table", False, False), (db, "database", False, False)]


def test_write_partitioned_modes(spark, contracts):
    db, _ = scratch_database(spark, "t_modes")
    write_partitioned(contracts, db, "c", ["execution_date"])
    day = dt.date(2026, 6, 30)
    write_partitioned(contracts.where(F.col("execution_date") == day), db, "c", ["execution_date"], mode="append")
    name = qualified(db, "c")
    n_day = contracts.where(F.col("execution_date") == day).count()
    assert spark.table(name).where(F.col("execution_date") == day).count() == 2 * n_day
    write_partitioned(contracts.where(F.col("execution_date") == day).limit(3), db, "c", ["execution_date"],
                      mode="overwrite")
    assert spark.table(name).where(F.col("execution_date") == day).count() == 3
    assert spark.table(name).count() == contracts.count() - n_day + 3


def test_generic_create_dataset(spark, contracts):
    from tradeloom.sources.catalog import create_dataset

    db = "t_generic_" + os.urandom(4).hex()
    location = f"{scratch_database(spark, 't_gloc')[1]}/{db}.db"
    small = contracts.limit(7)
    assert create_dataset(spark, db, {"contracts": small}, location=location) == {"contracts": 7}
    assert create_dataset(spark, db, {"contracts": small}) == {"contracts": 7}
    assert spark.table(qualified(db, "contracts")).count() == 14
    reordered = small.select(*reversed(small.columns))
    assert create_dataset(spark, db, {"contracts": reordered}, mode="overwrite") == {"contracts": 7}
    assert spark.table(qualified(db, "contracts")).exceptAll(small).count() == 0


def test_compaction_recovers_a_finished_copy(spark, contracts):
    db, _ = scratch_database(spark, "t_compact_recover")
    append_table(contracts.repartition(4), db, "c")
    # simulate a run that stopped after writing its copy and dropping the old table
    append_table(spark.table(qualified(db, "c")).repartition(1), db, "c_compact_0000abcd")
    spark.sql(f"DROP TABLE {qualified(db, 'c')}")
    assert compact_table(spark, db, "c") == 0
    assert spark.table(qualified(db, "c")).count() == contracts.count()
    assert not table_exists(spark, db, "c_compact_0000abcd")
