"""Managed columnar tables: create, append, partitioned writes, merges, compaction and scans.

Tables are catalog tables stored as ORC by default. Appends bind columns by name (never by
position), so a DataFrame whose columns come in another order cannot misfile values.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.session import quote_identifier

DEFAULT_FORMAT = "orc"


def qualified(database: str, table: str) -> str:
    """``database.table`` with both parts validated and quoted."""
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A small dimension table from literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def generate_table(
    spark: SparkSession, rows: int, start: int = 0, partitions: int | None = None, column: str = "row_number"
) -> DataFrame:
    """``rows`` consecutive integers from ``start`` spread over ``partitions`` tasks.

    The rows are made on the executors (a ``Range`` plan), never on the Spark driver, and
    the set of values does not depend on the task count.
    """
    return spark.range(int(start), int(start) + int(rows), 1, partitions).withColumnRenamed("id", column)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """True when the table exists; false as well when its database does not."""
    return spark.catalog.databaseExists(database) and spark.catalog.tableExists(qualified(database, table))


def append_table(df: DataFrame, database: str, table: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append rows, creating the table on the first write; duplicates are kept.

    An appending ``saveAsTable`` resolves columns by name against the existing table.
    """
    df.write.format(fmt).mode("append").saveAsTable(qualified(database, table))


def write_bucketed(df: DataFrame, database: str, table: str, key: str, buckets: int, fmt: str = DEFAULT_FORMAT) -> None:
    """Write a table hash-bucketed and sorted by ``key``.

    Later aggregations, de-duplications and joins on ``key`` over this table read each bucket
    as one partition that is already clustered by the key, so they need no shuffle.
    """
    # one task per bucket, so each bucket is one file instead of one file per task and bucket
    (
        df.repartition(int(buckets), key)
        .write.format(fmt)
        .mode("append")
        .bucketBy(int(buckets), key)
        .sortBy(key)
        .saveAsTable(qualified(database, table))
    )


def create_empty_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType,
    fmt: str = DEFAULT_FORMAT,
    key: str | None = None,
    buckets: int = 0,
    options: Mapping[str, str] | None = None,
) -> None:
    """Create the table with the declared schema if it is absent, in ``buckets`` by ``key`` if given.

    ``options`` are settings of the file format; the table keeps them for all later appends.
    """
    if not table_exists(spark, database, table):
        writer = spark.createDataFrame([], schema).write.format(fmt).options(**(options or {})).mode("append")
        if buckets:
            writer = writer.bucketBy(int(buckets), key).sortBy(key)
        writer.saveAsTable(qualified(database, table))


def _by_partition_ranges(df: DataFrame, by: Sequence[str], within: Sequence[str] | None) -> DataFrame:
    """Rows in sorted ranges of (partition columns, ``within`` columns).

    Each task then holds a contiguous slice and writes few partition values, instead of one file
    per partition value in every task; a partition value too large for one task is split by the
    ``within`` columns (all other columns by default) across several.
    """
    keys = [*by, *(within if within is not None else [c for c in df.columns if c not in by])]
    return df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in keys])


def write_partitioned(
    df: DataFrame,
    database: str,
    table: str,
    by: Sequence[str],
    mode: str = "append",
    fmt: str = DEFAULT_FORMAT,
    within: Sequence[str] | None = None,
) -> None:
    """Write rows into a table partitioned by ``by``; partitions come from the data.

    The first write creates the table. Later writes either append (``mode="append"``) or
    replace only the partitions the rows fall into (``mode="overwrite"``), leaving all other
    partitions untouched. Rows whose partition value is NULL go to the table's NULL
    partition; a blank string partition value reads back as NULL, as for any file-based
    partitioned table. Rows are laid out in ranges of the partition columns first (see
    ``_by_partition_ranges``), so the file count stays near the task count.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = df.sparkSession
    ranged = _by_partition_ranges(df, by, within)
    if mode == "overwrite" and table_exists(spark, database, table):
        overwrite_partitions(ranged, database, table)
    else:
        ranged.write.format(fmt).mode("append").partitionBy(*by).saveAsTable(qualified(database, table))


def overwrite_partitions(df: DataFrame, database: str, table: str) -> None:
    """Replace only the partitions that ``df`` has rows for; all others keep their files.

    Uses dynamic partition overwrite for this one statement and restores the session's
    setting afterwards. Columns are put in the table's order first, since ``insertInto``
    binds by position.
    """
    spark = df.sparkSession
    name = qualified(database, table)
    columns = spark.table(name).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*columns).write.insertInto(name, overwrite=True)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@dataclass(frozen=True)
class Layout:
    """How a table's files are laid out: partition columns, and buckets with their columns and order."""

    partitions: list[str]
    buckets: int
    bucket_columns: list[str]
    sort_columns: list[str]


def table_layout(spark: SparkSession, database: str, table: str) -> Layout:
    """The layout that the catalog holds for a table."""
    name = qualified(database, table)
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}

    def listed(entry: str) -> list[str]:
        return re.findall(r"`([^`]+)`", details.get(entry, ""))

    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return Layout(partitions, int(details.get("Num Buckets", 0)), listed("Bucket Columns"), listed("Sort Columns"))


def append_new_keys(df: DataFrame, database: str, table: str, key: str = "id") -> None:
    """Merge by ``key``: append the rows whose key the table does not hold yet.

    Repeats within ``df`` add one row; rows already in the table stay untouched, and
    running the same delivery again appends nothing. Where the table is bucketed by ``key``,
    only the delivery is shuffled, into the table's buckets, and the table is read in place.
    """
    spark = df.sparkSession
    target = spark.table(qualified(database, table))
    layout = table_layout(spark, database, table)
    if layout.bucket_columns == [key]:
        df = df.repartition(layout.buckets, key)
    fresh = df.dropDuplicates([key]).join(target.select(key), on=key, how="left_anti")
    fresh.select(*target.columns).write.insertInto(qualified(database, table))


def stored_bytes(spark: SparkSession, database: str, table: str) -> int:
    """Bytes of the table's data files, from the catalog's file statistics (no data scan)."""
    name = qualified(database, table)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if r["col_name"] == "Statistics":
            m = re.match(r"\s*(\d+)\s+bytes", r["data_type"])
            if m:
                return int(m.group(1))
    return 0


def data_file_count(spark: SparkSession, database: str, table: str) -> int:
    """Number of data files behind the table."""
    return len(spark.table(qualified(database, table)).inputFiles())


COMPACT_SUFFIX = "_compact_"


def _rename_table(spark: SparkSession, database: str, old: str, new: str) -> None:
    """Rename a table; a partitioned one has its partitions registered at their new places."""
    spark.sql(f"ALTER TABLE {qualified(database, old)} RENAME TO {qualified(database, new)}")
    if table_layout(spark, database, new).partitions:
        spark.sql(f"MSCK REPAIR TABLE {qualified(database, new)} SYNC PARTITIONS")


def compact_table(
    spark: SparkSession, database: str, table: str, target_bytes: int = 128 * 1024 * 1024, fmt: str = DEFAULT_FORMAT
) -> int:
    """Rewrite a table into ``max(1, ceil(stored bytes / target))`` evenly sized files.

    A partitioned table keeps its partitions and gets at least one file for each; a bucketed
    one keeps its buckets and gets one file for each.
    The compacted copy is written as a new table first; only then is the old table dropped
    and the copy renamed to its name, so a failure while writing leaves the old table whole.
    If an earlier run stopped after dropping the old table, its finished copy is renamed back
    instead. Returns the number of files planned (0 when a finished copy was recovered).
    """
    if not table_exists(spark, database, table):
        copies = sorted(
            t.name for t in spark.catalog.listTables(database) if t.name.startswith(f"{table}{COMPACT_SUFFIX}")
        )
        if not copies:
            raise ValueError(f"no table {database}.{table} to compact")
        _rename_table(spark, database, copies[-1], table)
        return 0
    files = max(1, math.ceil(stored_bytes(spark, database, table) / int(target_bytes)))
    staging = f"{table}{COMPACT_SUFFIX}{uuid.uuid4().hex[:8]}"
    source = spark.table(qualified(database, table))
    layout = table_layout(spark, database, table)
    if layout.buckets:
        files = layout.buckets
        rows = source.repartition(files, *layout.bucket_columns)
    elif layout.partitions:
        others = [c for c in source.columns if c not in layout.partitions]
        rows = source.repartitionByRange(files, *layout.partitions, *others)
    else:
        rows = source.repartition(files)
    writer = rows.write.format(fmt)
    if layout.partitions:
        writer = writer.partitionBy(*layout.partitions)
    if layout.buckets:
        writer = writer.bucketBy(files, *layout.bucket_columns)
    if layout.sort_columns:
        writer = writer.sortBy(*layout.sort_columns)
    writer.saveAsTable(qualified(database, staging))
    spark.sql(f"DROP TABLE {qualified(database, table)}")
    _rename_table(spark, database, staging, table)
    return files


def scan_table(
    spark: SparkSession, database: str, table: str, columns: Sequence[str] | None = None, where: Column | None = None
) -> DataFrame:
    """Read a table with a projection and a filter that reach the file scan."""
    df = spark.table(qualified(database, table))
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df
