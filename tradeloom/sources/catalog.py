"""Catalog steps of the create and delete entry points: databases and their tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import quote_identifier, quote_string, work_dir
from tradeloom.sources.tables import append_table, qualified, table_exists


def create_database(spark: SparkSession, database: str, location: str | None = None) -> bool:
    """Create the database if it is absent (idempotent). Returns whether it existed before."""
    existed = spark.catalog.databaseExists(database)
    if not existed:
        where = f" LOCATION {quote_string(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{where}")
    return existed


def create_dataset(
    spark: SparkSession,
    database: str,
    tables: Mapping[str, DataFrame],
    mode: str = "append",
    location: str | None = None,
) -> dict[str, int]:
    """Create the database if absent and load each named DataFrame into its table.

    ``mode="append"`` adds the rows to tables that exist (a repeated run adds them again);
    ``mode="overwrite"`` replaces each named table's rows. Returns the rows written per table.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    create_database(spark, database, location)
    written = {}
    for name, df in tables.items():
        target = qualified(database, name)
        existed = table_exists(spark, database, name)
        before = spark.table(target).count() if existed and mode == "append" else 0
        if mode == "overwrite" and existed:
            df.select(*spark.table(target).columns).write.insertInto(target, overwrite=True)
        else:
            append_table(df, database, name)
        written[name] = spark.table(target).count() - before
    return written


def session_warehouse(spark: SparkSession, database: str) -> str:
    """A location for a database under the shared work folder, private to this Spark
    application, so that files left by an earlier session never collide with new tables."""
    return f"{work_dir(spark)}/tradeloom/warehouse-{spark.conf.get('spark.app.id')}/{database}.db"


def drop_dataset(spark: SparkSession, database: str, tables: Sequence[str]) -> list[tuple[str, str, bool, bool]]:
    """Drop the named tables with their data, then the database if no other table remains.

    Missing tables or a missing database are not errors; tables that are not named survive,
    and the database is dropped without CASCADE. Returns one
    ``(object_name, object_type, existed_before, exists_after)`` per table and database.
    """
    report = []
    db_existed = spark.catalog.databaseExists(database)
    for t in tables:
        existed = table_exists(spark, database, t)
        if existed:
            spark.sql(f"DROP TABLE IF EXISTS {qualified(database, t)}")
        report.append((t, "table", existed, table_exists(spark, database, t)))
    db_exists = db_existed
    # The listing also holds the session's temporary views, which are in no database.
    if db_existed and all(t.isTemporary for t in spark.catalog.listTables(database)):
        spark.sql(f"DROP DATABASE IF EXISTS {quote_identifier(database)}")
        db_exists = spark.catalog.databaseExists(database)
    report.append((database, "database", db_existed, db_exists))
    return report
