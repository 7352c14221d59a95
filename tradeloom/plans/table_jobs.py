"""Jobs that write the contracts data into managed tables and return what the tables hold.

Every job works in a fresh database at a fresh location under the shared work folder, so
repeated runs never collide with files an earlier session left behind. The returned
DataFrame reads the written table back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.operators.clustering import cluster_rows, file_ranges, filter_reach, with_file_number
from tradeloom.operators.quality import (
    check_contracts,
    distinct_by_id,
    distinct_rows,
    repair_misfiled,
    standardize_codes,
)
from tradeloom.schemas import CONTRACT_COLUMNS, CONTRACTS_SCHEMA
from tradeloom.session import read_table, scratch_database
from tradeloom.sources.tables import (
    DEFAULT_FORMAT,
    append_new_keys,
    append_table,
    compact_table,
    conform,
    create_empty_table,
    qualified,
    write_bucketed,
    write_partitioned,
)


def _contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "contracts"), CONTRACTS_SCHEMA)


APPEND_CONTRACTS_SQL = "SELECT * FROM contracts UNION ALL SELECT * FROM contracts"


def append_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all contract rows twice to a new managed table, as a repeated create run does."""
    database, _ = scratch_database(spark, "append")
    rows = _contracts(spark, tables_dir)
    append_table(rows, database, "contracts")
    append_table(rows, database, "contracts")
    return spark.table(qualified(database, "contracts")).select(*CONTRACT_COLUMNS)


COMPACT_CONTRACTS_TABLE_SQL = "SELECT * FROM contracts"


def compact_contracts_table(spark: SparkSession, tables_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite a contracts table stored in many small files into evenly sized files."""
    database, _ = scratch_database(spark, "compact")
    rows = _contracts(spark, tables_dir)
    # start from a table stored in many small files, one per shuffle partition
    append_table(rows.repartition(max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))), database, "contracts")
    compact_table(spark, database, "contracts", target_bytes)
    return spark.table(qualified(database, "contracts")).select(*CONTRACT_COLUMNS)


WRITE_CONTRACTS_PARTITIONED_SQL = "SELECT execution_date, COUNT(*) AS rows FROM contracts GROUP BY execution_date"


def partition_counts(spark: SparkSession, database: str, table: str, by: str) -> DataFrame:
    """Rows per partition value of a partitioned table (reads only the partition column)."""
    return spark.table(qualified(database, table)).groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def write_contracts_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write contracts into a table partitioned by execution date; rows per partition."""
    database, _ = scratch_database(spark, "partitioned")
    write_partitioned(_contracts(spark, tables_dir), database, "contracts", ["execution_date"], within=["id"])
    return partition_counts(spark, database, "contracts", "execution_date")


REPLACE_CONTRACT_DAYS_SQL = """
SELECT execution_date, COUNT(*) AS rows FROM contracts
WHERE execution_date IS NULL OR execution_date NOT BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
GROUP BY execution_date
UNION ALL
SELECT execution_date, COUNT(DISTINCT id) AS rows FROM contracts
WHERE execution_date BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
GROUP BY execution_date
"""


def replace_days(
    spark: SparkSession, contracts_df: DataFrame, database: str, table: str, first: dt.date, last: dt.date
) -> None:
    """Replace the partitions of days ``first .. last`` with their rows, one per id; every
    other partition keeps its files untouched."""
    fresh = distinct_by_id(contracts_df.where(F.col("execution_date").between(F.lit(first), F.lit(last))))
    write_partitioned(fresh, database, table, ["execution_date"], mode="overwrite", within=["id"])


def replace_contract_days(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 6, 24), last: dt.date = dt.date(2026, 6, 30)
) -> DataFrame:
    """Partitioned contracts with the recent execution days replaced by their de-duplicated rows."""
    database, _ = scratch_database(spark, "replace_days")
    rows = _contracts(spark, tables_dir)
    write_partitioned(rows, database, "contracts", ["execution_date"], within=["id"])
    replace_days(spark, rows, database, "contracts", first, last)
    return partition_counts(spark, database, "contracts", "execution_date")


DISTINCT_CONTRACTS_SQL = "SELECT DISTINCT * FROM contracts"
IDEMPOTENT_APPEND_CONTRACTS_SQL = DISTINCT_CONTRACTS_SQL
DEDUPE_CONTRACTS_SQL = DISTINCT_CONTRACTS_SQL


def idempotent_append_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver all contract rows in two halves, then the same delivery again, merging by id."""
    database, _ = scratch_database(spark, "merge")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_empty_table(spark, database, "contracts", CONTRACTS_SCHEMA, key="id", buckets=buckets)
    rows = _contracts(spark, tables_dir)
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    for _ in range(2):
        append_new_keys(rows.where(half), database, "contracts")
        append_new_keys(rows.where(~half), database, "contracts")
    return spark.table(qualified(database, "contracts")).select(*CONTRACT_COLUMNS)


def dedupe_contracts(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Write the contracts with one row per id to a table bucketed by id and return it.

    The de-duplication shuffles the rows by id once; the table keeps that layout in its
    buckets, so reports that read it and count each id once need no further shuffle by id.
    """
    database, _ = scratch_database(spark, "dedupe")
    n = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    # partitioned by id into the buckets first, so the de-duplication and the bucketed write
    # share one shuffle
    rows = _contracts(spark, tables_dir).repartition(n, "id")
    write_bucketed(distinct_by_id(rows), database, "contracts", "id", n)
    return spark.table(qualified(database, "contracts")).select(*CONTRACT_COLUMNS)


VALIDATE_CONTRACTS_SQL = r"""
WITH c AS (SELECT *, epoch_us(reporting_timestamp) AS us FROM contracts),
k AS (
  SELECT id, list_filter([
    CASE WHEN regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN NULL
         ELSE 'id' END,
    CASE WHEN trade_id = '' OR (regexp_full_match(trade_id, 'trade_[1-9][0-9]*')
              AND TRY_CAST(substr(trade_id, 7) AS BIGINT) BETWEEN 100000 AND 10000000) THEN NULL ELSE 'trade_id' END,
    CASE WHEN length(counterparty_id_1) > 0 AND length(counterparty_id_2) > 0 THEN NULL ELSE 'party' END,
    CASE WHEN counterparty_jurisdiction_1 IN (SELECT value FROM vocabularies WHERE kind = 'jurisdiction')
          AND counterparty_jurisdiction_2 IN (SELECT value FROM vocabularies WHERE kind = 'jurisdiction')
         THEN NULL ELSE 'jurisdiction' END,
    CASE WHEN counterparty_sector_1 IN (SELECT value FROM vocabularies WHERE kind = 'sector')
          AND counterparty_sector_2 IN (SELECT value FROM vocabularies WHERE kind = 'sector')
         THEN NULL ELSE 'sector' END,
    CASE WHEN notional_currency IN (SELECT value FROM vocabularies WHERE kind = 'currency') THEN NULL
         ELSE 'currency' END,
    CASE WHEN notional_amount BETWEEN 0 AND 100000001 THEN NULL ELSE 'amount' END,
    CASE WHEN us % 1000000 = 0 AND us % 86400000000 >= 28800000000 AND us % 86400000000 < 57600000000
         THEN NULL ELSE 'timestamp' END,
    CASE WHEN execution_date IS NOT NULL THEN NULL ELSE 'date' END
  ], lambda x: x IS NOT NULL) AS failed_checks
  FROM c)
SELECT id, len(failed_checks) = 0 AS passed, failed_checks FROM k
"""


def write_checked(checked: DataFrame, database: str, location: str) -> None:
    """Write checked contracts once and define two tables over the result.

    ``contracts_clean`` holds the passing rows, ``contracts_quarantine`` the failing ones with
    their ``failed_checks``. Each is one partition folder of the same write, so the checks run once.
    """
    spark = checked.sparkSession
    rows = checked.select(*CONTRACT_COLUMNS, "failed_checks", "passed")
    rows.write.format(DEFAULT_FORMAT).partitionBy("passed").save(f"{location}/checked")
    reasons = T.StructField("failed_checks", T.ArrayType(T.StringType()))
    for table, passed, fields in (
        ("contracts_clean", "true", CONTRACTS_SCHEMA.fields),
        ("contracts_quarantine", "false", [*CONTRACTS_SCHEMA.fields, reasons]),
    ):
        spark.catalog.createTable(
            qualified(database, table), f"{location}/checked/passed={passed}", DEFAULT_FORMAT, T.StructType(fields)
        )


def validate_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every contract row; passing rows go to a clean table, failing ones with their
    failed checks to a quarantine table. Returns id, passed and failed checks of both."""
    database, location = scratch_database(spark, "validate")
    vocab = read_table(spark, tables_dir, "vocabularies")
    write_checked(check_contracts(_contracts(spark, tables_dir), vocab), database, location)
    clean = spark.table(qualified(database, "contracts_clean")).select(
        "id", F.lit(True).alias("passed"), F.array().cast("array<string>").alias("failed_checks")
    )
    quarantined = spark.table(qualified(database, "contracts_quarantine")).select(
        "id", F.lit(False).alias("passed"), "failed_checks"
    )
    return clean.unionByName(quarantined)


STANDARDIZE_CONTRACT_CODES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM contracts)
SELECT id, NULLIF(trade_id, '') AS trade_id,
       regexp_replace(counterparty_id_1, '^\s+|\s+$', '', 'g') AS counterparty_id_1,
       regexp_replace(counterparty_id_2, '^\s+|\s+$', '', 'g') AS counterparty_id_2,
       CASE WHEN upper(regexp_replace(counterparty_jurisdiction_1, '^\s+|\s+$', '', 'g')) = 'PO' THEN 'PL'
            ELSE upper(regexp_replace(counterparty_jurisdiction_1, '^\s+|\s+$', '', 'g')) END
         AS counterparty_jurisdiction_1,
       CASE WHEN upper(regexp_replace(counterparty_jurisdiction_2, '^\s+|\s+$', '', 'g')) = 'PO' THEN 'PL'
            ELSE upper(regexp_replace(counterparty_jurisdiction_2, '^\s+|\s+$', '', 'g')) END
         AS counterparty_jurisdiction_2,
       counterparty_sector_1, counterparty_sector_2,
       upper(regexp_replace(notional_currency, '^\s+|\s+$', '', 'g')) AS notional_currency,
       notional_amount, reporting_timestamp, execution_date
FROM d
"""


def standardize_contract_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct contracts with trimmed names and codes, upper-cased codes, 'PO' as 'PL'
    and blank trade ids as NULL."""
    return standardize_codes(distinct_rows(_contracts(spark, tables_dir)))


REPAIR_MISFILED_CONTRACTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM contracts),
f AS (SELECT *, COALESCE(counterparty_id_2 IN (SELECT value FROM vocabularies WHERE kind = 'sector')
                         AND counterparty_sector_2 IN (SELECT value FROM vocabularies WHERE kind = 'jurisdiction'),
                         false) AS m
      FROM d)
SELECT id, trade_id, counterparty_id_1,
       CASE WHEN m THEN counterparty_jurisdiction_2 ELSE counterparty_id_2 END AS counterparty_id_2,
       counterparty_jurisdiction_1,
       CASE WHEN m THEN counterparty_sector_2 ELSE counterparty_jurisdiction_2 END AS counterparty_jurisdiction_2,
       CASE WHEN m THEN counterparty_id_2 ELSE counterparty_sector_1 END AS counterparty_sector_1,
       CASE WHEN m THEN counterparty_sector_1 ELSE counterparty_sector_2 END AS counterparty_sector_2,
       notional_currency, notional_amount, reporting_timestamp, execution_date, m AS repaired
FROM f
"""


def repair_misfiled_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct contracts with rows written by position put back into the right columns;
    writes the repaired table and the list of repaired ids."""
    vocab = read_table(spark, tables_dir, "vocabularies")
    database, _ = scratch_database(spark, "repair")
    repaired = repair_misfiled(distinct_rows(_contracts(spark, tables_dir)), vocab)
    append_table(repaired, database, "contracts_repaired")
    table = spark.table(qualified(database, "contracts_repaired"))
    append_table(table.where(F.col("repaired")).select("id"), database, "repaired_ids")
    return table.select(*CONTRACT_COLUMNS, "repaired")


#: The columns that most filters on contracts use.
FILTER_COLUMNS = ["counterparty_id_1", "execution_date", "notional_amount"]


def cluster_contracts_table(spark: SparkSession, tables_dir: str, files: int = 64) -> DataFrame:
    """Rewrite contracts so that filters on party, execution date or amount each skip most of ``files`` files.

    Beside the table, ``contracts_files`` reports each file's rows and value ranges and ``contracts_filters``
    the share of files that a filter on each column reads. Returns where every row went.
    """
    database, _ = scratch_database(spark, "clustered")
    append_table(cluster_rows(_contracts(spark, tables_dir), FILTER_COLUMNS, files), database, "contracts")
    placed = with_file_number(spark.table(qualified(database, "contracts"))).select("id", *FILTER_COLUMNS, "file")
    append_table(file_ranges(placed, FILTER_COLUMNS), database, "contracts_files")
    ranges = spark.table(qualified(database, "contracts_files"))
    for column in FILTER_COLUMNS:
        append_table(filter_reach(placed, ranges, column), database, "contracts_filters")
    return placed
