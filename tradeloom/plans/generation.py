"""Synthetic contract data made on the executors, reproducibly from a seed.

Generated rows come from ``spark.range``, column expressions over hash draws and joins to
the tables of allowed values: no row is built on the Spark driver or in a Python worker. With
tables small enough to broadcast, generating a billion rows is one stage with no shuffle. The same seed and row number give the same row
for any task count; a new batch appends with a new first row number.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.generate import (
    Choices,
    amount_expr,
    business_timestamp_expr,
    entity_pool,
    random_date_expr,
    random_string_expr,
    sparse_key_expr,
    unique_id_expr,
    with_entity,
    with_weighted_choice,
)
from tradeloom.schemas import CONTRACTS_SCHEMA
from tradeloom.session import read_table
from tradeloom.sources.dimensions import counterparty_choices, currency_choices, vocabulary
from tradeloom.sources.tables import generate_table

DEFAULT_SEED = 42
DEFAULT_ANCHOR = dt.date(2026, 6, 30)


@dataclass(frozen=True)
class ContractVocabulary:
    """The inputs of contract generation: pooled counterparties and allowed values."""

    pool: Choices
    sectors: Choices
    jurisdictions: Choices
    currencies: Choices

    @classmethod
    def from_tables(cls, counterparties: DataFrame, vocabularies: DataFrame) -> ContractVocabulary:
        return cls(
            counterparty_choices(counterparties),
            Choices.of(vocabulary(vocabularies, "sector")),
            Choices.of(vocabulary(vocabularies, "jurisdiction")),
            currency_choices(vocabularies),
        )

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> ContractVocabulary:
        return cls.from_tables(read_table(spark, tables_dir, "counterparties"),
                               read_table(spark, tables_dir, "vocabularies"))


def contract_columns(df: DataFrame, key: str, seed: int, anchor, vocab: ContractVocabulary) -> DataFrame:
    """The twelve contract columns drawn from each row's ``key`` (a non-null integer)."""
    k = F.col(key)
    drawn = df.select(key)
    for side in ("_p1", "_p2"):
        drawn = with_entity(drawn, side, k, seed, vocab.pool, vocab.sectors, vocab.jurisdictions)
    drawn = with_weighted_choice(drawn, "notional_currency", k, seed, vocab.currencies)
    drawn = drawn.select(
        "*",
        unique_id_expr(k, seed, "id").alias("id"),
        sparse_key_expr(k, seed, "trade_id", "trade_", 100_000, 10_000_000, 0.4).alias("trade_id"),
        amount_expr(k, seed, "notional_amount", 0, 100_000_000, "float").alias("notional_amount"),
        business_timestamp_expr(k, seed, "reporting_timestamp", anchor).alias("reporting_timestamp"),
        random_date_expr(k, seed, "execution_date", anchor).alias("execution_date"),
    )
    named = {
        "counterparty_id_1": F.col("_p1"),
        "counterparty_id_2": F.col("_p2"),
        "counterparty_jurisdiction_1": F.col("_p1_jurisdiction"),
        "counterparty_jurisdiction_2": F.col("_p2_jurisdiction"),
        "counterparty_sector_1": F.col("_p1_sector"),
        "counterparty_sector_2": F.col("_p2_sector"),
    }
    return drawn.select(
        *[named.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in CONTRACTS_SCHEMA.fields]
    )


def contract_rows(
    spark: SparkSession,
    rows: int,
    vocab: ContractVocabulary,
    seed: int = DEFAULT_SEED,
    anchor=DEFAULT_ANCHOR,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Contracts for row numbers ``start .. start + rows - 1``."""
    base = generate_table(spark, rows, start, partitions, column="_row")
    return contract_columns(base, "_row", seed, anchor, vocab)


def generate_contracts(
    spark: SparkSession,
    tables_dir: str,
    rows: int | None = None,
    first_row: int = 0,
    seed: int = DEFAULT_SEED,
    anchor=DEFAULT_ANCHOR,
) -> DataFrame:
    """``rows`` synthetic contracts from ``first_row`` on; by default as many as the contracts table holds."""
    n = read_table(spark, tables_dir, "contracts").count() if rows is None else rows
    return contract_rows(spark, n, ContractVocabulary.read(spark, tables_dir), seed, anchor, first_row)


GENERATE_TABLE_ROWS_SQL = "SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS row_number FROM orders"


def generate_table_rows(spark: SparkSession, tables_dir: str, start: int = 0, tasks: int = 200) -> DataFrame:
    """One row per integer ``start .. start + N - 1``, N the orders row count, over ``tasks`` tasks."""
    n = read_table(spark, tables_dir, "orders").count()
    return generate_table(spark, n, start, tasks)


def _orders_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "orders").select(F.col("o_orderkey").alias("key"))


def add_unique_id(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every order key with a unique id in UUID text layout."""
    return _orders_keys(spark, tables_dir).withColumn("id", unique_id_expr("key", seed, "id"))


def add_sparse_trade_key(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every order key with a trade key: '' for 40% of keys, else 'trade_' and a number."""
    return _orders_keys(spark, tables_dir).withColumn(
        "trade_id", sparse_key_expr("key", seed, "trade_id", "trade_", 100_000, 10_000_000, 0.4)
    )


def add_random_token(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every order key with a random four-letter lower-case token."""
    return _orders_keys(spark, tables_dir).withColumn("token", random_string_expr("key", seed, "token", 4))


def add_uniform_amount(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every order key with a uniform whole amount 0..100,000,000 plus a fraction, as FLOAT."""
    return _orders_keys(spark, tables_dir).withColumn("amount", amount_expr("key", seed, "amount"))


def add_random_date(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Every order key with a date uniform over anchor - 100 .. anchor + 99 days."""
    return _orders_keys(spark, tables_dir).withColumn("day", random_date_expr("key", seed, "day", anchor))


def add_business_timestamp(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, anchor=DEFAULT_ANCHOR
) -> DataFrame:
    """Every order key with a UTC timestamp: a uniform day and a whole second in office hours."""
    return _orders_keys(spark, tables_dir).withColumn("ts", business_timestamp_expr("key", seed, "ts", anchor))


def build_entity_pool(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each pooled counterparty name with a sector and jurisdiction fixed for the seed."""
    vocab = read_table(spark, tables_dir, "vocabularies")
    names = read_table(spark, tables_dir, "counterparties").select("name")
    sectors, jurisdictions = (Choices.of(vocabulary(vocab, kind)) for kind in ("sector", "jurisdiction"))
    return entity_pool(names, "name", seed, sectors, jurisdictions)
