"""Replace many contracts by few that leave every party where it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.netting import balances, settle
from tradeloom.plans.clean_contracts import build_clean_contracts
from tradeloom.session import scratch_database
from tradeloom.sources.tables import append_table, qualified

CURRENCY, OWES, OWED, AMOUNT = "notional_currency", "counterparty_id_1", "counterparty_id_2", "notional_amount"


def party_balances(contracts: DataFrame) -> DataFrame:
    """What each party is owed minus what it owes, per currency; side one owes side two.

    Amounts count in cents, halves rounded up. Balances of 0 are left out.
    """
    cents = F.col(AMOUNT).cast("double").cast("decimal(28,2)") if dict(contracts.dtypes)[AMOUNT] == "float" else F.col(AMOUNT)
    return balances(contracts.select(CURRENCY, OWES, OWED, cents.alias(AMOUNT)), [CURRENCY], OWES, OWED, AMOUNT)


def write_compressed(contracts: DataFrame, database: str, table: str = "contracts_compressed") -> DataFrame:
    """Write the least contracts with the same balances as ``contracts`` to a table and return it.

    The balances of the written rows are compared with those of ``contracts``; a difference is an error.
    """
    before = party_balances(contracts)
    append_table(settle(before, [CURRENCY], OWES, OWED, AMOUNT), database, table)
    written = contracts.sparkSession.table(qualified(database, table))
    # Equal balances cancel out, so whatever is left has changed.
    change = before.unionByName(party_balances(written).withColumn("balance", -F.col("balance")))
    changed = change.groupBy(CURRENCY, "party").agg(F.sum("balance").alias("change")).where("change <> 0")
    if not changed.isEmpty():
        raise RuntimeError(f"compression changed balances, for example {changed.first()}")
    return written


def compress_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contracts of least total notional that leave every party's net position in each currency unchanged."""
    database, _ = scratch_database(spark, "compressed")
    return write_compressed(build_clean_contracts(spark, tables_dir), database)
