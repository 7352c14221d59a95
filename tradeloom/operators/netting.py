"""Fewest obligations that leave every party's balance as it is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.windows import ordered_scan


def balances(owed: DataFrame, by: Sequence[str], debtor: str, creditor: str, amount: str) -> DataFrame:
    """Per group of ``by`` and ``party``: what the party is owed minus what it owes, without zeros.

    Amounts are added up per task before the shuffle, so a party in very many rows is no burden.
    """
    sides = owed.select(
        *by,
        F.inline(F.array(
            F.struct(F.col(creditor).alias("party"), F.col(amount).alias("balance")),
            F.struct(F.col(debtor).alias("party"), (-F.col(amount)).alias("balance")),
        )),
    )
    return sides.groupBy(*by, "party").agg(F.sum("balance").alias("balance")).where("balance <> 0")


def settle(balance: DataFrame, by: Sequence[str], debtor: str, creditor: str, amount: str, chunks: int | None = None) -> DataFrame:
    """Obligations that give every ``party`` its ``balance``; the balances of a group must add up to 0.

    In each group, all credits are laid end to end along a line, and so are all debts. Each stretch
    between two neighbouring ends belongs to one creditor and one debtor: the ones whose parts end
    there or next. The last ends coincide, so there are fewer stretches than parties. No party owes
    and is owed, so no smaller total is possible.
    """
    laid = ordered_scan(
        balance.withColumn("_owed", F.col("balance") > 0), [*by, "_owed"], [F.col("party").asc()],
        sums={"_end": F.abs("balance")}, row_number=None, chunks=chunks,
    )
    ends = laid.groupBy(*by, "_end").agg(
        F.max(F.when(F.col("_owed"), F.col("party"))).alias("_creditor"),
        F.max(F.when(~F.col("_owed"), F.col("party"))).alias("_debtor"),
    )
    stretches = ordered_scan(
        ends, by, [F.col("_end").desc()], known={"_next_creditor": "_creditor", "_next_debtor": "_debtor"},
        following={"_start": "_end"}, row_number=None, chunks=chunks,
    )
    return stretches.select(
        *by,
        F.coalesce("_debtor", "_next_debtor").alias(debtor),
        F.coalesce("_creditor", "_next_creditor").alias(creditor),
        (F.col("_end") - F.coalesce("_start", F.lit(0))).cast(balance.schema["balance"].dataType).alias(amount),
    )
