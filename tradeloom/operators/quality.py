"""Data-quality operators for contract rows: de-duplication, rule checks, clean-up, repair."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.functions.timecols import MICROS_PER_SECOND, utc_micros_of_day

UUID_TEXT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
TRADE_ID_TEXT = r"^trade_[1-9][0-9]*\z"

# Names of the contract checks, in the order they are reported.
CONTRACT_CHECKS = ["id", "trade_id", "party", "jurisdiction", "sector", "currency", "amount", "timestamp", "date"]


def distinct_by_id(df: DataFrame, columns: Sequence[str] | None = None, key: str = "id") -> DataFrame:
    """One row per ``key``, keeping only ``columns`` (all by default).

    Rows sharing a key are copies, so any one of them stands for the rest. Pruning the
    columns first keeps the shuffle narrow, and repeats collapse map-side before it. The
    non-floating columns are grouped on together with the key and floating columns are carried
    with ``first``: this plans as a hash aggregate, keeps -0.0 and NaN exactly as stored, and
    needs no shuffle on a table bucketed by the key.
    """
    cols = list(columns) if columns else list(df.columns)
    if key not in cols:
        cols = [key, *cols]
    projected = df.select(*cols)
    floating = [f.name for f in projected.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if not floating:
        return projected.distinct()
    grouped = projected.groupBy(*[c for c in cols if c not in floating]).agg(
        *[F.first(c).alias(c) for c in floating]
    )
    return grouped.select(*cols)


def distinct_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """One whole row per ``key`` of a raw table, in which few rows are copies.

    Rows are dealt out by key before they are compared. Comparing them already where they are read would hold
    nearly every row of a task's files in memory and remove next to none.
    """
    return distinct_by_id(df.repartition(key), key=key)


# The white-space characters stripped from codes and names: space, tab, line feed,
# vertical tab, form feed and carriage return (the characters of the regular expression \s).
WHITESPACE = " \t\n\x0b\x0c\r"


def strip(col) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def with_known(df: DataFrame, vocab: DataFrame, kinds: Mapping[str, str], prefix: str = "_known_") -> DataFrame:
    """Per column of ``kinds`` add whether its value is a ``vocab`` value (kind, value) of that kind.

    NULL is never known. Each kind is joined, so a vocabulary may have any size.
    """
    for column, kind in kinds.items():
        match, flag = f"{prefix}{column}_value", f"{prefix}{column}"
        values = vocab.where(F.col("kind") == kind).select(F.col("value").alias(match)).distinct()
        joined = df.join(values, F.col(column) == F.col(match), "left")
        df = joined.withColumn(flag, F.col(match).isNotNull()).drop(match)
    return df


#: The vocabulary kind of each contract column that holds a code or a sector.
COLUMN_KINDS = {
    "counterparty_jurisdiction_1": "jurisdiction",
    "counterparty_jurisdiction_2": "jurisdiction",
    "counterparty_sector_1": "sector",
    "counterparty_sector_2": "sector",
    "notional_currency": "currency",
}


def contract_check_flags() -> dict[str, Column]:
    """One boolean column per contract check: true when the row passes it. NULL fails every check.

    Reads the flags that ``with_known`` adds for ``COLUMN_KINDS``.
    """

    def known(kind: str) -> Column:
        return reduce(and_, [F.col(f"_known_{c}") for c, k in COLUMN_KINDS.items() if k == kind])

    trade_number = F.regexp_extract(F.col("trade_id"), r"^trade_([0-9]+)\z", 1).try_cast("bigint")
    trade_ok = (F.col("trade_id") == "") | (
        F.col("trade_id").rlike(TRADE_ID_TEXT) & trade_number.between(100_000, 10_000_000)
    )
    micros = F.unix_micros(F.col("reporting_timestamp"))
    of_day = utc_micros_of_day("reporting_timestamp")
    return {
        "id": F.coalesce(F.col("id").rlike(UUID_TEXT), F.lit(False)),
        "trade_id": F.coalesce(trade_ok, F.lit(False)),
        "party": F.coalesce(
            (F.length("counterparty_id_1") > 0) & (F.length("counterparty_id_2") > 0), F.lit(False)
        ),
        "jurisdiction": known("jurisdiction"),
        "sector": known("sector"),
        "currency": known("currency"),
        "amount": F.coalesce(F.col("notional_amount").between(0, 100_000_001), F.lit(False)),
        "timestamp": F.coalesce(
            (F.pmod(micros, F.lit(MICROS_PER_SECOND)) == 0)
            & (of_day >= F.lit(8 * 3600 * MICROS_PER_SECOND))
            & (of_day < F.lit(16 * 3600 * MICROS_PER_SECOND)),
            F.lit(False),
        ),
        "date": F.col("execution_date").isNotNull(),
    }


def check_contracts(df: DataFrame, vocab: DataFrame, trade_id_required: bool = True) -> DataFrame:
    """Add ``passed`` and ``failed_checks`` (names of the failed checks, in check order).

    ``vocab`` holds the allowed values (kind, value). A NULL trade id passes unless it is required.
    """
    flags = contract_check_flags()
    if not trade_id_required:
        flags["trade_id"] = flags["trade_id"] | F.col("trade_id").isNull()
    failed = F.filter(
        F.array(*[F.when(~flags[name], F.lit(name)) for name in CONTRACT_CHECKS]), lambda x: x.isNotNull()
    )
    checked = with_known(df, vocab, COLUMN_KINDS).withColumn("failed_checks", failed)
    return checked.select(*df.columns, "failed_checks", (F.size("failed_checks") == 0).alias("passed"))


def standardize_codes(df: DataFrame) -> DataFrame:
    """Trim party names, jurisdictions and currency; upper-case codes; 'PO' becomes 'PL'; blank trade ids become NULL."""

    def jurisdiction(c: str) -> Column:
        code = F.upper(strip(c))
        return F.when(code == "PO", F.lit("PL")).otherwise(code)

    return df.select(
        *[
            {
                "trade_id": F.when(F.col("trade_id") == "", F.lit(None).cast("string"))
                .otherwise(F.col("trade_id"))
                .alias("trade_id"),
                "counterparty_id_1": strip("counterparty_id_1").alias("counterparty_id_1"),
                "counterparty_id_2": strip("counterparty_id_2").alias("counterparty_id_2"),
                "counterparty_jurisdiction_1": jurisdiction("counterparty_jurisdiction_1").alias(
                    "counterparty_jurisdiction_1"
                ),
                "counterparty_jurisdiction_2": jurisdiction("counterparty_jurisdiction_2").alias(
                    "counterparty_jurisdiction_2"
                ),
                "notional_currency": F.upper(strip("notional_currency")).alias("notional_currency"),
            }.get(c, F.col(c))
            for c in df.columns
        ]
    )


def repair_misfiled(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Put back the four string columns of rows written by position instead of by name.

    Such a row holds a sector in ``counterparty_id_2`` and a jurisdiction in
    ``counterparty_sector_2``. Adds ``repaired`` (true for the rows that were moved back).
    """
    marked = with_known(df, vocab, {"counterparty_id_2": "sector", "counterparty_sector_2": "jurisdiction"})
    misfiled = F.col("_known_counterparty_id_2") & F.col("_known_counterparty_sector_2")
    moved = {
        "counterparty_id_2": "counterparty_jurisdiction_2",
        "counterparty_jurisdiction_2": "counterparty_sector_2",
        "counterparty_sector_1": "counterparty_id_2",
        "counterparty_sector_2": "counterparty_sector_1",
    }
    flagged = marked.withColumn("repaired", misfiled)
    return flagged.select(
        *[
            (F.when(F.col("repaired"), F.col(moved[c])).otherwise(F.col(c)) if c in moved else F.col(c)).alias(c)
            for c in df.columns
        ],
        "repaired",
    )


def unknown_values(
    df: DataFrame, vocab_table: DataFrame, column_kinds: Mapping[str, str]
) -> DataFrame:
    """Per column and non-null value that no vocabulary value of the column's kind equals:
    ``column_name``, ``value``, ``contracts`` (rows holding it)."""
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("kind"), F.col(c).alias("value"))
                for c, k in column_kinds.items()
            ]
        )
    )
    values = df.select(stacked).where(F.col("value").isNotNull())
    counted = values.groupBy("column_name", "kind", "value").agg(F.count(F.lit(1)).alias("contracts"))
    known = vocab_table.select("kind", "value")
    return counted.join(known, on=["kind", "value"], how="left_anti").select("column_name", "value", "contracts")
