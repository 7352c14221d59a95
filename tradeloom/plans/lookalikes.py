"""New contracts that look like existing ones, to share or to test with at another size.

What is learned from a contracts table (its patterns) are counts: how often each combination of
party, sector, jurisdiction and currency occurs, on which days and at which hours contracts are
reported, when they are executed, and how amounts spread within each currency. Names of parties with
few contracts are not learned; such a party gets a random name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.draws import draw_unit
from tradeloom.functions.generate import (
    Choices,
    random_string_expr,
    sparse_key_expr,
    unique_id_expr,
    weighted_choices,
    with_weighted_choice,
)
from tradeloom.functions.timecols import MICROS_PER_SECOND, utc_date, utc_micros_of_day, utc_timestamp
from tradeloom.operators.windows import ordered_scan
from tradeloom.plans.clean_contracts import build_clean_contracts, with_bank_attributes
from tradeloom.plans.generation import DEFAULT_SEED
from tradeloom.plans.loading import files_for
from tradeloom.schemas import CONTRACTS_SCHEMA
from tradeloom.session import read_table, scratch_database, work_dir
from tradeloom.sources.tables import append_table, conform, generate_table, qualified

#: Patterns that are drawn together, and their columns.
PARTS = {
    "side_1": ["name", "sector", "jurisdiction", "currency"],
    "side_2": ["name", "sector", "jurisdiction"],
    "report": ["day", "hour"],
    "execution": ["day"],
    "trade": ["has_trade_id"],
}

#: Amounts of a currency are learned as this many ranges with equally many contracts.
AMOUNT_RANGES = 1000

#: How often contracts that repeat one of the source are drawn anew.
ATTEMPTS = 20

#: Tables of keys with at most so many rows are sent to every task.
FEW_ROWS = 1_000_000


def _side(contracts: DataFrame, side: int, least: float) -> DataFrame:
    """Parties of one side; those with fewer than ``least`` contracts have no name."""
    party = contracts.select(
        F.col(f"counterparty_id_{side}").alias("_party"),
        F.col(f"counterparty_sector_{side}").alias("sector"),
        F.col(f"counterparty_jurisdiction_{side}").alias("jurisdiction"),
        F.col("notional_currency").alias("currency"),
    )
    common = party.groupBy(F.col("_party").alias("name")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
    return party.join(F.broadcast(common.drop("_n")), F.col("_party") == F.col("name"), "left")


def amount_ranges(contracts: DataFrame) -> DataFrame:
    """Per currency the exact bounds of ``AMOUNT_RANGES`` ranges of amounts with equally many contracts."""
    counted = contracts.groupBy(F.col("notional_currency").alias("currency"), F.col("notional_amount").alias("amount")).agg(
        F.count(F.lit(1)).alias("n"))
    upto = ordered_scan(counted, ["currency"], [F.col("amount").asc()], sums={"upto": "n"}, row_number=None)
    totals = contracts.groupBy(F.col("notional_currency").alias("currency")).agg(F.count(F.lit(1)).alias("total"))
    # The bound numbered i is the amount at rank i/AMOUNT_RANGES, rounded up; bound 0 is the least amount.
    before = F.col("upto") - F.col("n")
    first = F.when(before == 0, F.lit(0)).otherwise(F.floor(before * AMOUNT_RANGES / F.col("total")) + 1)
    last = F.floor(F.col("upto") * AMOUNT_RANGES / F.col("total"))
    held = upto.join(totals, "currency").select("currency", "amount", first.alias("first"), last.alias("last"))
    bounds = held.where("first <= last").select("currency", F.explode(F.sequence("first", "last")).alias("i"), "amount")
    in_order = F.array_sort(F.collect_list(F.struct("i", "amount")))
    return bounds.groupBy("currency").agg(F.transform(in_order, lambda b: b["amount"]).alias("bounds"))


def learn_patterns(contracts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """The patterns of clean ``contracts``: rows per ``part`` and values, and ``bounds`` of amounts per currency.

    Every contract counts. Parties with less than ``min_share`` of a side's contracts are not named,
    so there are at most ``1 / min_share`` names a side.
    """
    least = contracts.count() * min_share
    hour = F.floor(utc_micros_of_day("reporting_timestamp") / (3600 * MICROS_PER_SECOND)).cast("int")
    sources = {
        "side_1": _side(contracts, 1, least),
        "side_2": _side(contracts, 2, least),
        "report": contracts.select(utc_date("reporting_timestamp").alias("day"), hour.alias("hour")),
        "execution": contracts.select(F.col("execution_date").alias("day")),
        "trade": contracts.select(F.col("trade_id").isNotNull().alias("has_trade_id")),
    }
    counts = [
        sources[part].groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).withColumn("part", F.lit(part))
        for part, columns in PARTS.items()
    ]
    amounts = amount_ranges(contracts).withColumn("part", F.lit("amount"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*counts, amounts])


@dataclass(frozen=True)
class Patterns:
    """Learned patterns, ready to draw from: ``choices`` per part and the ``bounds`` of amounts per currency."""

    choices: dict[str, Choices]
    bounds: DataFrame

    @classmethod
    def of(cls, learned: DataFrame) -> Patterns:
        """Read them from the rows that ``learn_patterns`` returns."""

        def choices(part: str) -> Choices:
            values = learned.where(F.col("part") == part).select(F.struct(*PARTS[part]).alias("value"), "rows")
            return weighted_choices(values, weight="rows")

        bounds = learned.where("part = 'amount'").select(F.col("currency").alias("_currency"), "bounds")
        return cls({part: choices(part) for part in PARTS}, bounds)


def _with_parts(keys: DataFrame, key: str, patterns: Patterns, seed: int, parts: Sequence[str]) -> DataFrame:
    """``key`` with the values of ``parts`` drawn for it, and the amount and reporting time that follow from them."""
    k = F.col(key)
    drawn = keys.select(key)
    for part in parts:
        drawn = with_weighted_choice(drawn, part, key, seed, patterns.choices[part])
    drawn = drawn.join(patterns.bounds, F.col("side_1.currency") == F.col("_currency"))
    at = draw_unit(seed, "amount", k) * AMOUNT_RANGES
    low, high = (F.get("bounds", (F.floor(at) + i).cast("int")).cast("double") for i in (0, 1))
    second = F.col("report.hour") * 3600 + F.floor(draw_unit(seed, "second", k) * 3600)
    return drawn.select(
        key, *parts,
        (low + (high - low) * (at - F.floor(at))).cast("float").alias("notional_amount"),
        utc_timestamp(F.col("report.day"), second).alias("reporting_timestamp"),
    )


def draw_contracts(keys: DataFrame, key: str, patterns: Patterns, counterparties: DataFrame, seed: int) -> DataFrame:
    """One contract per distinct number in ``key``, drawn from ``patterns``; ``key`` stays as a column."""
    k = F.col(key)
    drawn = _with_parts(keys, key, patterns, seed, list(PARTS))

    def name(side: int):
        return F.coalesce(F.col(f"side_{side}.name"), random_string_expr(k, seed, f"name_{side}"))

    contracts = drawn.select(
        key,
        unique_id_expr(k, seed, "lookalike").alias("id"),
        F.when(F.col("trade.has_trade_id"), sparse_key_expr(k, seed, "trade_id", "trade_", 100_000, 10_000_000, 0.0)).alias("trade_id"),
        *(name(side).alias(f"counterparty_id_{side}") for side in (1, 2)),
        *(F.col(f"side_{side}.{c}").alias(f"counterparty_{c}_{side}") for c in ("jurisdiction", "sector") for side in (1, 2)),
        F.col("side_1.currency").alias("notional_currency"),
        "notional_amount",
        "reporting_timestamp",
        F.col("execution.day").alias("execution_date"),
    )
    return with_bank_attributes(contracts, counterparties)


def _hinted(df: DataFrame) -> DataFrame:
    """``df``, already computed, to be sent to every task if it has few rows."""
    return F.broadcast(df) if df.count() <= FEW_ROWS else df


def repeated_keys(
    source: DataFrame, keys: DataFrame, key: str, patterns: Patterns, counterparties: DataFrame, seed: int
) -> DataFrame:
    """The numbers in ``key``, all below 2^48, whose contract has an id of ``source``, or parties, amount and time of one of its contracts.

    A drawn id ends with its number, so the source's own ids tell which numbers lead to them. Whole contracts are
    drawn only for the numbers whose amount and time occur together in the source.
    """
    spelled = F.conv(F.concat(F.substring("id", 20, 4), F.substring("id", 25, 12)), 16, 10).try_cast("bigint")
    # A number below 2^48 leaves the fourth group zero, which spares most other ids the rest of the comparison.
    ends = source.where(F.substring("id", 20, 4) == "0000").select("id", spelled.alias(key))
    taken = ends.where(F.col("id") == unique_id_expr(F.col(key), seed, "lookalike")).select(key).checkpoint()
    moment = ["notional_amount", "reporting_timestamp"]
    drawn = _with_parts(keys, key, patterns, seed, ["side_1", "report"]).select(key, *moment)
    near = _hinted(drawn.join(source.select(*moment), moment, "left_semi").checkpoint())
    contracts = draw_contracts(keys.join(near.select(key), key, "left_semi"), key, patterns, counterparties, seed)
    same = ["counterparty_id_1", "counterparty_id_2", *moment]
    held = source.select(*same).join(near.select(*moment), moment, "left_semi")
    repeats = contracts.join(held, same, "left_semi").select(key)
    if not taken.isEmpty():
        repeats = repeats.union(keys.join(_hinted(taken), key, "left_semi").select(key)).distinct()
    return repeats.checkpoint()


def write_lookalikes(
    source: DataFrame, patterns: DataFrame, counterparties: DataFrame, rows: int, database: str,
    seed: int = DEFAULT_SEED, table: str = "contracts_lookalike",
) -> DataFrame:
    """Write ``rows`` contracts drawn from ``patterns`` to a table and return it.

    None has an id of ``source``, or both parties, the amount and the reporting time of one of its
    contracts: such rows are drawn anew. The same patterns and seed give the same rows for any number of tasks.
    """
    spark = source.sparkSession
    work_dir(spark)  # sets the checkpoint folder of a local session
    ready = Patterns.of(patterns)
    keys = generate_table(spark, rows, 0, files_for(rows), column="_row")
    for attempt in range(ATTEMPTS):
        repeats = repeated_keys(source, keys, "_row", ready, counterparties, seed + attempt)
        drawn = draw_contracts(keys, "_row", ready, counterparties, seed + attempt)
        append_table(conform(drawn.join(_hinted(repeats), "_row", "left_anti"), CONTRACTS_SCHEMA), database, table)
        if repeats.isEmpty():
            return spark.table(qualified(database, table))
        keys = repeats
    raise RuntimeError("the source leaves too little room for contracts that differ from its own")


def generate_lookalike_contracts(spark: SparkSession, tables_dir: str, factor: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """``factor`` times as many new contracts as there are clean ones, with the same skew.

    The learned patterns stay in the table ``contract_patterns`` for later runs.
    """
    database, _ = scratch_database(spark, "lookalikes")
    source = build_clean_contracts(spark, tables_dir)
    append_table(learn_patterns(source), database, "contract_patterns")
    patterns = spark.table(qualified(database, "contract_patterns"))
    return write_lookalikes(source, patterns, read_table(spark, tables_dir, "counterparties"), factor * source.count(), database, seed)
