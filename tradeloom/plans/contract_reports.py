"""Reports over the contracts table.

Each job is a function of ``(spark, tables_dir)`` that reads the raw tables and returns a
lazy DataFrame; the logic lives in a DataFrame-level function beside it so it can run on
any contracts data. Most reports count a contract once: rows with the same ``id`` are
copies left by re-run appends, so they first keep one row per id, projected to the
columns they need. The ``*_SQL`` constants state the same results in DuckDB SQL over
tables of the same names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.timecols import MICROS_PER_SECOND, seconds_between, utc_date, utc_micros_of_day
from tradeloom.operators.layout import logical_bytes, size_profile
from tradeloom.operators.profile import (
    approx_distinct,
    approx_quantiles,
    column_profile,
    heavy_hitters,
    hot_values,
)
from tradeloom.operators.quality import UUID_TEXT, distinct_by_id, strip, unknown_values
from tradeloom.operators.windows import join_on_keys, ordered_scan, rolling_rows, top_n_per_group, value_ranks
from tradeloom.session import read_table

DISTINCT_CONTRACTS = "WITH d AS (SELECT DISTINCT * FROM contracts)"


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw contracts table of ``tables_dir``."""
    return read_table(spark, tables_dir, "contracts")


def _sides(d: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Stack side 1 and side 2 of each contract: ``columns`` maps an output name to its
    (side-1 column, side-2 column); adds ``side``."""
    return d.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(side).alias("side"), *[F.col(pair[side - 1]).alias(name) for name, pair in columns.items()])
                    for side in (1, 2)
                ]
            )
        ),
        *[c for c in d.columns if c not in {p for pair in columns.values() for p in pair}],
    )


# --- attribute conflicts -----------------------------------------------------------------

COUNTERPARTY_ATTRIBUTE_CONFLICTS_SQL = f"""
{DISTINCT_CONTRACTS},
sides AS (
  SELECT counterparty_id_1 AS party, counterparty_sector_1 AS sector,
         counterparty_jurisdiction_1 AS jurisdiction, 1 AS side FROM d
  UNION ALL
  SELECT counterparty_id_2, counterparty_sector_2, counterparty_jurisdiction_2, 2 FROM d)
SELECT c.name, CAST(s.side AS INTEGER) AS side, COUNT(*) AS contracts,
       CAST(SUM(CASE WHEN s.sector IS DISTINCT FROM c.sector THEN 1 ELSE 0 END) AS BIGINT) AS sector_mismatches,
       CAST(SUM(CASE WHEN s.jurisdiction IS DISTINCT FROM c.jurisdiction THEN 1 ELSE 0 END) AS BIGINT)
         AS jurisdiction_mismatches
FROM sides s JOIN counterparties c ON s.party = c.name
GROUP BY c.name, s.side
"""


def attribute_conflicts(contracts_df: DataFrame, pool: DataFrame) -> DataFrame:
    """Per pooled bank and side: matching contracts and how many carry another sector or jurisdiction."""
    d = distinct_by_id(
        contracts_df,
        ["counterparty_id_1", "counterparty_id_2", "counterparty_sector_1", "counterparty_sector_2",
         "counterparty_jurisdiction_1", "counterparty_jurisdiction_2"],
    )
    sides = _sides(
        d,
        {
            "party": ("counterparty_id_1", "counterparty_id_2"),
            "sector": ("counterparty_sector_1", "counterparty_sector_2"),
            "jurisdiction": ("counterparty_jurisdiction_1", "counterparty_jurisdiction_2"),
        },
    )
    banks = pool.select("name", F.col("sector").alias("bank_sector"), F.col("jurisdiction").alias("bank_jurisdiction"))
    matched = sides.join(banks, sides["party"] == banks["name"], "inner")
    return matched.groupBy("name", F.col("side").cast("int").alias("side")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(F.when(~F.col("sector").eqNullSafe(F.col("bank_sector")), 1).otherwise(0)).cast("bigint").alias(
            "sector_mismatches"),
        F.sum(F.when(~F.col("jurisdiction").eqNullSafe(F.col("bank_jurisdiction")), 1).otherwise(0)).cast(
            "bigint").alias("jurisdiction_mismatches"),
    )


def counterparty_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pooled bank and side, contracts whose sector or jurisdiction differ from the bank's fixed ones."""
    return attribute_conflicts(contracts(spark, tables_dir), read_table(spark, tables_dir, "counterparties"))


# --- simple lists and counts ------------------------------------------------------------

SELF_DEALING_CONTRACTS_SQL = """
SELECT DISTINCT id, counterparty_id_1, notional_currency, notional_amount
FROM contracts WHERE counterparty_id_1 = counterparty_id_2
"""


def self_dealing(contracts_df: DataFrame) -> DataFrame:
    """Contracts, one per id, whose two counterparties are the same text."""
    cols = ["id", "counterparty_id_1", "notional_currency", "notional_amount"]
    same = contracts_df.where(F.col("counterparty_id_1") == F.col("counterparty_id_2"))
    return distinct_by_id(same, cols)


def self_dealing_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts whose two counterparties are the same party (exact text)."""
    return self_dealing(contracts(spark, tables_dir))


REPORTED_BEFORE_EXECUTION_SQL = """
WITH d AS (SELECT DISTINCT id, notional_currency, reporting_timestamp, execution_date
           FROM contracts WHERE execution_date IS NOT NULL)
SELECT notional_currency, COUNT(*) AS contracts,
       CAST(SUM(CASE WHEN CAST(timezone('UTC', reporting_timestamp) AS DATE) < execution_date THEN 1 ELSE 0 END)
            AS BIGINT) AS reported_early,
       SUM(CASE WHEN CAST(timezone('UTC', reporting_timestamp) AS DATE) < execution_date THEN 1 ELSE 0 END)
         / CAST(COUNT(*) AS DOUBLE) AS share
FROM d GROUP BY notional_currency
"""


def reported_early(contracts_df: DataFrame) -> DataFrame:
    """Per currency: contracts with an execution date, those reported on an earlier UTC day, and their share."""
    d = distinct_by_id(
        contracts_df.where(F.col("execution_date").isNotNull()),
        ["notional_currency", "reporting_timestamp", "execution_date"],
    )
    early = F.when(utc_date("reporting_timestamp") < F.col("execution_date"), 1).otherwise(0)
    return d.groupBy("notional_currency").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(early).cast("bigint").alias("reported_early"),
        (F.sum(early) / F.count(F.lit(1))).cast("double").alias("share"),
    )


def reported_before_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency, contracts reported on a UTC day before their execution date."""
    return reported_early(contracts(spark, tables_dir))


TRADE_ID_MULTIPLICITY_SQL = """
WITH d AS (SELECT DISTINCT id, trade_id, reporting_timestamp FROM contracts)
SELECT trade_id, COUNT(*) AS contracts, MIN(reporting_timestamp) AS first_reported,
       MAX(reporting_timestamp) AS last_reported
FROM d WHERE trade_id IS NOT NULL AND trade_id <> ''
GROUP BY trade_id HAVING COUNT(*) >= 2
"""


def shared_trade_ids(contracts_df: DataFrame) -> DataFrame:
    """Non-blank trade ids held by two or more contracts, with their first and last report."""
    keyed = contracts_df.where(F.col("trade_id").isNotNull() & (F.col("trade_id") != ""))
    d = distinct_by_id(keyed, ["trade_id", "reporting_timestamp"])
    return (
        d.groupBy("trade_id")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.min("reporting_timestamp").alias("first_reported"),
            F.max("reporting_timestamp").alias("last_reported"),
        )
        .where(F.col("contracts") >= 2)
    )


def trade_id_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade ids held by more than one contract, with their first and last report."""
    return shared_trade_ids(contracts(spark, tables_dir))


COUNTERPARTY_EXPOSURE_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_id_1, counterparty_id_2, notional_currency, notional_amount
           FROM contracts),
sides AS (SELECT counterparty_id_1 AS party, notional_currency, notional_amount, 1 AS side FROM d
          UNION ALL SELECT counterparty_id_2, notional_currency, notional_amount, 2 FROM d)
SELECT party, notional_currency,
       CAST(SUM(CASE WHEN side = 1 THEN 1 ELSE 0 END) AS BIGINT) AS as_side_1,
       CAST(SUM(CASE WHEN side = 2 THEN 1 ELSE 0 END) AS BIGINT) AS as_side_2,
       SUM(CAST(notional_amount AS DOUBLE)) AS gross_notional
FROM sides GROUP BY party, notional_currency
"""


def exposure_by_party(contracts_df: DataFrame) -> DataFrame:
    """Per party and currency: contracts as side 1 and as side 2, and gross notional over both roles."""
    d = distinct_by_id(contracts_df, ["counterparty_id_1", "counterparty_id_2", "notional_currency", "notional_amount"])
    sides = _sides(d, {"party": ("counterparty_id_1", "counterparty_id_2")})
    return sides.groupBy("party", "notional_currency").agg(
        F.sum(F.when(F.col("side") == 1, 1).otherwise(0)).cast("bigint").alias("as_side_1"),
        F.sum(F.when(F.col("side") == 2, 1).otherwise(0)).cast("bigint").alias("as_side_2"),
        F.sum(F.col("notional_amount").cast("double")).alias("gross_notional"),
    )


def counterparty_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's contracts and gross notional per currency, over both sides of every contract."""
    return exposure_by_party(contracts(spark, tables_dir))


NOTIONAL_BY_CURRENCY_DAY_SQL = """
WITH d AS (SELECT DISTINCT id, notional_currency, execution_date, notional_amount FROM contracts)
SELECT notional_currency, execution_date, COUNT(*) AS contracts,
       SUM(CAST(notional_amount AS DOUBLE)) AS total_notional,
       CAST(SUM(CASE WHEN notional_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_amounts
FROM d GROUP BY notional_currency, execution_date
"""


def notional_per_currency_day(contracts_df: DataFrame) -> DataFrame:
    """Per currency and execution date: contracts, notional total and contracts without an amount."""
    d = distinct_by_id(contracts_df, ["notional_currency", "execution_date", "notional_amount"])
    return d.groupBy("notional_currency", "execution_date").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(F.col("notional_amount").cast("double")).alias("total_notional"),
        F.sum(F.when(F.col("notional_amount").isNull(), 1).otherwise(0)).cast("bigint").alias("null_amounts"),
    )


def notional_by_currency_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts and notional per currency and execution date."""
    return notional_per_currency_day(contracts(spark, tables_dir))


JURISDICTION_SECTOR_CUBE_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_jurisdiction_1, counterparty_sector_1, notional_amount FROM contracts)
SELECT counterparty_jurisdiction_1, counterparty_sector_1,
       GROUPING(counterparty_jurisdiction_1) = 1 AS all_jurisdictions,
       GROUPING(counterparty_sector_1) = 1 AS all_sectors,
       COUNT(*) AS contracts, SUM(CAST(notional_amount AS DOUBLE)) AS total_notional
FROM d GROUP BY CUBE (counterparty_jurisdiction_1, counterparty_sector_1)
"""


def jurisdiction_sector_totals(contracts_df: DataFrame) -> DataFrame:
    """Contracts and notional per side-one jurisdiction and sector, with subtotals and a grand total."""
    d = distinct_by_id(contracts_df, ["counterparty_jurisdiction_1", "counterparty_sector_1", "notional_amount"])
    return d.cube("counterparty_jurisdiction_1", "counterparty_sector_1").agg(
        (F.grouping("counterparty_jurisdiction_1") == 1).alias("all_jurisdictions"),
        (F.grouping("counterparty_sector_1") == 1).alias("all_sectors"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum(F.col("notional_amount").cast("double")).alias("total_notional"),
    )


def jurisdiction_sector_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts and notional for every side-one jurisdiction and sector pair, with subtotals and a total."""
    return jurisdiction_sector_totals(contracts(spark, tables_dir))


# --- rankings and windows -----------------------------------------------------------------

TOP_CONTRACTS_PER_COUNTERPARTY_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_id_1, notional_currency, notional_amount FROM contracts
           WHERE notional_amount IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY counterparty_id_1, notional_currency
                                   ORDER BY notional_amount DESC, id ASC) AS position FROM d)
SELECT counterparty_id_1, notional_currency, CAST(position AS INTEGER) AS position, id, notional_amount
FROM r WHERE position <= 3
"""


def largest_contracts(contracts_df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest contracts per side-one counterparty and currency, ties broken by id."""
    d = distinct_by_id(
        contracts_df.where(F.col("notional_amount").isNotNull()),
        ["counterparty_id_1", "notional_currency", "notional_amount"],
    )
    top = top_n_per_group(
        d,
        ["counterparty_id_1", "notional_currency"],
        [F.col("notional_amount").desc(), F.col("id").asc()],
        n,
    )
    return top.select(
        "counterparty_id_1", "notional_currency", F.col("position").cast("int"), "id", "notional_amount"
    )


def top_contracts_per_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest contracts of each side-one counterparty in each currency."""
    return largest_contracts(contracts(spark, tables_dir))


COUNTERPARTY_RANK_IN_JURISDICTION_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_jurisdiction_1, counterparty_id_1 FROM contracts),
c AS (SELECT counterparty_jurisdiction_1, counterparty_id_1, COUNT(*) AS contracts FROM d GROUP BY 1, 2)
SELECT counterparty_jurisdiction_1, counterparty_id_1, contracts,
       CAST(rank() OVER w AS INTEGER) AS rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank
FROM c WINDOW w AS (PARTITION BY counterparty_jurisdiction_1 ORDER BY contracts DESC)
"""


def rank_in_jurisdiction(contracts_df: DataFrame) -> DataFrame:
    """Contracts per (jurisdiction, side-one counterparty) with rank and dense rank within the jurisdiction."""
    d = distinct_by_id(contracts_df, ["counterparty_jurisdiction_1", "counterparty_id_1"])
    counts = d.groupBy("counterparty_jurisdiction_1", "counterparty_id_1").agg(F.count(F.lit(1)).alias("contracts"))
    ranks = value_ranks(counts, ["counterparty_jurisdiction_1"], "contracts", descending=True)
    joined = join_on_keys(counts, ranks, ["counterparty_jurisdiction_1", "contracts"], how="inner")
    return joined.select("counterparty_jurisdiction_1", "counterparty_id_1", "contracts", "rank", "dense_rank")


def counterparty_rank_in_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-one counterparties ranked within their reported jurisdiction by number of contracts."""
    return rank_in_jurisdiction(contracts(spark, tables_dir))


CONTRACT_PERCENTILE_IN_CURRENCY_SQL = """
WITH d AS (SELECT DISTINCT id, notional_currency, notional_amount FROM contracts WHERE notional_amount IS NOT NULL)
SELECT id, notional_currency, notional_amount,
       percent_rank() OVER w AS percent_rank, cume_dist() OVER w AS cume_dist
FROM d WINDOW w AS (PARTITION BY notional_currency ORDER BY notional_amount)
"""


def percentile_in_currency(contracts_df: DataFrame) -> DataFrame:
    """percent_rank and cume_dist of each amount in its currency, from ranks of the distinct
    (currency, amount) values; a hot currency never lands in one task."""
    d = distinct_by_id(
        contracts_df.where(F.col("notional_amount").isNotNull()), ["notional_currency", "notional_amount"]
    )
    ranks = value_ranks(d, ["notional_currency"], "notional_amount", descending=False)
    sizes = ranks.groupBy("notional_currency").agg(F.max("at_or_before").alias("_n"))
    stats = join_on_keys(ranks, sizes, ["notional_currency"])
    j = join_on_keys(d, stats, ["notional_currency", "notional_amount"])
    n = F.col("_n")
    return j.select(
        "id",
        "notional_currency",
        "notional_amount",
        F.when(n > 1, (F.col("rank") - 1) / (n - 1)).otherwise(F.lit(0.0)).cast("double").alias("percent_rank"),
        (F.col("at_or_before") / n).cast("double").alias("cume_dist"),
    )


def contract_percentile_in_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's notional placed within the distribution of its currency."""
    return percentile_in_currency(contracts(spark, tables_dir))


COUNTERPARTY_RUNNING_NOTIONAL_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_id_1, notional_currency, reporting_timestamp, notional_amount
           FROM contracts)
SELECT id, counterparty_id_1, notional_currency, reporting_timestamp,
       COUNT(*) OVER w AS running_contracts, SUM(CAST(notional_amount AS DOUBLE)) OVER w AS running_notional
FROM d WINDOW w AS (PARTITION BY counterparty_id_1, notional_currency ORDER BY reporting_timestamp, id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_notional(contracts_df: DataFrame, chunks: int | None = None) -> DataFrame:
    """Running contract count and notional per side-one counterparty and currency over reporting time."""
    d = distinct_by_id(contracts_df, ["counterparty_id_1", "notional_currency", "reporting_timestamp", "notional_amount"])
    scanned = ordered_scan(
        d.withColumn("_amount", F.col("notional_amount").cast("double")),
        ["counterparty_id_1", "notional_currency"],
        [F.col("reporting_timestamp").asc(), F.col("id").asc()],
        sums={"running_notional": "_amount"},
        row_number="running_contracts",
        chunks=chunks,
    )
    return scanned.select(
        "id", "counterparty_id_1", "notional_currency", "reporting_timestamp", "running_contracts", "running_notional"
    )


def counterparty_running_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running notional and contract count of each side-one counterparty and currency over reporting time."""
    return running_notional(contracts(spark, tables_dir))


COUNTERPARTY_ROLLING_7DAY_NOTIONAL_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_id_1, notional_currency, reporting_timestamp, notional_amount
           FROM contracts),
daily AS (SELECT counterparty_id_1, notional_currency, CAST(timezone('UTC', reporting_timestamp) AS DATE) AS day,
                 COUNT(*) AS day_contracts, SUM(CAST(notional_amount AS DOUBLE)) AS day_notional
          FROM d GROUP BY 1, 2, 3)
SELECT counterparty_id_1, notional_currency, day, day_contracts, day_notional,
       CAST(SUM(day_contracts) OVER w AS BIGINT) AS week_contracts, SUM(day_notional) OVER w AS week_notional
FROM daily WINDOW w AS (PARTITION BY counterparty_id_1, notional_currency ORDER BY day
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def rolling_week(contracts_df: DataFrame) -> DataFrame:
    """Daily totals first (map-side combined), then a 7-day RANGE window over days.

    After the daily aggregation a group has at most one row per calendar day, so the
    per-group window is bounded by the time span, not by the group's contract count.
    """
    d = distinct_by_id(contracts_df, ["counterparty_id_1", "notional_currency", "reporting_timestamp", "notional_amount"])
    daily = d.groupBy("counterparty_id_1", "notional_currency", utc_date("reporting_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("day_contracts"),
        F.sum(F.col("notional_amount").cast("double")).alias("day_notional"),
    )
    w = (
        Window.partitionBy("counterparty_id_1", "notional_currency")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily.select(
        "counterparty_id_1",
        "notional_currency",
        "day",
        "day_contracts",
        "day_notional",
        F.sum("day_contracts").over(w).cast("bigint").alias("week_contracts"),
        F.sum("day_notional").over(w).alias("week_notional"),
    )


def counterparty_rolling_7day_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and trailing seven-day contracts and notional per side-one counterparty and currency."""
    return rolling_week(contracts(spark, tables_dir))


COUNTERPARTY_MOVING_NOTIONAL_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_id_1, reporting_timestamp, notional_amount FROM contracts)
SELECT id, counterparty_id_1, reporting_timestamp,
       SUM(CAST(notional_amount AS DOUBLE)) OVER w AS moving_notional,
       COUNT(notional_amount) OVER w AS moving_amounts,
       AVG(CAST(notional_amount AS DOUBLE)) OVER w AS moving_average
FROM d WINDOW w AS (PARTITION BY counterparty_id_1 ORDER BY reporting_timestamp, id
                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def moving_notional(contracts_df: DataFrame, contracts_back: int = 4, chunks: int | None = None) -> DataFrame:
    """Notional over each contract and the ``contracts_back`` before it of the same side-one
    counterparty, by reporting time then id: sum, number of amounts and their average."""
    d = distinct_by_id(contracts_df, ["counterparty_id_1", "reporting_timestamp", "notional_amount"])
    rolled = rolling_rows(
        d.withColumn("_amount", F.col("notional_amount").cast("double")),
        ["counterparty_id_1"],
        [F.col("reporting_timestamp").asc(), F.col("id").asc()],
        "_amount",
        -int(contracts_back),
        0,
        sum_name="moving_notional",
        count_name="moving_amounts",
        chunks=chunks,
    )
    return rolled.select(
        "id", "counterparty_id_1", "reporting_timestamp", "moving_notional", "moving_amounts",
        F.try_divide(F.col("moving_notional"), F.col("moving_amounts")).alias("moving_average"),
    )


def counterparty_moving_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and average notional of each contract and the four before it, per side-one counterparty."""
    return moving_notional(contracts(spark, tables_dir))


COUNTERPARTY_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_id_1, reporting_timestamp FROM contracts)
SELECT id, counterparty_id_1, reporting_timestamp, lag(id) OVER w AS previous_id,
       (epoch_us(reporting_timestamp) - epoch_us(lag(reporting_timestamp) OVER w)) / 1000000.0 AS gap_seconds
FROM d WINDOW w AS (PARTITION BY counterparty_id_1 ORDER BY reporting_timestamp, id)
"""


def reporting_gaps(contracts_df: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each contract with the previous one of its side-one counterparty and the seconds between them."""
    d = distinct_by_id(contracts_df, ["counterparty_id_1", "reporting_timestamp"])
    scanned = ordered_scan(
        d,
        ["counterparty_id_1"],
        [F.col("reporting_timestamp").asc(), F.col("id").asc()],
        previous={"previous_id": "id", "_previous_ts": "reporting_timestamp"},
        row_number=None,
        chunks=chunks,
    )
    return scanned.select(
        "id",
        "counterparty_id_1",
        "reporting_timestamp",
        "previous_id",
        seconds_between("_previous_ts", "reporting_timestamp").cast("double").alias("gap_seconds"),
    )


def counterparty_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each contract, the previous contract of the same side-one counterparty and the seconds since it."""
    return reporting_gaps(contracts(spark, tables_dir))


# --- checks against the vocabularies and the pool ------------------------------------------

CONTRACTS_OUTSIDE_OFFICE_HOURS_SQL = """
SELECT DISTINCT id, reporting_timestamp FROM contracts
WHERE epoch_us(reporting_timestamp) % 86400000000 < 28800000000
   OR epoch_us(reporting_timestamp) % 86400000000 >= 57600000000
"""


def outside_office_hours(contracts_df: DataFrame, start_hour: int = 8, end_hour: int = 16) -> DataFrame:
    """Contracts, one per id, reported before ``start_hour`` or from ``end_hour`` UTC."""
    of_day = utc_micros_of_day("reporting_timestamp")
    outside = (of_day < F.lit(start_hour * 3600 * MICROS_PER_SECOND)) | (
        of_day >= F.lit(end_hour * 3600 * MICROS_PER_SECOND)
    )
    return distinct_by_id(contracts_df.where(outside), ["reporting_timestamp"])


def contracts_outside_office_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts reported before 08:00 or from 16:00 UTC."""
    return outside_office_hours(contracts(spark, tables_dir))


CURRENCY_MIX_CHECK_SQL = r"""
WITH d AS (SELECT DISTINCT id, notional_currency FROM contracts),
c AS (SELECT upper(regexp_replace(notional_currency, '^\s+|\s+$', '', 'g')) AS currency, COUNT(*) AS contracts
      FROM d GROUP BY 1)
SELECT c.currency, c.contracts, c.contracts / CAST(SUM(c.contracts) OVER () AS DOUBLE) AS observed_share,
       v.weight AS expected_share
FROM c LEFT JOIN vocabularies v ON v.kind = 'currency' AND v.value = c.currency
"""


def currency_mix(contracts_df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per trimmed, upper-cased currency: contracts, observed share and intended share."""
    d = distinct_by_id(contracts_df, ["notional_currency"])
    counted = d.groupBy(F.upper(strip("notional_currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("contracts")
    )
    weights = vocab.where(F.col("kind") == "currency").select(F.col("value").alias("currency"), F.col("weight"))
    # one row per currency: the total over that small table needs no second pass over the data
    total = F.sum("contracts").over(Window.partitionBy())
    return counted.join(weights, "currency", "left").select(
        "currency",
        "contracts",
        (F.col("contracts") / total).cast("double").alias("observed_share"),
        F.col("weight").cast("double").alias("expected_share"),
    )


def currency_mix_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed share of each (trimmed, upper-cased) currency against its intended share."""
    return currency_mix(contracts(spark, tables_dir), read_table(spark, tables_dir, "vocabularies"))


COUNTERPARTY_ENRICHMENT_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_id_1, counterparty_id_2 FROM contracts)
SELECT d.id, a.slot AS slot_1, a.sector AS pool_sector_1, a.jurisdiction AS pool_jurisdiction_1,
       b.slot AS slot_2, b.sector AS pool_sector_2, b.jurisdiction AS pool_jurisdiction_2
FROM d LEFT JOIN counterparties a ON d.counterparty_id_1 = a.name
       LEFT JOIN counterparties b ON d.counterparty_id_2 = b.name
"""


def enrich_with_pool(contracts_df: DataFrame, pool: DataFrame) -> DataFrame:
    """Each contract with the pooled bank record (slot, sector, jurisdiction) of each side, where one matches."""
    d = distinct_by_id(contracts_df, ["counterparty_id_1", "counterparty_id_2"])
    out = d
    for side in (1, 2):
        bank = pool.select(
            F.col("name").alias(f"_name_{side}"),
            F.col("slot").alias(f"slot_{side}"),
            F.col("sector").alias(f"pool_sector_{side}"),
            F.col("jurisdiction").alias(f"pool_jurisdiction_{side}"),
        )
        out = out.join(bank, out[f"counterparty_id_{side}"] == bank[f"_name_{side}"], "left")
    return out.select(
        "id", "slot_1", "pool_sector_1", "pool_jurisdiction_1", "slot_2", "pool_sector_2", "pool_jurisdiction_2"
    )


def counterparty_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract with the pooled bank record of each side whose name matches exactly."""
    return enrich_with_pool(contracts(spark, tables_dir), read_table(spark, tables_dir, "counterparties"))


VOCABULARY_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_jurisdiction_1, counterparty_jurisdiction_2, counterparty_sector_1,
                  counterparty_sector_2, notional_currency FROM contracts),
v AS (SELECT 'counterparty_jurisdiction_1' AS column_name, 'jurisdiction' AS kind, counterparty_jurisdiction_1 AS value FROM d
      UNION ALL SELECT 'counterparty_jurisdiction_2', 'jurisdiction', counterparty_jurisdiction_2 FROM d
      UNION ALL SELECT 'counterparty_sector_1', 'sector', counterparty_sector_1 FROM d
      UNION ALL SELECT 'counterparty_sector_2', 'sector', counterparty_sector_2 FROM d
      UNION ALL SELECT 'notional_currency', 'currency', notional_currency FROM d)
SELECT column_name, value, COUNT(*) AS contracts FROM v
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocabularies w WHERE w.kind = v.kind AND w.value = v.value)
GROUP BY column_name, value
"""

CODE_COLUMNS = {
    "counterparty_jurisdiction_1": "jurisdiction",
    "counterparty_jurisdiction_2": "jurisdiction",
    "counterparty_sector_1": "sector",
    "counterparty_sector_2": "sector",
    "notional_currency": "currency",
}


def unknown_codes(contracts_df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per code column and value: contracts holding a value no vocabulary entry of its kind equals."""
    d = distinct_by_id(contracts_df, list(CODE_COLUMNS))
    return unknown_values(d, vocab, CODE_COLUMNS)


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and sector values in contracts that no vocabulary value of their kind equals."""
    return unknown_codes(contracts(spark, tables_dir), read_table(spark, tables_dir, "vocabularies"))


# --- profiles --------------------------------------------------------------------------------


def column_profile_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and range of every contracts column, over all rows."""
    return column_profile(contracts(spark, tables_dir))


HOT_KEY_REPORT_SQL = """
WITH v AS (SELECT 'counterparty_id_1' AS column_name, counterparty_id_1 AS value FROM contracts
           UNION ALL SELECT 'counterparty_id_2', counterparty_id_2 FROM contracts
           UNION ALL SELECT 'trade_id', trade_id FROM contracts),
c AS (SELECT column_name, value, COUNT(*) AS rows FROM v GROUP BY column_name, value),
t AS (SELECT COUNT(*) AS n FROM contracts)
SELECT column_name, value, rows, rows / CAST(n AS DOUBLE) AS share FROM c, t WHERE rows > 0.05 * n
"""


def hot_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the key columns holding more than five percent of all contract rows."""
    return hot_values(contracts(spark, tables_dir), ["counterparty_id_1", "counterparty_id_2", "trade_id"], 0.05)


SIZE_PROFILE_CONTRACTS_SQL = """
WITH b AS (
  SELECT notional_currency,
         COALESCE(strlen(id), 0) + COALESCE(strlen(trade_id), 0) + COALESCE(strlen(counterparty_id_1), 0)
         + COALESCE(strlen(counterparty_id_2), 0) + COALESCE(strlen(counterparty_jurisdiction_1), 0)
         + COALESCE(strlen(counterparty_jurisdiction_2), 0) + COALESCE(strlen(counterparty_sector_1), 0)
         + COALESCE(strlen(counterparty_sector_2), 0) + COALESCE(strlen(notional_currency), 0)
         + CASE WHEN notional_amount IS NULL THEN 0 ELSE 4 END
         + CASE WHEN reporting_timestamp IS NULL THEN 0 ELSE 8 END
         + CASE WHEN execution_date IS NULL THEN 0 ELSE 4 END AS bytes
  FROM contracts)
SELECT notional_currency, COUNT(*) AS rows, CAST(SUM(bytes) AS BIGINT) AS logical_bytes,
       CAST(GREATEST(1, CEIL(SUM(bytes) / 134217728.0)) AS BIGINT) AS partitions_needed
FROM b GROUP BY notional_currency
"""


def size_profile_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical bytes of contracts per currency and the partitions needed at 128 MiB each."""
    return size_profile(contracts(spark, tables_dir), ["notional_currency"], 134_217_728)


# --- approximate summaries ---------------------------------------------------------------


def approx_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct side-one counterparties per reported jurisdiction (about 1% error)."""
    c = contracts(spark, tables_dir)
    return approx_distinct(c, ["counterparty_jurisdiction_1"], "counterparty_id_1", rsd=0.01)


APPROX_HEAVY_COUNTERPARTIES_SQL = """
WITH c AS (SELECT counterparty_id_1, COUNT(*) AS estimated_rows FROM contracts GROUP BY counterparty_id_1),
t AS (SELECT COUNT(*) AS n FROM contracts)
SELECT counterparty_id_1, estimated_rows FROM c, t WHERE estimated_rows >= 0.05 * n
"""


def approx_heavy_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-one counterparties holding at least five percent of the contract rows."""
    return heavy_hitters(contracts(spark, tables_dir), "counterparty_id_1", 0.05)


def approx_notional_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quartiles and 99th percentile of notional per currency, one row per contract id."""
    d = distinct_by_id(contracts(spark, tables_dir), ["notional_currency", "notional_amount"])
    q = approx_quantiles(d, ["notional_currency"], "notional_amount", [0.25, 0.5, 0.75, 0.99])
    return q.select("notional_currency", "p", F.col("value").cast("float").alias("value"))


# --- scans and samples -----------------------------------------------------------------------

SCAN_CONTRACTS_SQL = """
SELECT id, counterparty_id_1, notional_amount, execution_date FROM contracts
WHERE notional_currency = 'EUR' AND execution_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
"""


def scan_window(
    contracts_df: DataFrame, currency: str = "EUR", first: dt.date = dt.date(2026, 5, 1),
    last: dt.date = dt.date(2026, 5, 31),
) -> DataFrame:
    """Selected columns of the contracts in one currency over an execution-date window.

    The predicates are plain comparisons on stored columns, so they reach the file scan as
    pushed filters and the scan reads only the four output columns plus the two filtered.
    """
    kept = contracts_df.where(
        (F.col("notional_currency") == currency) & F.col("execution_date").between(F.lit(first), F.lit(last))
    )
    return kept.select("id", "counterparty_id_1", "notional_amount", "execution_date")


def scan_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro contracts executed in May 2026, four columns."""
    return scan_window(contracts(spark, tables_dir))


def sample_rows(table: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row of a table read from files independently with probability ``fraction``.

    The draw hashes the seed with the row's file and place in it, so the same seed over the same
    files gives the same rows, however Spark splits them into tasks.
    """
    draw = F.xxhash64(F.lit(int(seed)), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return table.where(F.pmod(draw, F.lit(1 << 53)) < int(fraction * (1 << 53)))


def sample_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of contract rows, repeats included."""
    return sample_rows(contracts(spark, tables_dir), 0.01, 42)



# --- repeated appends and session sizing ----------------------------------------------------

#: Microseconds from the start of UUID time, 1582-10-15, to 1970-01-01.
UUID_EPOCH_MICROS = 12_219_292_800_000_000

REPEATED_APPEND_STRETCHES_SQL = """
WITH c AS (
  SELECT id, COUNT(*) AS n, CAST('0x' || substr(id, 16, 3) || substr(id, 10, 4) || substr(id, 1, 8) AS BIGINT) AS ticks
  FROM contracts
  WHERE regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') GROUP BY id),
s AS (SELECT *, SUM(CASE WHEN n = 1 THEN 1 ELSE 0 END) OVER (ORDER BY ticks, id ROWS UNBOUNDED PRECEDING) AS breaks FROM c)
SELECT arg_min(id, (ticks, id)) AS first_id, arg_max(id, (ticks, id)) AS last_id, COUNT(*) AS contracts,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_rows,
       make_timestamptz(MIN(ticks) // 10 - 12219292800000000) AS first_created,
       make_timestamptz(MAX(ticks) // 10 - 12219292800000000) AS last_created
FROM s WHERE n > 1 GROUP BY breaks
"""


def repeated_stretches(contracts_df: DataFrame, chunks: int | None = None) -> DataFrame:
    """Longest runs of neighbouring contracts, by the creation time in their ids, that were stored repeatedly.

    A contract stored once ends a run, so the number of such contracts so far names the run.
    """
    ids = contracts_df.where(F.col("id").rlike(UUID_TEXT)).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    digits = F.concat(F.substring("id", 16, 3), F.substring("id", 10, 4), F.substring("id", 1, 8))
    timed = ids.withColumn("_ticks", F.conv(digits, 16, 10).cast("bigint"))
    single = F.when(F.col("_n") == 1, 1).otherwise(0)
    scanned = ordered_scan(
        timed, [], [F.col("_ticks").asc(), F.col("id").asc()], sums={"_breaks": single}, row_number=None, chunks=chunks
    )
    at = F.struct("_ticks", "id")
    runs = scanned.where("_n > 1").groupBy("_breaks").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("contracts"), F.sum("_n").alias("_rows")
    )

    def created(end: str) -> Column:
        return F.timestamp_micros(F.expr(f"{end}._ticks div 10") - UUID_EPOCH_MICROS)

    return runs.select(
        F.col("_first.id").alias("first_id"),
        F.col("_last.id").alias("last_id"),
        "contracts",
        (F.col("_rows") - F.col("contracts")).alias("extra_rows"),
        created("_first").alias("first_created"),
        created("_last").alias("last_created"),
    )


def repeated_append_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of contracts that a repeated load appended again."""
    return repeated_stretches(contracts(spark, tables_dir))


SESSION_SIZING_PLAN_SQL = f"""
WITH t AS (SELECT CAST(COALESCE(SUM(rows), 0) AS BIGINT) AS rows, CAST(COALESCE(SUM(logical_bytes), 0) AS BIGINT) AS logical_bytes
           FROM ({SIZE_PROFILE_CONTRACTS_SQL})),
p AS (SELECT *, GREATEST(1, (logical_bytes + 134217727) // 134217728) AS partitions FROM t),
b AS (SELECT *, (logical_bytes + partitions - 1) // partitions AS partition_bytes, (partitions + 11) // 12 AS executors FROM p)
SELECT rows, logical_bytes, partitions, partition_bytes, executors, 4 AS cores_per_executor,
       executors * 4 AS total_cores, partition_bytes * 16 AS executor_memory_bytes
FROM b
"""


def sizing_plan(
    df: DataFrame,
    target_bytes: int = 128 * 1024 * 1024,
    cores_per_executor: int = 4,
    partitions_per_core: int = 3,
    memory_factor: int = 4,
) -> DataFrame:
    """Executors, cores and memory for a session that processes ``df``, from its logical size.

    Each core works on ``partitions_per_core`` partitions of about ``target_bytes`` in turn and
    needs ``memory_factor`` bytes of memory per byte of a partition.
    """
    size = df.select(logical_bytes(df).alias("_bytes")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("logical_bytes")
    )

    def per(total: str, share: int | str) -> Column:
        return F.greatest(F.lit(1), F.expr(f"({total} + {share} - 1) div {share}"))

    return (
        size.withColumn("partitions", per("logical_bytes", target_bytes))
        .withColumn("partition_bytes", F.expr("(logical_bytes + partitions - 1) div partitions"))
        .withColumn("executors", per("partitions", cores_per_executor * partitions_per_core))
        .withColumn("cores_per_executor", F.lit(cores_per_executor))
        .withColumn("total_cores", F.col("executors") * cores_per_executor)
        .withColumn("executor_memory_bytes", F.col("partition_bytes") * (cores_per_executor * memory_factor))
    )


def session_sizing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session that the contracts table needs: executors, cores and memory."""
    return sizing_plan(contracts(spark, tables_dir))
