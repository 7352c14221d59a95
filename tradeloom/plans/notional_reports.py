"""Jobs on the notional of clean contracts: how much is open at once, and which amounts stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.timecols import utc_date, utc_timestamp
from tradeloom.operators.interval_tops import best_of_blocks, block_lists, daily_top
from tradeloom.operators.intervals import peak_open_total
from tradeloom.operators.windows import median_before
from tradeloom.plans.clean_contracts import BUILD_CLEAN_CONTRACTS_SQL, build_clean_contracts

#: Holds every amount as its exact decimal value, so that sums don't depend on the order of adding.
EXACT = "decimal(38,18)"

PEAK_OPEN_NOTIONAL_SQL = f"""
WITH clean AS ({BUILD_CLEAN_CONTRACTS_SQL}),
opened AS (SELECT *, CAST(execution_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS ends FROM clean
           WHERE execution_date > CAST(reporting_timestamp AT TIME ZONE 'UTC' AS DATE)),
sides AS (SELECT counterparty_id_1 AS party, * FROM opened
          UNION ALL SELECT counterparty_id_2, * FROM opened WHERE counterparty_id_2 <> counterparty_id_1),
moments AS (SELECT party, notional_currency, reporting_timestamp AS moment, CAST(notional_amount AS DOUBLE) AS change, 1 AS starts FROM sides
            UNION ALL SELECT party, notional_currency, ends, -CAST(notional_amount AS DOUBLE), 0 FROM sides),
changes AS (SELECT party, notional_currency, moment, SUM(CAST(change AS DECIMAL(38, 10))) AS change, SUM(starts) AS starts
            FROM moments GROUP BY ALL),
running AS (SELECT *, SUM(change) OVER (PARTITION BY party, notional_currency ORDER BY moment) AS total FROM changes)
SELECT party, notional_currency, CAST(MAX(total) AS DOUBLE) AS peak_notional,
       arg_min(moment, (-total, moment)) AS peak_at,
       CAST(SUM(starts) AS BIGINT) AS contracts
FROM running WHERE starts > 0 GROUP BY party, notional_currency
"""


def open_notional_peaks(clean: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per party and currency, the largest notional in contracts reported but not yet executed, and when.

    A contract is open until its execution date begins (UTC) and counts for both its parties, but once
    for a contract of a party with itself.
    """
    later = clean.where(F.col("execution_date") > utc_date("reporting_timestamp"))
    first, second = F.col("counterparty_id_1"), F.col("counterparty_id_2")
    parties = F.when(first == second, F.array(first)).otherwise(F.array(first, second))
    sides = later.select(
        F.explode(parties).alias("party"), "notional_currency", "reporting_timestamp",
        utc_timestamp("execution_date", F.lit(0)).alias("_ends"),
        F.col("notional_amount").cast("double").cast(EXACT).alias("_amount"),
    )
    peaks = peak_open_total(sides, ["party", "notional_currency"], "reporting_timestamp", "_ends", "_amount", chunks)
    return peaks.select(
        "party", "notional_currency", F.col("peak").cast("double").alias("peak_notional"), "peak_at",
        F.col("rows").alias("contracts"),
    )


def peak_open_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest notional that each party ever had open in a currency, and when."""
    return open_notional_peaks(build_clean_contracts(spark, tables_dir))


UNUSUAL_NOTIONAL_CHECK_SQL = f"""
WITH clean AS ({BUILD_CLEAN_CONTRACTS_SQL}),
compared AS (
  SELECT id, CAST(notional_amount AS DOUBLE) AS amount, COUNT(*) OVER w AS earlier_contracts,
         median(CAST(notional_amount AS DOUBLE)) OVER w AS usual_notional
  FROM clean WINDOW w AS (PARTITION BY counterparty_id_1, notional_currency ORDER BY reporting_timestamp, id
                          ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING))
SELECT id, earlier_contracts, usual_notional, amount / NULLIF(usual_notional, 0) AS times_usual FROM compared
"""


def compared_to_usual(clean: DataFrame, contracts_back: int = 1000, chunks: int | None = None) -> DataFrame:
    """Each contract's notional as a multiple of the median of the ``contracts_back`` before it, of the same
    side-one party and currency, by reporting time then id."""
    needed = ["counterparty_id_1", "notional_currency"]
    found = median_before(
        clean.select("id", *needed, "reporting_timestamp", "notional_amount"), needed,
        [F.col("reporting_timestamp").asc(), F.col("id").asc()], "notional_amount", contracts_back,
        median_name="usual_notional", count_name="earlier_contracts", chunks=chunks,
    )
    times = F.col("notional_amount").cast("double") / F.nullif("usual_notional", F.lit(0.0))
    return found.select("id", "earlier_contracts", "usual_notional", times.alias("times_usual"))


def unusual_notional_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract's notional against the median of its party's contracts before it, to spot mistyped amounts."""
    return compared_to_usual(build_clean_contracts(spark, tables_dir))


DAILY_TOP_OPEN_CONTRACTS_SQL = f"""
WITH clean AS ({BUILD_CLEAN_CONTRACTS_SQL}),
days AS (SELECT CAST(unnest(generate_series(CAST(reporting_timestamp AT TIME ZONE 'UTC' AS DATE), execution_date - 1, INTERVAL 1 DAY)) AS DATE) AS day,
                notional_currency, id, notional_amount FROM clean)
SELECT day, notional_currency, CAST(row_number() OVER w AS INTEGER) AS position, id, notional_amount FROM days
WINDOW w AS (PARTITION BY day, notional_currency ORDER BY notional_amount DESC, id) QUALIFY row_number() OVER w <= 10
"""


def largest_first() -> list:
    """By amount, the largest first, then by id."""
    return [F.col("notional_amount").desc(), F.col("id").asc()]


def open_lists(clean: DataFrame, n: int = 10) -> DataFrame:
    """Lists of the ``n`` largest open contracts per currency and block of days (see ``interval_tops``)."""
    days = clean.select("notional_currency", "id", "notional_amount", utc_date("reporting_timestamp").alias("_first"), "execution_date")
    lists = block_lists(days, ["notional_currency"], "_first", "execution_date", largest_first(), n)
    return lists.drop("_first", "execution_date")


def update_open_lists(lists: DataFrame, clean: DataFrame, n: int = 10) -> DataFrame:
    """Stored ``lists`` brought up to date with newly reported contracts; only these are read."""
    return best_of_blocks(lists.unionByName(open_lists(clean, n)), ["notional_currency"], largest_first(), n)


def top_of_days(lists: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest open contracts of every day and currency."""
    top = daily_top(lists, ["notional_currency"], largest_first(), n)
    return top.select("day", "notional_currency", "position", "id", "notional_amount")


def daily_top_open_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest contracts reported but not yet executed, for every day and currency."""
    return top_of_days(open_lists(build_clean_contracts(spark, tables_dir)))
