"""Jobs that follow the sector and jurisdiction reported for each party over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.quality import distinct_by_id, with_known
from tradeloom.operators.windows import ordered_scan
from tradeloom.plans.clean_contracts import CLEANED_CTES, cleaned_values
from tradeloom.schemas import CONTRACTS_SCHEMA
from tradeloom.session import read_table, scratch_database, work_dir
from tradeloom.sources.tables import append_table, conform, qualified, table_exists, write_partitioned

ATTRIBUTES = ["sector", "jurisdiction"]

REPORTS_CTES = f"""{CLEANED_CTES},
sides AS (
  SELECT id, 1 AS side, reporting_timestamp AS moment, counterparty_id_1 AS name, counterparty_sector_1 AS sector,
         counterparty_jurisdiction_1 AS jurisdiction FROM cleaned
  UNION ALL SELECT id, 2, reporting_timestamp, counterparty_id_2, counterparty_sector_2, counterparty_jurisdiction_2 FROM cleaned),
reports AS (SELECT id, side, moment, lower(name) AS party, sector, jurisdiction FROM sides
            WHERE name <> '' AND name NOT IN (SELECT value FROM vocabularies WHERE kind = 'sector' AND value IS NOT NULL))"""


def with_parties(cleaned: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``party_1`` and ``party_2``, the lower-cased names; NULL where a side names no party.

    That is so for an empty name and for the name of a sector, which stands there by mistake.
    """
    marked = with_known(cleaned, vocab, {"counterparty_id_1": "sector", "counterparty_id_2": "sector"})

    def party(side: int) -> Column:
        name = F.col(f"counterparty_id_{side}")
        return F.when((name != "") & ~F.col(f"_known_counterparty_id_{side}"), F.lower(name))

    return marked.select(*cleaned.columns, party(1).alias("party_1"), party(2).alias("party_2"))


def party_reports(contracts: DataFrame) -> DataFrame:
    """One row per party named on a side of a contract: ``party``, ``at``, ``id``, ``side`` and the attributes."""

    def one(side: int) -> Column:
        attributes = (F.col(f"counterparty_{a}_{side}").alias(a) for a in ATTRIBUTES)
        return F.struct(F.col(f"party_{side}").alias("party"), F.lit(side).alias("side"), *attributes)

    sides = contracts.select("id", F.col("reporting_timestamp").alias("at"), F.inline(F.array(one(1), one(2))))
    return sides.where("party IS NOT NULL")


def reports_by_moment(reports: DataFrame) -> DataFrame:
    """``reports`` dealt out by party and moment, before the one that counts is found.

    Few reports share both. Comparing them already where they are read would sort nearly every row of a task's
    files in memory and remove next to none.
    """
    return reports.repartition("party", "at")


KNOWN_PARTY_ATTRIBUTES_SQL = f"""
WITH {REPORTS_CTES},
instants AS (SELECT party, moment, arg_max(sector, (id, side)) FILTER (sector IS NOT NULL) AS sector,
                    arg_max(jurisdiction, (id, side)) FILTER (jurisdiction IS NOT NULL) AS jurisdiction
             FROM reports GROUP BY party, moment),
known AS (SELECT party, moment, last_value(sector IGNORE NULLS) OVER w AS sector,
                 last_value(jurisdiction IGNORE NULLS) OVER w AS jurisdiction
          FROM instants WINDOW w AS (PARTITION BY party ORDER BY moment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
of_side AS (SELECT id, side, known.sector, known.jurisdiction FROM reports JOIN known USING (party, moment))
SELECT c.id, a.sector AS known_sector_1, a.jurisdiction AS known_jurisdiction_1,
       b.sector AS known_sector_2, b.jurisdiction AS known_jurisdiction_2
FROM cleaned c LEFT JOIN of_side a ON a.id = c.id AND a.side = 1 LEFT JOIN of_side b ON b.id = c.id AND b.side = 2
"""


def known_attributes(contracts: DataFrame, chunks: int | None = None) -> DataFrame:
    """For each side of a contract, the attributes last reported for its party at an earlier moment.

    ``contracts`` comes from ``with_parties``. All of a party's reports of one moment are first reduced to one value
    per attribute, that of the largest id (and of side 2 within it). The last value is then
    carried along each party's moments, also from one range of time to the next, and joined back
    by party and moment; so a bank that takes part in every third contract is spread over many tasks.
    Copies of a contract are removed where the first of these joins has brought them together.
    """

    def of_last(attribute: str) -> Column:
        return F.max_by(attribute, F.when(F.col(attribute).isNotNull(), F.struct("id", "side"))).alias(attribute)

    moments = reports_by_moment(party_reports(contracts)).groupBy("party", "at").agg(*map(of_last, ATTRIBUTES))
    known = ordered_scan(moments, ["party"], [F.col("at").asc()], known={f"known_{a}": a for a in ATTRIBUTES},
                         row_number=None, chunks=chunks)
    sides = contracts.select("id", F.col("reporting_timestamp").alias("at"), "party_1", "party_2")
    result = distinct_by_id(sides.repartition("party_1", "at"))
    for side in (1, 2):
        of_side = known.select(F.col("party").alias(f"party_{side}"), "at",
                               *(F.col(f"known_{a}").alias(f"known_{a}_{side}") for a in ATTRIBUTES))
        result = result.join(of_side, [f"party_{side}", "at"], "left")
    return result.select("id", *(f"known_{a}_{side}" for side in (1, 2) for a in ATTRIBUTES))


def contracts_with_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of contracts, copies included, cleaned one by one, with the parties of both sides."""
    vocab = read_table(spark, tables_dir, "vocabularies")
    columns = ["id", "reporting_timestamp", *(f"counterparty_{c}_{side}" for c in ("id", *ATTRIBUTES) for side in (1, 2))]
    contracts = conform(read_table(spark, tables_dir, "contracts"), CONTRACTS_SCHEMA).select(*columns)
    return with_parties(cleaned_values(contracts, vocab), vocab)


def known_party_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract with the sector and jurisdiction that were known of its parties when it was reported."""
    return known_attributes(contracts_with_parties(spark, tables_dir))


BUILD_PARTY_HISTORY_SQL = f"""
WITH {REPORTS_CTES},
moments AS (SELECT party, moment, arg_max(struct_pack(sector, jurisdiction), (id, side)) AS r FROM reports GROUP BY party, moment),
marked AS (SELECT party, moment, r.sector AS sector, r.jurisdiction AS jurisdiction, row_number() OVER w = 1 AS first,
                  lag(r.sector) OVER w AS sector_before, lag(r.jurisdiction) OVER w AS jurisdiction_before
           FROM moments WINDOW w AS (PARTITION BY party ORDER BY moment))
SELECT party, sector, jurisdiction, moment AS valid_from, lead(moment) OVER (PARTITION BY party ORDER BY moment) AS valid_to
FROM marked WHERE first OR sector IS DISTINCT FROM sector_before OR jurisdiction IS DISTINCT FROM jurisdiction_before
"""


def attribute_intervals(moments: DataFrame, chunks: int | None = None) -> DataFrame:
    """Longest runs of equal attributes (NULL equals NULL) down each party's ``moments``, with their validity.

    Returns ``party``, the attributes, ``valid_from`` and ``valid_to``, the start of the party's next run.
    """
    before = {"_begun": F.lit(True), **{f"_{a}": a for a in ATTRIBUTES}}
    scanned = ordered_scan(moments, ["party"], [F.col("at").asc()], previous=before, row_number=None, chunks=chunks)
    same = F.lit(True)
    for a in ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col(f"_{a}"))
    starts = scanned.where(F.col("_begun").isNull() | ~same).select("party", *ATTRIBUTES, F.col("at").alias("valid_from"))
    return ordered_scan(starts, ["party"], [F.col("valid_from").asc()], following={"valid_to": "valid_from"},
                        row_number=None, chunks=chunks)


class PartyHistory:
    """A stored table of each party's attributes over time, kept up to date by deliveries of reports.

    ``party_reports`` keeps, per party and moment, the report that counts: that of the largest contract id, and
    of side 2 within it. A delivery adds only moments that are new or overruled by it. Parties are dealt
    into slices, and only slices with such moments get their intervals anew, so late reports split or close
    them and a repeated delivery changes nothing. The result doesn't depend on how contracts are dealt into
    deliveries, nor on copies of them.

    The history is written before the reports. A delivery that was stopped is therefore whole once it
    is applied again. Only one delivery at a time may be applied.
    """

    REPORTS, HISTORY, SLICES = "party_reports", "party_history", 64

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark = spark
        self.database = database

    def _stored(self, table: str) -> DataFrame | None:
        return self.spark.table(qualified(self.database, table)) if table_exists(self.spark, self.database, table) else None

    def apply(self, reports: DataFrame) -> int:
        """Take in a delivery (see ``party_reports``); returns how many moments it changed."""
        reports, known = reports.withColumn("_known", F.lit(False)), self._stored(self.REPORTS)
        if known is not None:
            reports = reports.unionByName(known.withColumn("_known", F.lit(True)))
        # The one report of each party and moment that counts; a stored one counts before its own repeat.
        best = F.max(F.struct("id", "side", "_known", *ATTRIBUTES)).alias("_best")
        counting = reports_by_moment(reports).groupBy("party", "at").agg(best).select("party", "at", "_best.*").checkpoint()
        changed = counting.where(~F.col("_known")).drop("_known")
        moments = changed.count()
        if not moments:
            return 0
        slice_ = F.pmod(F.xxhash64("party"), F.lit(self.SLICES)).cast("int")
        slices = changed.select(slice_.alias("_slice")).distinct()
        reported = counting.join(F.broadcast(slices), slice_ == F.col("_slice"), "left_semi")
        history = attribute_intervals(reported.select("party", "at", *ATTRIBUTES)).withColumn("slice", slice_)
        write_partitioned(history, self.database, self.HISTORY, ["slice"], "overwrite", within=["party", "valid_from"])
        append_table(changed, self.database, self.REPORTS)
        return moments

    def intervals(self) -> DataFrame:
        """``party``, its attributes and the interval in which they were the last reported ones."""
        history = self._stored(self.HISTORY)
        if history is None:
            columns = ", ".join(f"{a} string" for a in ("party", *ATTRIBUTES))
            return self.spark.createDataFrame([], f"{columns}, valid_from timestamp, valid_to timestamp")
        return history.drop("slice")


def build_party_history(spark: SparkSession, tables_dir: str, deliveries: int = 2) -> DataFrame:
    """Each party's sector and jurisdiction over time, from contracts taken in as several deliveries.

    Every delivery holds contracts from the whole period, so later ones correct what earlier ones built. Copies
    of a contract are in the same delivery and make no difference to the history.
    """
    reports = party_reports(contracts_with_parties(spark, tables_dir))
    work_dir(spark)  # sets the checkpoint folder of a local session
    database, _ = scratch_database(spark, "party_history")
    history = PartyHistory(spark, database)
    for delivery in range(deliveries):
        history.apply(reports.where(F.pmod(F.xxhash64("id"), F.lit(deliveries)) == delivery))
    return history.intervals().select("party", *ATTRIBUTES, "valid_from", "valid_to")
