"""Structured Streaming over contract files: ingestion, running totals and de-duplication.

Every query declares its source schema, keeps a checkpoint in the shared work folder and
writes through an exactly-once sink, so a stop and restart at any point neither loses nor
repeats input. The ``(spark, tables_dir)`` jobs run the stream over the files present
(``availableNow``), wait for it, and return the sink's table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.timecols import utc_date
from tradeloom.schemas import CONTRACT_COLUMNS, CONTRACTS_SCHEMA
from tradeloom.session import scratch_database, scratch_path
from tradeloom.sources.tables import qualified

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
LOCAL_SESSIONS_KEY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

#: Spark passes over folders that begin with an underscore when it reads the totals around them.
COMPLETED = "_completed"
COMPLETED_SCHEMA = "epoch long, attempt string"


def contract_file_stream(spark: SparkSession, source_dir: str, pattern: str = "contracts*.parquet",
                         files_per_trigger: int | None = 1000) -> DataFrame:
    """Contract files arriving in ``source_dir`` (names matching ``pattern``) as a stream,
    read with the declared twelve-column schema. A match may be a file or a folder of part files.

    At most ``files_per_trigger`` files go into one micro-batch, also when a large backlog is
    processed at once, so every commit stays bounded and a restart repeats little work.
    """
    reader = spark.readStream.schema(CONTRACTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def ingest_to_table(stream: DataFrame, database: str, table: str, checkpoint: str, fmt: str = "orc") -> StreamingQuery:
    """Append every streamed row to a table through the file sink (exactly once per file).

    Runs over what is available now and stops; starting again with the same checkpoint
    picks up only files not yet committed.
    """
    return (
        stream.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .toTable(qualified(database, table))
    )


def stream_contracts_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the contract files into an append-only table and return the table."""
    database, _ = scratch_database(spark, "stream_ingest")
    query = ingest_to_table(contract_file_stream(spark, tables_dir), database, "contracts",
                            scratch_path(spark, "ingest-checkpoint"))
    query.awaitTermination()
    return spark.table(qualified(database, "contracts")).select(*CONTRACT_COLUMNS)


def currency_day_totals(stream: DataFrame) -> DataFrame:
    """Running rows and notional per currency and UTC reporting day; late rows still count.

    There is no watermark, so no row is ever too late; the state holds one entry per
    (currency, day), which grows with the calendar, not with the rows.
    """
    return stream.groupBy("notional_currency", utc_date("reporting_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("notional_amount").cast("double")).alias("total_notional"),
    )


def maintain_totals(totals: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Publish the complete totals after every micro-batch under ``output_path``.

    Each micro-batch writes its complete result to a new folder
    ``epoch=<batch id>/attempt=<random>``; nothing is overwritten or deleted. A batch replayed
    after a restart writes the same totals to another attempt folder. A row in ``_completed``
    names the attempt once all its files are in place; readers (``latest_totals``) take one
    completed attempt of the newest epoch, so they see neither half a result nor a row twice.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{output_path}/epoch={epoch}/attempt={attempt}")
        marker = batch.sparkSession.createDataFrame([(epoch, attempt)], COMPLETED_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(f"{output_path}/{COMPLETED}")

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def latest_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The totals of the newest epoch with a completed attempt."""
    completed = spark.read.schema(COMPLETED_SCHEMA).parquet(f"{output_path}/{COMPLETED}")
    epoch, attempt = completed.orderBy(F.desc("epoch"), "attempt").first()
    return spark.read.parquet(f"{output_path}/epoch={epoch}/attempt={attempt}")


def streaming_currency_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of contracts and notional per currency and reporting day from the stream."""
    output = scratch_path(spark, "currency-day-totals")
    query = maintain_totals(currency_day_totals(contract_file_stream(spark, tables_dir)), output,
                            scratch_path(spark, "currency-day-checkpoint"))
    query.awaitTermination()
    return latest_totals(spark, output).select("notional_currency", "day", "rows", "total_notional")


def first_occurrences(stream: DataFrame, key: str = "id") -> DataFrame:
    """Each key once, whatever the delay of its repeats: de-duplication without a watermark,
    so seen keys are kept in the state store for good."""
    return stream.dropDuplicates([key])


def dedupe_to_table(
    spark: SparkSession, stream: DataFrame, database: str, table: str, checkpoint: str, fmt: str = "orc"
) -> StreamingQuery:
    """Append the first occurrence of every id to a table.

    Seen ids live in the RocksDB state store (on executor disk, checkpointed with the query),
    so the state is not bounded by executor memory. The provider setting applies to this
    query; the session's own setting is restored once the query has started.
    """
    before = spark.conf.get(STATE_PROVIDER_KEY, None)
    spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return ingest_to_table(first_occurrences(stream), database, table, checkpoint, fmt)
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER_KEY)
        else:
            spark.conf.set(STATE_PROVIDER_KEY, before)


def streaming_dedupe_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the contract files and keep each contract id once; returns the output table."""
    database, _ = scratch_database(spark, "stream_dedupe")
    query = dedupe_to_table(spark, contract_file_stream(spark, tables_dir), database, "contracts",
                            scratch_path(spark, "dedupe-checkpoint"))
    query.awaitTermination()
    return spark.table(qualified(database, "contracts")).select(*CONTRACT_COLUMNS)


def party_sessions(stream: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of reporting per side-one party: contracts at most ``gap_minutes`` apart belong together.

    ``stream`` has each contract once. Without a watermark no row is too late: one that closes the gap
    between two sessions joins them. The state holds one entry per session.
    """
    # A session window ends before its gap does; the microsecond lets a gap of exactly that length count.
    window = F.session_window("reporting_timestamp", f"{int(gap_minutes)} minutes 1 microsecond")
    sessions = stream.groupBy("counterparty_id_1", window).agg(
        F.max("reporting_timestamp").alias("session_end"), F.count(F.lit(1)).alias("contracts")
    )
    return sessions.select("counterparty_id_1", F.col("session_window.start").alias("session_start"), "session_end", "contracts")


def follow_sessions(
    spark: SparkSession, stream: DataFrame, database: str, output_path: str, checkpoint: str, gap_minutes: int = 30
) -> None:
    """Bring the sessions below ``output_path`` (see ``latest_totals``) up to date with the stream.

    One query appends each contract once to table ``reported``, a second one follows that table.
    Both go on from their own checkpoint, so ids and open sessions outlast a restart at any point. Each
    task joins its rows to sessions before they are shuffled, which leaves little of a busy party.
    """
    dedupe_to_table(spark, stream, database, "reported", f"{checkpoint}/ids").awaitTermination()
    reported = spark.readStream.table(qualified(database, "reported"))
    before = spark.conf.get(LOCAL_SESSIONS_KEY)
    spark.conf.set(LOCAL_SESSIONS_KEY, "true")
    try:
        query = maintain_totals(party_sessions(reported, gap_minutes), output_path, f"{checkpoint}/sessions")
    finally:
        spark.conf.set(LOCAL_SESSIONS_KEY, before)
    query.awaitTermination()


def reporting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's bursts of reporting, followed in the stream of contract files."""
    database, _ = scratch_database(spark, "sessions")
    output = scratch_path(spark, "reporting-sessions")
    contracts = contract_file_stream(spark, tables_dir).select("id", "counterparty_id_1", "reporting_timestamp")
    follow_sessions(spark, contracts, database, output, scratch_path(spark, "sessions-checkpoint"))
    return latest_totals(spark, output).select("counterparty_id_1", "session_start", "session_end", "contracts")


REPORTING_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT id, counterparty_id_1, reporting_timestamp FROM contracts),
begun AS (SELECT *, COALESCE(reporting_timestamp > lag(reporting_timestamp) OVER w + INTERVAL 30 MINUTE, true) AS begins
          FROM d WINDOW w AS (PARTITION BY counterparty_id_1 ORDER BY reporting_timestamp)),
numbered AS (SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY counterparty_id_1 ORDER BY reporting_timestamp) AS session FROM begun)
SELECT counterparty_id_1, MIN(reporting_timestamp) AS session_start, MAX(reporting_timestamp) AS session_end, COUNT(*) AS contracts
FROM numbered GROUP BY counterparty_id_1, session
"""

STREAM_CONTRACTS_TO_TABLE_SQL = "SELECT * FROM contracts"
STREAMING_DEDUPE_CONTRACTS_SQL = "SELECT DISTINCT * FROM contracts"
STREAMING_CURRENCY_DAY_TOTALS_SQL = """
SELECT notional_currency, CAST(timezone('UTC', reporting_timestamp) AS DATE) AS day, COUNT(*) AS rows,
       SUM(CAST(notional_amount AS DOUBLE)) AS total_notional
FROM contracts GROUP BY 1, 2
"""
