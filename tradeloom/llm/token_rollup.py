"""Token totals kept up to date by batches of changes."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
)
COMMIT_SCHEMA = "batch string, attempt string"


class TokenRollup:
    """Totals of documents and tokens by source, language and tokenizer version.

    The rollup lives in a shared folder as small signed sums per batch. A batch counts once a
    marker written after its sums names the attempt that completed. So a batch that stopped
    half-way leaves no trace in the totals, and one that is sent again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._deltas, self._commits = spark, f"{path}/deltas", f"{path}/commits"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self._spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._spark.createDataFrame([], schema)

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch of changes; returns False if the batch was committed before.

        ``changes`` has the columns source, lang, tokenizer, ``tokens`` (the document's new count;
        NULL where it is deleted) and ``old_tokens`` (its count so far; NULL where it is new). A row with both
        revises a count; one with neither changes nothing. NULL keys are a group of their own.
        Changes are summed per key before anything is shuffled or written.
        """
        if self._read(self._commits, COMMIT_SCHEMA).where(F.col("batch") == batch).head(1):
            return False
        attempt = uuid.uuid4().hex
        documents = F.col("tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
        tokens = F.coalesce("tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
        sums = changes.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))
        tagged = sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
        tagged.write.mode("append").parquet(self._deltas)
        marker = self._spark.createDataFrame([(batch, attempt)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self._commits)
        return True

    def totals(self) -> DataFrame:
        """Current totals of all committed batches; groups without documents left are omitted."""
        # Two writers may both have completed a batch: one attempt counts.
        committed = self._read(self._commits, COMMIT_SCHEMA).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        deltas = self._read(self._deltas, DELTA_SCHEMA).join(committed, ["batch", "attempt"], "left_semi")
        summed = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.where("documents <> 0 OR tokens <> 0")
