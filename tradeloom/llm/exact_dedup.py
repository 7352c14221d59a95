"""Exact duplicates found by merging runs of text digests up a tree."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import numbered, whole_text
from tradeloom.session import read_table

_DIGEST = ["_digest", "_size"]


def _digest_groups(rows: DataFrame, keep: str, fan_in: int) -> DataFrame:
    """Per run and digest of ``rows`` (_run, _id, _row, _digest, _size): the row to keep and the group's size."""
    choose, valued = (F.max, F.isnotnull) if keep == "largest" else (F.min, F.isnull)
    runs = rows.groupBy("_run", *_DIGEST).agg(
        choose(F.struct(valued("_id").alias("valued"), "_id", "_row")).alias("_keep"),
        F.count(F.lit(1)).alias("_copies"),
    )
    last = rows.agg(F.max("_run")).first()[0] or 0
    merged = runs
    while last:
        merged = merged.groupBy(F.shiftrightunsigned("_run", fan_in.bit_length() - 1).alias("_run"), *_DIGEST).agg(
            choose("_keep").alias("_keep"), F.sum("_copies").alias("_copies")
        )
        last >>= fan_in.bit_length() - 1
    # Back down: a digest has one row per run here, so that no group of copies meets in one task.
    return runs.select("_run", *_DIGEST).join(merged.drop("_run"), _DIGEST)


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
    keep: str = "smallest",
    fan_in: int = 8,
) -> DataFrame:
    """Group equal texts and name the one row of each group that stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Each partition
    of ``docs`` forms a run of digests with one entry per distinct text. Runs are merged
    ``fan_in`` (a power of two) at a time, in as many rounds as it takes to leave one; each
    merge keeps the smallest (or ``keep="largest"``) identifier of a digest. An entry is merged
    only where the SHA-256 and the byte length agree. Texts never move, only their digests.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, and ``row_col`` if given. Of rows that repeat an id one is kept; a NULL id is
    kept only where no copy has an id.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    lowered = F.translate(whole_text(text_col), ascii_uppercase, ascii_lowercase)
    digests, _ = numbered(
        docs.select(
            F.col(id_col).alias("_id"), row.alias("_row"),
            F.sha2(lowered, 256).alias("_digest"), F.octet_length(lowered).alias("_size"),
        ),
        "digests",
    )
    rows = digests.withColumn("_run", F.shiftrightunsigned("row_number", 33))
    found = rows.join(_digest_groups(rows, keep, fan_in), ["_run", *_DIGEST])
    return found.select(
        F.col("_id").alias(id_col),
        F.col("_keep._id").alias("keep_id"),
        F.col("_copies").alias("group_size"),
        (F.col("_keep._row") == F.col("_row")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
        *([F.col("_row").alias(row_col)] if row_col else []),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts; columns stay as they are."""
    rows, row = numbered(docs, "documents")
    kept = exact_copies(rows, id_col, text_col, row, keep).where("kept").select(row)
    return rows.join(kept, row, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy with the largest id among those of equal text."""
    return exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")
