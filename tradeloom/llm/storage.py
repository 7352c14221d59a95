"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.session import scratch_path


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new shared folder and read it back.

    This cuts the lineage, so that a lost executor costs a reread and values that depend on
    how rows were split, such as row numbers, are fixed once.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The text of a row; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` is called so."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(frame: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Store ``frame`` with a unique number per row; returns it with the number column's name.

    Repeated rows and repeated ids stay distinct by their numbers. The number's upper bits hold
    the partition that wrote the row.
    """
    row = unused_name(frame, "row_number")
    return stored(frame.withColumn(row, F.monotonically_increasing_id()), label), row
