"""Totals of what is open at the same time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.windows import null_safe_keys


def peak_open_total(
    df: DataFrame, by: Sequence[str], start: str, end: str, value: str, chunks: int | None = None
) -> DataFrame:
    """The largest sum of ``value`` over the rows of a group that are open at one moment, skew-safe.

    A row is open from ``start`` to ``end``, the end excluded; rows that end no later than they start, and
    rows without a start, an end or a value, are left out. Returns per group with an open row ``peak``, the
    earliest ``start`` at which it is reached (``peak_at``), counting all rows that start then, and ``rows``.

    Starts and ends are summed per moment before any shuffle and cut into ranges of time. Each range
    gives only its total and its highest running total, and these few rows are combined in the order of
    time; so a hot group spreads over many tasks. Use a decimal ``value`` to have ties decided exactly.
    """
    key_exprs, keys = null_safe_keys(df, by)
    opened = df.where((F.col(start) < F.col(end)) & F.col(value).isNotNull()).select(*by, *key_exprs, start, end, value)
    moments = opened.select(
        *by, *keys,
        F.inline(F.array(
            F.struct(F.col(start).alias("_moment"), F.col(value).alias("_change"), F.lit(1).alias("_starts")),
            F.struct(F.col(end).alias("_moment"), (-F.col(value)).alias("_change"), F.lit(0).alias("_starts")),
        )),
    )
    changes = moments.groupBy(*by, *keys, "_moment").agg(F.sum("_change").alias("_change"), F.sum("_starts").alias("_starts"))
    order = [*[F.col(k).asc() for k in keys], F.col("_moment").asc()]
    ranges = changes.repartitionByRange(int(chunks), *order) if chunks else changes.repartitionByRange(*order)
    ranges = ranges.withColumn("_range", F.spark_partition_id())
    so_far = Window.partitionBy(*keys, "_range").orderBy("_moment").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.withColumn("_total", F.sum("_change").over(so_far))

    def highest(total, moment):
        """Orders moments by their total, the earlier one first."""
        return F.struct(total.alias("total"), (-F.unix_micros(moment)).alias("earliness"), moment.alias("moment"))

    summaries = running.groupBy(*by, *keys, "_range").agg(
        F.sum("_change").alias("_change"),
        F.sum("_starts").alias("_starts"),
        F.max(F.when(F.col("_starts") > 0, highest(F.col("_total"), F.col("_moment")))).alias("_top"),
    )
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_change").over(earlier), F.lit(0))
    placed = summaries.withColumn("_peak", before + F.col("_top.total"))
    best = placed.groupBy(*by, *keys).agg(
        F.max(F.when(F.col("_top").isNotNull(), highest(F.col("_peak"), F.col("_top.moment")))).alias("_best"),
        F.sum("_starts").alias("rows"),
    )
    return best.select(*by, F.col("_best.total").alias("peak"), F.col("_best.moment").alias("peak_at"), "rows")
