"""Column profiles, hot values and approximate summaries (sketches)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date


def utc_text(ts) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' of a TIMESTAMP in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(c), F.lit(MICROS_PER_DAY))
    seconds = F.floor(micros / F.lit(MICROS_PER_SECOND))
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(seconds / 3600)), two(F.floor(F.pmod(seconds, 3600) / 60)), two(F.pmod(seconds, 60)))
    text = F.concat(utc_date(c).cast("string"), F.lit(" "), clock)
    return F.when(
        fraction == 0, text
    ).otherwise(F.concat(text, F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))


def _as_text(field: T.StructField, c: Column) -> Column:
    if isinstance(field.dataType, T.TimestampType):
        return utc_text(c)
    return c.cast("string")


def _distinct_key(field: T.StructField) -> Column:
    """A text form of a value that is equal exactly when the values are equal."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        c = c + F.lit(0.0).cast(field.dataType)
    if isinstance(field.dataType, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, non_null, nulls, blanks, distinct_values, min_value, max_value``.

    Blanks are strings that are empty or white space only (0 for other types). Distinct values
    are exact. Min and max compare strings by UTF-8 bytes and other types by value, and are
    reported as text.

    Counts, minima and maxima come from one aggregation pass. Distinct values are counted from a
    narrow (column, value) projection whose repeats collapse map-side, instead of one
    ``count(DISTINCT ...)`` per column, which would copy every row once per column.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        blank = (
            F.sum(F.when(c.rlike(r"^\s*$"), 1).otherwise(0))
            if isinstance(f.dataType, T.StringType)
            else F.lit(0)
        )
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"nu{i}"),
            blank.cast("bigint").alias(f"bl{i}"),
            F.min(c).alias(f"mn{i}"),
            F.max(c).alias(f"mx{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_i"),
                F.lit(f.name).alias("column_name"),
                F.col(f"nn{i}").cast("bigint").alias("non_null"),
                F.coalesce(F.col(f"nu{i}"), F.lit(0)).cast("bigint").alias("nulls"),
                F.coalesce(F.col(f"bl{i}"), F.lit(0)).cast("bigint").alias("blanks"),
                _as_text(f, F.col(f"mn{i}")).alias("min_value"),
                _as_text(f, F.col(f"mx{i}")).alias("max_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    stats = one.select(F.inline(rows))
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("_i"), _distinct_key(f).alias("_v")) for i, f in enumerate(fields)]))
    ).where(F.col("_v").isNotNull())
    distinct = stacked.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_values"))
    return (
        stats.join(distinct, "_i", "left")
        .select(
            "column_name", "non_null", "nulls", "blanks",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "min_value", "max_value",
        )
    )


def hot_values(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Values (as stored, '' and NULL included) holding more than ``min_share`` of the rows in
    any of ``columns``: ``column_name, value, rows, share``.

    Values are counted with map-side partial aggregation; the row total is a scalar
    subquery, so no per-column window or driver loop is involved.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    )
    counted = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") > F.lit(float(min_share)) * total).select(
        "column_name", "value", "rows", (F.col("rows") / total).cast("double").alias("share")
    )


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("double").alias("distinct_estimate"))


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group and probability p: ``p, value`` with rank error at most n / ``accuracy``.

    Each task builds a mergeable quantile summary per group, so only summaries are shuffled.
    """
    probs = [float(p) for p in probabilities]
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    return agg.select(
        *by,
        F.posexplode("_q").alias("_i", "value"),
    ).select(
        *by,
        F.element_at(F.array(*[F.lit(p) for p in probs]), (F.col("_i") + 1).cast("int")).alias("p"),
        F.col("value"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their row counts.

    Counts are exact: partial aggregation reduces every task to its distinct keys before the
    shuffle, which stays small for key columns, and the total is a scalar subquery.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counted.where(F.col("estimated_rows") >= F.lit(float(min_share)) * total)
