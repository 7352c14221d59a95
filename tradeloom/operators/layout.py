"""Physical layouts of a table and profiles of their balance and size.

Hash, range and bound-based layouts place rows with Spark's own exchanges; the profiles
measure what a layout did, so the skew a hot key leaves behind is visible before a job
that depends on the layout runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import StorageLevel

from tradeloom.operators.windows import ordered_scan


def hash_partition(df: DataFrame, keys: Sequence[str], n: int, out: str = "partition") -> DataFrame:
    """Place equal keys in the same one of ``n`` partitions and record the partition.

    The partition is ``pmod(murmur3(keys), n)``: it depends only on the key, never on
    row order or task count.
    """
    return df.repartition(int(n), *keys).withColumn(out, F.spark_partition_id())


def hash_partition_of(keys: Sequence, n: int) -> Column:
    """The partition ``hash_partition`` gives a key, as an expression (Murmur3, seed 42)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.hash(*cols), F.lit(int(n))).cast("int")


def range_partition(df: DataFrame, key: str, n: int, out: str = "partition") -> DataFrame:
    """Sorted, non-overlapping ranges of similar size; NULL keys come first.

    Range bounds come from a sample, so equal keys share a partition and sizes are even
    unless one key alone is larger than a partition.
    """
    return (
        df.repartitionByRange(int(n), F.col(key).asc_nulls_first())
        .sortWithinPartitions(F.col(key).asc_nulls_first())
        .withColumn(out, F.spark_partition_id())
    )


def bucket_by_bounds(value, bounds: Sequence[float]) -> Column:
    """Number of ``bounds`` strictly below ``value``; NULL values get 0."""
    c = F.col(value) if isinstance(value, str) else value
    total = F.lit(0)
    for b in bounds:
        total = total + F.when(c > F.lit(b), 1).otherwise(0)
    return F.when(c.isNull(), F.lit(0)).otherwise(total).cast("int")


def partition_by_bounds(df: DataFrame, key: str, bounds: Sequence[float], out: str = "partition") -> DataFrame:
    """Reproducible ranges from inclusive upper bounds: partition ``i`` holds ``b_i < key <= b_{i+1}``."""
    bounds = sorted(bounds)
    return df.withColumn(out, bucket_by_bounds(key, bounds)).repartitionById(len(bounds) + 1, F.col(out))


def set_parallelism(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the number of tasks and output files, keeping every row.

    ``shuffle=True`` spreads rows round-robin over exactly ``n`` partitions (none empty when
    there are at least ``n`` rows); ``False`` merges partitions without a shuffle and can
    only lower the count.
    """
    return df.repartition(int(n)) if shuffle else df.coalesce(int(n))


def partition_profile(df: DataFrame, key: str, partition: str = "partition") -> DataFrame:
    """Per non-empty partition: rows, share of all rows, distinct keys, smallest and largest key."""
    total = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) / total).cast("double").alias("share"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )


def logical_bytes(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A row's logical size: UTF-8 bytes of non-null strings plus fixed widths of non-null values."""
    widths = {
        T.ByteType: 1,
        T.ShortType: 2,
        T.IntegerType: 4,
        T.LongType: 8,
        T.FloatType: 4,
        T.DoubleType: 8,
        T.DateType: 4,
        T.TimestampType: 8,
        T.TimestampNTZType: 8,
        T.BooleanType: 1,
    }
    total = F.lit(0).cast("bigint")
    for field in df.schema.fields:
        if columns is not None and field.name not in columns:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total = total + F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint")
        elif type(field.dataType) in widths:
            total = total + F.when(c.isNotNull(), F.lit(widths[type(field.dataType)])).otherwise(0).cast("bigint")
        elif isinstance(field.dataType, T.DecimalType):
            total = total + F.when(c.isNotNull(), F.lit(16)).otherwise(0).cast("bigint")
    return total


def size_profile(df: DataFrame, by: Sequence[str], target_bytes: int, bytes_col: Column | None = None) -> DataFrame:
    """Per group: rows, logical bytes and the partitions needed for ``target_bytes`` each (at least 1)."""
    size = bytes_col if bytes_col is not None else logical_bytes(df)
    return (
        df.select(*by, size.alias("_bytes"))
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_bytes").cast("bigint").alias("logical_bytes"))
        .withColumn(
            "partitions_needed",
            F.greatest(F.lit(1), F.ceil(F.col("logical_bytes") / F.lit(int(target_bytes)))).cast("bigint"),
        )
    )


def spread_partition_of(df: DataFrame, key: str, n: int, salt_from: str, out: str = "partition") -> DataFrame:
    """Add the partition ``spread_hot_keys`` gives each row, without moving rows.

    A key is hot when it has more than rows/n rows; at most n keys can be. A hot key with r
    rows is spread over ``min(n, ceil(r * n / rows))`` consecutive partitions starting at its
    hash partition, choosing the slot from a hash of ``salt_from``; every other key keeps its
    single hash partition. Only the hot keys (a table of at most n rows) are broadcast.
    """
    n = int(n)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") * F.lit(n) > total).select(
        F.col(key).alias("_hot_key"),
        F.least(F.lit(n), F.ceil(F.col("_rows") * F.lit(n) / total)).cast("int").alias("_slots"),
    )
    joined = df.join(F.broadcast(hot), on=F.col(key).eqNullSafe(F.col("_hot_key")), how="left").drop("_hot_key")
    base = F.pmod(F.hash(F.col(key)), F.lit(n))
    slot = F.pmod(F.hash(F.col(salt_from)), F.coalesce(F.col("_slots"), F.lit(1)).cast("int"))
    return joined.withColumn(out, F.pmod(base + slot, F.lit(n)).cast("int")).drop("_slots")


def spread_hot_keys(df: DataFrame, key: str, n: int, salt_from: str, out: str = "partition") -> DataFrame:
    """Hash layout by ``key`` that splits keys too large for one partition over several
    (see ``spread_partition_of``), delivered physically split into the n partitions."""
    return spread_partition_of(df, key, n, salt_from, out).repartitionById(int(n), F.col(out))


def layout_balance(placed: DataFrame, layout: str, partition: str = "partition") -> DataFrame:
    """Balance of one layout: used partitions, rows in the largest, mean rows per used
    partition and the largest partition's share of all rows."""
    per_partition = placed.groupBy(partition).agg(F.count(F.lit(1)).alias("_rows"))
    return per_partition.agg(
        F.lit(layout).alias("layout"),
        F.count(F.lit(1)).alias("partitions"),
        F.max("_rows").alias("max_rows"),
        F.avg("_rows").alias("mean_rows"),
        (F.max("_rows") / F.sum("_rows")).cast("double").alias("max_share"),
    )


def equal_depth_bounds(
    df: DataFrame, value: str, k: int, accuracy: int = 10_000, chunks: int | None = None
) -> DataFrame:
    """Upper bounds that split the non-null values into ``k`` equally deep ranges.

    For j = 1..k-1, ``upper_bound`` is the smallest value v with at least j*n/k values <= v,
    and ``rows_at_or_below`` counts the values <= v. The answer is exact without sorting all
    values:

    1. one aggregation gives n and approximate quantiles at j/k +- 2/accuracy; their rank error
       is at most n/accuracy, so each exact bound lies between its two approximate values;
    2. a second pass counts the values below each band and keeps only the values inside a band
       (about 4/accuracy of the rows per bound);
    3. a skew-safe running count over each band's distinct values finds the exact bound.

    Only the count, the 2(k-1) sketch values, the k-1 counts below the bands and the k-1
    result rows reach the Spark driver. The single value column is kept in executor storage
    for the passes, so upstream work (such as de-duplication) runs once, and released before
    returning.
    """
    k = int(k)
    margin = 2.0 / int(accuracy)
    values = df.where(F.col(value).isNotNull()).select(F.col(value).alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _equal_depth_from(values, df.schema[value].dataType, k, margin, accuracy, chunks)
    finally:
        values.unpersist()


def _equal_depth_from(values: DataFrame, dtype, k: int, margin: float, accuracy: int, chunks: int | None) -> DataFrame:
    probs = []
    for j in range(1, k):
        probs += [max(0.0, j / k - margin), min(1.0, j / k + margin)]
    first = values.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", probs, int(accuracy)).alias("q")).first()
    n = int(first["n"])
    schema = T.StructType(
        [T.StructField("bound_no", T.IntegerType()), T.StructField("upper_bound", dtype),
         T.StructField("rows_at_or_below", T.LongType())]
    )
    spark = values.sparkSession
    if n == 0 or k < 2:
        return spark.createDataFrame([], schema)
    bands = [(j, first["q"][2 * (j - 1)], first["q"][2 * (j - 1) + 1]) for j in range(1, k)]
    below = values.agg(
        *[F.sum(F.when(F.col("_v") < F.lit(lo), 1).otherwise(0)).alias(f"b{j}") for j, lo, _ in bands]
    ).first()
    inside = None
    for j, lo, hi in bands:
        band = values.where(F.col("_v").between(F.lit(lo), F.lit(hi))).select(F.lit(j).alias("bound_no"), "_v")
        inside = band if inside is None else inside.unionByName(band)
    distinct = inside.groupBy("bound_no", "_v").agg(F.count(F.lit(1)).alias("_c"))
    scanned = ordered_scan(distinct, ["bound_no"], [F.col("_v").asc()], sums={"_cum": "_c"}, row_number=None,
                           chunks=chunks)
    below_col = F.lit(0).cast("bigint")
    needed = F.lit(0).cast("bigint")
    for j, _, _ in bands:
        below_col = F.when(F.col("bound_no") == j, F.lit(int(below[f"b{j}"] or 0))).otherwise(below_col)
        needed = F.when(F.col("bound_no") == j, F.lit((j * n + k - 1) // k)).otherwise(needed)
    at_or_below = below_col + F.col("_cum")
    hit = (at_or_below >= needed) & (at_or_below - F.col("_c") < needed)
    found = scanned.where(hit).select(
        F.col("bound_no").cast("int"), F.col("_v").cast(dtype).alias("upper_bound"),
        at_or_below.cast("bigint").alias("rows_at_or_below"),
    )
    bounds = found.collect()  # one row per bound
    if len(bounds) != k - 1:
        raise RuntimeError("a bound lies outside its sketched band; use a higher accuracy")
    return spark.createDataFrame(bounds, schema)
