"""Ranking and rolling reports over product revenue, part revenue, orders and documents.

Groups are compared exactly as stored (case and spaces matter) and a NULL group is a
group of its own. Every ordered measure runs through the skew-safe operators of
``tradeloom.operators.windows``: a category holding a quarter of all rows is split into
range chunks instead of landing in one task. Product rows equal in all three columns are
interchangeable, so the row-level scans count such copies first and expand them again in
balanced blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.timecols import MICROS_PER_DAY, local_micros
from tradeloom.operators.layout import hash_partition_of, size_profile
from tradeloom.operators.windows import (
    join_on_keys,
    compare_to_group,
    ordered_scan,
    ordered_scan_with_copies,
    rolling_range,
    rank_within,
    top_n_per_group,
    top_values_per_group,
    with_group_stats,
)
from tradeloom.session import read_table



def revenue_order() -> list:
    """Revenue descending with NULL last, then product ascending with NULL last."""
    return [F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last()]


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw products table of ``tables_dir``, three columns."""
    return read_table(spark, tables_dir, "products").select("product", "category", "revenue")


RANK_PRODUCTS_IN_CATEGORY_SQL = """
SELECT category, product, revenue,
       CAST(row_number() OVER wt AS INTEGER) AS row_number,
       CAST(rank() OVER w AS INTEGER) AS rank,
       CAST(dense_rank() OVER w AS INTEGER) AS dense_rank,
       percent_rank() OVER w AS percent_rank,
       cume_dist() OVER w AS cume_dist,
       CAST(ntile(2) OVER wt AS INTEGER) AS tile
FROM products
WINDOW w AS (PARTITION BY category ORDER BY revenue DESC NULLS LAST),
       wt AS (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST)
"""


def product_ranks(df: DataFrame, chunks: int | None = None) -> DataFrame:
    """All ranking measures of every product row within its category."""
    ranked = rank_within(
        df, ["category"], "revenue", [F.col("product").asc_nulls_last()], descending=True, nulls_last=True,
        tiles=2, chunks=chunks, copies=True,
    )
    return ranked.select(
        "category", "product", "revenue", "row_number", "rank", "dense_rank", "percent_rank", "cume_dist", "tile"
    )


def rank_products_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product row ranked in its category by revenue with all standard ranking measures."""
    return product_ranks(products(spark, tables_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, product, revenue, CAST(dr AS INTEGER) AS dense_rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS dr
  FROM products WHERE revenue IS NOT NULL) WHERE dr <= 2
"""


def top_revenue_values(df: DataFrame, n: int = 2) -> DataFrame:
    """Product rows holding one of the ``n`` highest distinct revenues of their category."""
    top = top_values_per_group(df, ["category"], "revenue", n, "dense_rank")
    return top.select("category", "product", "revenue", F.col("dense_rank").cast("int"))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, every product row holding one of the two highest distinct revenues."""
    return top_revenue_values(products(spark, tables_dir))


TOP_PRODUCTS_EXACT_N_SQL = """
SELECT category, product, revenue, CAST(pos AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product ASC NULLS LAST) AS pos
  FROM products WHERE revenue IS NOT NULL) WHERE pos <= 2
"""


def first_rows(df: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` product rows per category by revenue, ties broken by product name."""
    top = top_n_per_group(df.where(F.col("revenue").isNotNull()), ["category"], revenue_order(), n)
    return top.select("category", "product", "revenue", F.col("position").cast("int"))


def top_products_exact_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, exactly the first two product rows by revenue, ties broken by name."""
    return first_rows(products(spark, tables_dir))


PRODUCT_GAP_AND_SHARE_SQL = """
SELECT category, product, revenue,
       MAX(revenue) OVER g - revenue AS gap,
       CASE WHEN SUM(revenue) OVER g = 0 THEN NULL
            ELSE revenue / CAST(SUM(revenue) OVER g AS DOUBLE) END AS share
FROM products WINDOW g AS (PARTITION BY category)
"""


def gap_and_share(df: DataFrame) -> DataFrame:
    """Each product row's gap to its category's best revenue and its share of the category total."""
    return compare_to_group(df, ["category"], "revenue").select("category", "product", "revenue", "gap", "share")


def product_gap_and_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product row's gap to its category's best revenue and its share of the category total."""
    return gap_and_share(products(spark, tables_dir))


PRODUCT_NEIGHBORS_SQL = """
SELECT category, product, revenue,
       lag(revenue) OVER w AS previous_revenue, lead(revenue) OVER w AS next_revenue,
       revenue - lag(revenue) OVER w AS change,
       MAX(revenue) OVER g AS best_revenue, MIN(revenue) OVER g AS worst_revenue
FROM products
WINDOW w AS (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST),
       g AS (PARTITION BY category)
"""


def neighbours(df: DataFrame, chunks: int | None = None) -> DataFrame:
    """Revenues of each product row's neighbours in its category's ranking, and the category's best and worst."""
    scanned = ordered_scan_with_copies(
        df, ["category"], revenue_order(), previous={"previous_revenue": "revenue"},
        following={"next_revenue": "revenue"}, row_number=None, chunks=chunks,
    )
    with_best = with_group_stats(
        scanned, ["category"], [F.max("revenue").alias("best_revenue"), F.min("revenue").alias("worst_revenue")]
    )
    return with_best.select(
        "category", "product", "revenue", "previous_revenue", "next_revenue",
        (F.col("revenue") - F.col("previous_revenue")).alias("change"), "best_revenue", "worst_revenue",
    )


def product_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenues of each product row's neighbours in the category ranking, and of the best and worst."""
    return neighbours(products(spark, tables_dir))


PRODUCT_RUNNING_REVENUE_SQL = """
SELECT category, product, revenue,
       SUM(revenue) OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_rows,
       SUM(revenue) OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peers
FROM products
"""


def running_revenue(df: DataFrame, chunks: int | None = None) -> DataFrame:
    """Running sums down the ranking: row by row (ROWS) and with tied revenues together (RANGE).

    The RANGE total is the running sum over distinct (category, revenue) values, joined back.
    """
    rows = ordered_scan_with_copies(df, ["category"], revenue_order(), sums={"running_rows": "revenue"},
                                    row_number=None, chunks=chunks)
    values = df.groupBy("category", "revenue").agg(F.sum("revenue").alias("_value_sum"))
    peers = ordered_scan(
        values, ["category"], [F.col("revenue").desc_nulls_last()], sums={"running_peers": "_value_sum"},
        row_number=None, chunks=chunks,
    ).select("category", "revenue", "running_peers")
    joined = join_on_keys(rows, peers, ["category", "revenue"])
    return joined.select(
        "category", "product", "revenue", F.col("running_rows").cast("bigint"), F.col("running_peers").cast("bigint")
    )


def product_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running revenue totals down each category's ranking, row by row and by tied revenue."""
    return running_revenue(products(spark, tables_dir))


PRODUCT_REVENUE_WITHIN_BAND_SQL = """
SELECT category, product, revenue,
       COUNT(*) OVER w AS band_rows, SUM(revenue) OVER w AS band_revenue
FROM products
WINDOW w AS (PARTITION BY category ORDER BY revenue RANGE BETWEEN 1000 PRECEDING AND 1000 FOLLOWING)
"""


def revenue_band(df: DataFrame, band: int = 1000, chunks: int | None = None) -> DataFrame:
    """Rows and revenue of the category within ``band`` of each product row's revenue."""
    banded = rolling_range(
        df, ["category"], "revenue", band, band, value="revenue", count_name="band_rows",
        sum_name="band_revenue", chunks=chunks,
    )
    return banded.select(
        "category", "product", "revenue", F.col("band_rows").cast("bigint"), F.col("band_revenue").cast("bigint")
    )


def product_revenue_within_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue of the category within 1000 of each product row's revenue."""
    return revenue_band(products(spark, tables_dir))


CATEGORY_REVENUE_SUMMARY_SQL = """
SELECT category, GROUPING(category) = 1 AS is_total, COUNT(*) AS rows, COUNT(DISTINCT product) AS products,
       SUM(revenue) AS total_revenue, MAX(revenue) AS max_revenue, MIN(revenue) AS min_revenue
FROM products GROUP BY ROLLUP (category)
"""


def category_summary(df: DataFrame) -> DataFrame:
    """Per category and in total: rows, distinct products and revenue sum, maximum and minimum."""
    return df.rollup("category").agg(
        (F.grouping("category") == 1).alias("is_total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product").alias("products"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.min("revenue").alias("min_revenue"),
    )


def category_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product category with a grand total."""
    return category_summary(products(spark, tables_dir))


# --- parts, orders and documents ------------------------------------------------------------

TOP_PARTS_BY_REVENUE_PER_TYPE_SQL = """
WITH r AS (SELECT p_type, p_name, CAST(SUM(round(l_extendedprice * 100)) AS BIGINT) AS revenue_cents
           FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY p_type, p_name),
k AS (SELECT *, dense_rank() OVER (PARTITION BY p_type ORDER BY revenue_cents DESC) AS dr FROM r)
SELECT p_type, p_name, revenue_cents, CAST(dr AS INTEGER) AS dense_rank FROM k WHERE dr <= 2
"""


def top_parts(lineitem: DataFrame, part: DataFrame, n: int = 2) -> DataFrame:
    """Revenue in whole cents per (type, name), then every name among the n best per type.

    Line items are summed per part key before the join, so the join sees one row per part
    instead of one per line item.
    """
    cents = F.round(F.col("l_extendedprice") * 100).cast("bigint")
    per_part = lineitem.groupBy("l_partkey").agg(F.sum(cents).alias("_cents"))
    named = per_part.join(part.select("p_partkey", "p_type", "p_name"), per_part["l_partkey"] == part["p_partkey"])
    revenue = named.groupBy("p_type", "p_name").agg(F.sum("_cents").cast("bigint").alias("revenue_cents"))
    top = top_values_per_group(revenue, ["p_type"], "revenue_cents", n, "dense_rank")
    return top.select("p_type", "p_name", "revenue_cents", F.col("dense_rank").cast("int"))


def top_parts_by_revenue_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two part names that earn most within each part type, ties included."""
    return top_parts(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"))


CUSTOMER_ORDER_ROLLING_TOTALS_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate,
       SUM(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       COUNT(*) OVER (PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS FIRST
                      RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW) AS orders_90d,
       lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey)
         AS previous_orderdate
FROM orders
"""


def order_rolling_totals(orders: DataFrame, days: int = 90, chunks: int | None = None) -> DataFrame:
    """Each order with its customer's running total, previous order date and orders in the last ``days`` days.

    A customer has few orders, so plain windows do. Orders without a customer form one group that
    can be large; it is scanned in chunks.
    """
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    in_order = [F.col("o_orderdate").asc_nulls_first(), F.col("o_orderkey").asc()]
    by_customer = Window.partitionBy("o_custkey")
    earlier = by_customer.orderBy(*in_order)
    recent = by_customer.orderBy(F.col("_at").asc_nulls_first()).rangeBetween(-days * MICROS_PER_DAY, 0)
    known = o.where("o_custkey IS NOT NULL").withColumn("_at", local_micros("o_orderdate")).select(
        "*",
        F.sum("o_totalprice").over(earlier.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        F.count(F.lit(1)).over(recent).alias("orders_90d"),
        F.lag("o_orderdate").over(earlier).alias("previous_orderdate"),
    )
    scanned = ordered_scan(
        o.where("o_custkey IS NULL"),
        ["o_custkey"],
        in_order,
        sums={"running_total": "o_totalprice"},
        previous={"previous_orderdate": "o_orderdate"},
        row_number=None,
        chunks=chunks,
    )
    positioned = scanned.withColumn("_at", local_micros("o_orderdate"))
    unknown = rolling_range(
        positioned, ["o_custkey"], "_at", days * MICROS_PER_DAY, 0, count_name="orders_90d", chunks=chunks
    )
    columns = [
        "o_orderkey", "o_custkey", "o_orderdate", F.col("running_total").cast("double"),
        F.col("orders_90d").cast("bigint"), "previous_orderdate",
    ]
    return known.select(*columns).union(unknown.select(*columns))


def customer_order_rolling_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's running order total and order count over the previous ninety days."""
    return order_rolling_totals(read_table(spark, tables_dir, "orders"))


ORDERS_HASH_LAYOUT_PROFILE_SQL = """
WITH k AS (SELECT o_custkey, CAST(o_custkey AS UBIGINT) AS u FROM orders),
w AS (SELECT o_custkey, u & 4294967295 AS lo, (u >> 32) & 4294967295 AS hi FROM k),
m1 AS (SELECT o_custkey, hi,
              ((lo * 3432918353) & 4294967295) AS k1 FROM w),
m2 AS (SELECT o_custkey, hi, ((((k1 << 15) | (k1 >> 17)) & 4294967295) * 461845907) & 4294967295 AS k1 FROM m1),
h1 AS (SELECT o_custkey, hi, xor(CAST(42 AS UBIGINT), k1) AS h FROM m2),
h2 AS (SELECT o_custkey, hi, ((((((h << 13) | (h >> 19)) & 4294967295) * 5) + 3864292196) & 4294967295) AS h FROM h1),
m3 AS (SELECT o_custkey, h, ((hi * 3432918353) & 4294967295) AS k1 FROM h2),
m4 AS (SELECT o_custkey, h, ((((k1 << 15) | (k1 >> 17)) & 4294967295) * 461845907) & 4294967295 AS k1 FROM m3),
h3 AS (SELECT o_custkey, xor(h, k1) AS h FROM m4),
h4 AS (SELECT o_custkey, ((((((h << 13) | (h >> 19)) & 4294967295) * 5) + 3864292196) & 4294967295) AS h FROM h3),
f1 AS (SELECT o_custkey, xor(h, CAST(8 AS UBIGINT)) AS h FROM h4),
f2 AS (SELECT o_custkey, (xor(h, h >> 16) * 2246822507) & 4294967295 AS h FROM f1),
f3 AS (SELECT o_custkey, (xor(h, h >> 13) * 3266489909) & 4294967295 AS h FROM f2),
f4 AS (SELECT o_custkey, xor(h, h >> 16) AS h FROM f3),
s AS (SELECT o_custkey,
             CASE WHEN o_custkey IS NULL THEN 42
                  WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END AS hs FROM f4)
SELECT CAST(((hs % 8) + 8) % 8 AS INTEGER) AS partition, COUNT(*) AS rows, COUNT(DISTINCT o_custkey) AS distinct_keys,
       MIN(o_custkey) AS min_key, MAX(o_custkey) AS max_key
FROM s GROUP BY 1
"""


def hash_layout_profile(orders: DataFrame, n: int = 8) -> DataFrame:
    """How rows spread over ``n`` hash partitions of the customer key (Murmur3, seed 42)."""
    placed = orders.select("o_custkey", hash_partition_of(["o_custkey"], n).alias("partition"))
    return placed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("o_custkey").alias("distinct_keys"),
        F.min("o_custkey").alias("min_key"),
        F.max("o_custkey").alias("max_key"),
    )


def orders_hash_layout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys and key range of orders in each of eight hash partitions of the customer key."""
    return hash_layout_profile(read_table(spark, tables_dir, "orders"))


DOCUMENT_SIZE_PROFILE_SQL = """
SELECT lang, COUNT(*) AS rows, CAST(COALESCE(SUM(strlen(text)), 0) AS BIGINT) AS text_bytes,
       CAST(GREATEST(1, CEIL(COALESCE(SUM(strlen(text)), 0) / 67108864.0)) AS BIGINT) AS partitions_needed
FROM documents GROUP BY lang
"""


def document_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 text volume per document language and the partitions needed at 64 MiB each."""
    docs = read_table(spark, tables_dir, "documents").select("lang", "text")
    sized = size_profile(docs, ["lang"], 67_108_864, F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    return sized.select("lang", "rows", F.col("logical_bytes").alias("text_bytes"), "partitions_needed")
