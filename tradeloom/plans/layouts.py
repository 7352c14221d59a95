"""Physical layouts of the contracts table and profiles of their balance.

Each layout delivers the rows physically split into its partitions (the ``partition``
column is the Spark partition each row sits in) and keeps every row. Hash placements use
Spark's own ``hash()`` (MurmurHash3, seed 42), so they are fixed by the key alone; the
``*_SQL`` statements re-create that hash in DuckDB (``murmur3_ctes``) to state the layouts
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import layout
from tradeloom.operators.quality import distinct_by_id
from tradeloom.session import read_table

DEFAULT_NOTIONAL_BOUNDS = [10_000_000.0, 25_000_000.0, 50_000_000.0, 75_000_000.0]


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw contracts table of ``tables_dir``."""
    return read_table(spark, tables_dir, "contracts")


def murmur3_ctes(name: str, keys_sql: str) -> str:
    """DuckDB CTEs ending in ``<name>_hashed(k, hs)``: Spark's ``hash()`` of every string ``k`` that
    ``keys_sql`` selects, i.e. 32-bit MurmurHash3 with seed 42 over the UTF-8 bytes, four-byte
    little-endian words first, then each remaining byte as a signed value, finished with the
    byte length; ``hs`` is the signed result."""
    m = "4294967295"
    return f"""{name}_s AS ({keys_sql}),
{name}_l AS (
  SELECT k, octet_length(encode(k)) AS n,
         list_transform(range(0, octet_length(encode(k))),
                        lambda i: ('0x' || substr(hex(encode(k)), 2 * i + 1, 2))::UBIGINT) AS bytes
  FROM {name}_s),
{name}_w AS (
  SELECT k, n,
         list_concat(
           list_transform(range(0, n // 4), lambda j:
             bytes[4 * j + 1] | (bytes[4 * j + 2] << 8) | (bytes[4 * j + 3] << 16) | (bytes[4 * j + 4] << 24)),
           list_transform(range((n // 4) * 4, n), lambda i:
             CASE WHEN bytes[i + 1] >= 128 THEN bytes[i + 1] + 4294967040 ELSE bytes[i + 1] END)) AS words
  FROM {name}_l),
{name}_m AS (
  SELECT k, n, list_transform(words, lambda x:
           ((((((x * 3432918353) & {m}) << 15) | (((x * 3432918353) & {m}) >> 17)) & {m}) * 461845907) & {m}) AS ks
  FROM {name}_w),
{name}_h AS (
  SELECT k, n, list_reduce(ks, lambda acc, x:
           ((((xor(acc, x) << 13) | (xor(acc, x) >> 19)) & {m}) * 5 + 3864292196) & {m}, 42::UBIGINT) AS h1
  FROM {name}_m),
{name}_f AS (
  SELECT k, xor(h, h >> 16) AS h FROM (
    SELECT k, (xor(h, h >> 13) * 3266489909) & {m} AS h FROM (
      SELECT k, (xor(h, h >> 16) * 2246822507) & {m} AS h FROM (
        SELECT k, xor(h1, n::UBIGINT) AS h FROM {name}_h)))),
{name}_hashed AS (
  SELECT k, CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END AS hs
  FROM {name}_f)"""


COUNTERPARTY_HASH_CTES = "WITH " + murmur3_ctes(
    "cp", "SELECT DISTINCT counterparty_id_1 AS k FROM contracts WHERE counterparty_id_1 IS NOT NULL"
)

HASH_PARTITION_CONTRACTS_SQL = COUNTERPARTY_HASH_CTES + """
SELECT c.id, c.counterparty_id_1, CAST(((COALESCE(h.hs, 42) % 200) + 200) % 200 AS INTEGER) AS partition
FROM contracts c LEFT JOIN cp_hashed h ON c.counterparty_id_1 = h.k
"""

PARTITION_PROFILE_SQL = COUNTERPARTY_HASH_CTES + """,
placed AS (
  SELECT c.counterparty_id_1, CAST(((COALESCE(h.hs, 42) % 200) + 200) % 200 AS INTEGER) AS partition
  FROM contracts c LEFT JOIN cp_hashed h ON c.counterparty_id_1 = h.k),
t AS (SELECT COUNT(*) AS n FROM contracts)
SELECT partition, COUNT(*) AS rows, COUNT(*) / CAST(MIN(t.n) AS DOUBLE) AS share,
       COUNT(DISTINCT counterparty_id_1) AS distinct_keys, MIN(counterparty_id_1) AS min_key,
       MAX(counterparty_id_1) AS max_key
FROM placed, t GROUP BY partition
"""


def hash_partition_contracts(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Contracts in n hash partitions of side-one counterparty; a counterparty lives in one partition."""
    c = contracts(spark, tables_dir).select("id", "counterparty_id_1")
    return layout.hash_partition(c, ["counterparty_id_1"], n)


def range_partition_contracts(spark: SparkSession, tables_dir: str, n: int = 64) -> DataFrame:
    """Contracts in n sorted, non-overlapping notional ranges of similar size; NULL amounts first."""
    c = contracts(spark, tables_dir).select("id", "notional_amount")
    return layout.range_partition(c, "notional_amount", n)


PARTITION_BY_BOUNDS_SQL = """
SELECT id, notional_amount,
       CAST(CASE WHEN notional_amount IS NULL THEN 0
                 ELSE (notional_amount > 10000000)::INT + (notional_amount > 25000000)::INT
                      + (notional_amount > 50000000)::INT + (notional_amount > 75000000)::INT END AS INTEGER)
         AS partition
FROM contracts
"""


def partition_by_bounds(spark: SparkSession, tables_dir: str, bounds=None) -> DataFrame:
    """Contracts placed by inclusive upper notional bounds; NULL amounts go to partition 0."""
    c = contracts(spark, tables_dir).select("id", "notional_amount")
    return layout.partition_by_bounds(c, "notional_amount", bounds or DEFAULT_NOTIONAL_BOUNDS)


EQUAL_DEPTH_BOUNDS_SQL = """
WITH d AS (SELECT DISTINCT id, notional_amount FROM contracts WHERE notional_amount IS NOT NULL),
v AS (SELECT notional_amount, COUNT(*) AS c FROM d GROUP BY notional_amount),
cum AS (SELECT notional_amount, SUM(c) OVER (ORDER BY notional_amount) AS at_or_below FROM v),
n AS (SELECT COUNT(*) AS n FROM d),
j AS (SELECT * FROM range(1, 4) t(j))
SELECT CAST(j.j AS INTEGER) AS bound_no, MIN(cum.notional_amount) AS upper_bound,
       CAST(MIN(cum.at_or_below) AS BIGINT) AS rows_at_or_below
FROM j, n, cum WHERE cum.at_or_below * 4 >= j.j * n.n
GROUP BY j.j
"""


def equal_depth_bounds(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Upper notional bounds splitting the distinct contracts into k equally deep ranges."""
    d = distinct_by_id(contracts(spark, tables_dir).where(F.col("notional_amount").isNotNull()), ["notional_amount"])
    return layout.equal_depth_bounds(d, "notional_amount", k)


SET_PARALLELISM_SQL = "SELECT * FROM contracts"


def set_parallelism(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """All contract rows spread round-robin over exactly n partitions."""
    return layout.set_parallelism(contracts(spark, tables_dir), n)


def partition_profile(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Rows, share and key range per partition of the hash layout by side-one counterparty."""
    keys = contracts(spark, tables_dir).select("counterparty_id_1")
    # The partition follows from the key alone, so no row moves just to be counted.
    placed = keys.withColumn("partition", layout.hash_partition_of(["counterparty_id_1"], n))
    return layout.partition_profile(placed, "counterparty_id_1")


def spread_hot_keys(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Hash layout by side-one counterparty with keys too large for one partition split over several."""
    c = contracts(spark, tables_dir).select("id", "counterparty_id_1")
    return layout.spread_hot_keys(c, "counterparty_id_1", n, salt_from="id")


def hot_key_layout_comparison(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Balance of the side-one counterparty layout over n partitions, plain hash against hot
    keys spread: partitions used, largest partition, mean and the largest partition's share."""
    c = contracts(spark, tables_dir).select("id", "counterparty_id_1")
    hashed = c.select(layout.hash_partition_of(["counterparty_id_1"], n).alias("partition"))
    spread = layout.spread_partition_of(c, "counterparty_id_1", n, salt_from="id")
    return layout.layout_balance(hashed, "hash").unionByName(layout.layout_balance(spread, "spread"))


# Spread layout over 200 partitions: a counterparty with more than rows/200 rows is hot and gets
# min(200, ceil(rows * 200 / all rows)) consecutive partitions from its hash partition on; the slot
# of a row is its id's hash modulo that count. ``placed`` holds (id, counterparty_id_1, hash_partition,
# partition) for every contracts row.
SPREAD_PLACEMENT_CTES = COUNTERPARTY_HASH_CTES + ",\n" + murmur3_ctes("id", "SELECT DISTINCT id AS k FROM contracts") + """,
t AS (SELECT COUNT(*) AS n FROM contracts),
counts AS (SELECT counterparty_id_1 AS k, COUNT(*) AS r FROM contracts GROUP BY 1),
hot AS (SELECT k, CAST(LEAST(200, CEIL(r * 200.0 / t.n)) AS BIGINT) AS slots FROM counts, t WHERE r * 200 > t.n),
placed AS (
  SELECT c.id, c.counterparty_id_1,
         CAST((COALESCE(ch.hs, 42) % 200 + 200) % 200 AS INTEGER) AS hash_partition,
         CAST((((COALESCE(ch.hs, 42) % 200 + 200) % 200
                + ((ih.hs % COALESCE(hot.slots, 1)) + COALESCE(hot.slots, 1)) % COALESCE(hot.slots, 1)) % 200)
              AS INTEGER) AS partition
  FROM contracts c
  LEFT JOIN cp_hashed ch ON c.counterparty_id_1 = ch.k
  LEFT JOIN id_hashed ih ON c.id = ih.k
  LEFT JOIN hot ON c.counterparty_id_1 IS NOT DISTINCT FROM hot.k)"""

SPREAD_HOT_KEYS_SQL = SPREAD_PLACEMENT_CTES + """
SELECT id, counterparty_id_1, partition FROM placed
"""

HOT_KEY_LAYOUT_COMPARISON_SQL = SPREAD_PLACEMENT_CTES + """,
per AS (
  SELECT 'hash' AS layout, hash_partition AS partition, COUNT(*) AS r FROM placed GROUP BY 2
  UNION ALL
  SELECT 'spread', partition, COUNT(*) FROM placed GROUP BY 2)
SELECT layout, COUNT(*) AS partitions, MAX(r) AS max_rows, AVG(r) AS mean_rows,
       MAX(r) / CAST(SUM(r) AS DOUBLE) AS max_share
FROM per GROUP BY layout
"""
