"""Declared schemas of the data set's tables."""

from __future__ import annotations

from pyspark.sql import types as T

CONTRACT_COLUMNS = [
    "id",
    "trade_id",
    "counterparty_id_1",
    "counterparty_id_2",
    "counterparty_jurisdiction_1",
    "counterparty_jurisdiction_2",
    "counterparty_sector_1",
    "counterparty_sector_2",
    "notional_currency",
    "notional_amount",
    "reporting_timestamp",
    "execution_date",
]

CONTRACTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CONTRACT_COLUMNS[:9]]
    + [
        T.StructField("notional_amount", T.FloatType(), True),
        T.StructField("reporting_timestamp", T.TimestampType(), True),
        T.StructField("execution_date", T.DateType(), True),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("revenue", T.LongType(), True),
    ]
)

# The ten rows of the products dimension that a create run loads: (product, category, revenue).
# 'Vey thin' is kept exactly as the data set spells it.
PRODUCT_ROWS = [
    ("Thin", "Cell phone", 6000),
    ("Normal", "Tablet", 1500),
    ("Mini", "Tablet", 5500),
    ("Ultra thin", "Cell phone", 5000),
    ("Vey thin", "Cell phone", 6000),
    ("Big", "Tablet", 2500),
    ("Bendable", "Cell phone", 3000),
    ("Foldable", "Cell phone", 3000),
    ("Pro", "Tablet", 5400),
    ("Pro2", "Tablet", 6500),
]

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("batch_no", T.IntegerType(), True),
        T.StructField("first_row", T.LongType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)
