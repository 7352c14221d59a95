"""Session-level helpers: reading raw tables and finding a shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def is_identifier(name: str | None) -> bool:
    """True for a plain SQL identifier: a letter or underscore, then letters, digits, underscores."""
    return bool(name) and bool(_IDENTIFIER.fullmatch(name))


def quote_identifier(name: str) -> str:
    """Back-quote a validated identifier for use in SQL text."""
    if not is_identifier(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def quote_string(text: str) -> str:
    """A SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own, which is then registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tradeloom-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one job's output."""
    return f"{work_dir(spark)}/tradeloom/{label}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a fresh database at a fresh location; returns ``(name, location)``."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_string(location)}")
    return name, location
