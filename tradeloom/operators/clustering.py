"""File layouts in which filters on any of several columns skip most files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.operators.windows import ordered_scan

#: Sampled rows per file that the cuts are chosen from, as many as a range exchange takes by default,
#: and the least sample, with which small tables are cut by all their rows.
SAMPLE_PER_FILE, LEAST_SAMPLE = 100, 200_000


@dataclass
class Cuts:
    """A binary tree of cuts: at each node the rows up to a bound of one column go left.

    Rows that equal the bound are split by their ``tie``, a random number, so that a value on a large
    share of all rows fills several files and never one.
    """

    values: list[np.ndarray]
    column: np.ndarray
    bound: np.ndarray
    tie: np.ndarray
    left: np.ndarray
    right: np.ndarray
    file: np.ndarray

    @classmethod
    def fit(cls, columns: Sequence[np.ndarray], ties: np.ndarray, files: int) -> Cuts:
        """Halve the rows again and again, by one column after the other, until each file has its share."""
        values = [np.unique(c) for c in columns]
        places = [_places(v, c) for v, c in zip(values, columns)]
        nodes: list[list] = []

        def cut(rows: np.ndarray, first: int, n: int, depth: int) -> int:
            node = len(nodes)
            nodes.append([0, 0, 0.0, node, node, first])
            if n > 1 and len(rows):
                turns = [(depth + i) % len(places) for i in range(len(places))]
                column = next((c for c in turns if np.ptp(places[c][rows])), turns[0])
                ordered = rows[np.lexsort((ties[rows], places[column][rows]))]
                half = len(rows) * (n // 2) // n
                last = ordered[max(half - 1, 0)]
                nodes[node][:3] = column, places[column][last], ties[last]
                nodes[node][3] = cut(ordered[:half], first, n // 2, depth + 1)
                nodes[node][4] = cut(ordered[half:], first + n // 2, n - n // 2, depth + 1)
            return node

        cut(np.arange(len(ties)), 0, files, 0)
        return cls(values, *map(np.array, zip(*nodes)))

    def files(self, columns: Sequence[np.ndarray], ties: np.ndarray) -> np.ndarray:
        """The file of each row."""
        places = np.stack([_places(v, c) for v, c in zip(self.values, columns)])
        node = np.zeros(len(ties), np.int64)
        while True:
            place, bound = places[self.column[node], np.arange(len(ties))], self.bound[node]
            left = (place < bound) | ((place == bound) & (ties <= self.tie[node]))
            below = np.where(left, self.left[node], self.right[node])
            if (below == node).all():
                return self.file[node]
            node = below


def _places(values: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Places among sorted ``values``: odd for a value itself, even for the gap before it."""
    if not len(values):
        return np.zeros(len(column), np.int64)
    at = np.searchsorted(values, column)
    return 2 * at + (values[np.minimum(at, len(values) - 1)] == column)


def _sortable(df: DataFrame, column: str) -> Column:
    """A text or a double that sorts like the column, NULL first."""
    kind, c = df.schema[column].dataType, F.col(column)
    if isinstance(kind, T.StringType):
        return F.coalesce(c, F.lit(""))
    number = F.unix_date(c) if isinstance(kind, T.DateType) else F.unix_micros(c) if isinstance(kind, T.TimestampType) else c
    return F.coalesce(number.cast("double"), F.lit(float("-inf")))


def cluster_rows(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """The rows of ``df`` in ``files`` partitions, each with a narrow range of every one of ``columns``.

    Write the result as it is to get one file per partition. Rows are cut in halves by one column after
    the other, at bounds taken from a sample, as for a range exchange; with k columns a filter on
    one of them meets about the k-th root of one file in ``files``. Every row is placed, and each moves once.
    """
    keys = [_sortable(df, c).alias(f"_key{i}") for i, c in enumerate(columns)]
    wanted, rows = max(LEAST_SAMPLE, SAMPLE_PER_FILE * files), df.count()
    sampled = df.select(*keys)
    if rows > wanted:
        sampled = sampled.sample(wanted / rows, seed=1)
    sample = sampled.toPandas()
    cuts = Cuts.fit([sample[c].to_numpy() for c in sample], np.random.default_rng(1).random(len(sample)), files)

    @F.pandas_udf("int")
    def file(tie: pd.Series, *keys: pd.Series) -> pd.Series:
        return pd.Series(cuts.files([k.to_numpy() for k in keys], tie.to_numpy()))

    return df.withColumn("_file", file(F.rand(1), *keys)).repartitionById(files, "_file").drop("_file")


def with_file_number(table: DataFrame, out: str = "file") -> DataFrame:
    """Add the number of the partition that wrote a row's file."""
    return table.withColumn(out, F.regexp_extract(F.input_file_name(), r"part-(\d+)-[^/]*$", 1).cast("int"))


def file_ranges(rows: DataFrame, columns: Sequence[str], file: str = "file") -> DataFrame:
    """Per file its ``rows`` and each column's smallest and largest value; NULL is smallest, NaN largest."""
    ends = [f(F.struct(c))[c].alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("largest", F.max))]
    return rows.groupBy(file).agg(F.count(F.lit(1)).alias("rows"), *ends)


def filter_reach(rows: DataFrame, ranges: DataFrame, column: str) -> DataFrame:
    """The share of files that an equality filter on ``column`` reads, averaged over every row's own value.

    One row: ``column_name``, ``share_read``. Values and file ranges are put in one order, where the
    files begun and not yet ended at a value are those that it can be in.
    """
    weights = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    none, files = F.lit(0).cast("long"), ranges.count()
    events = weights.select("value", F.lit(1).alias("kind"), none.alias("open"), "n")
    for end, kind, change in (("least", 0, 1), ("largest", 2, -1)):
        events = events.union(ranges.select(f"{end}_{column}", F.lit(kind), F.lit(change).cast("long"), none))
    running = ordered_scan(events, [], [F.col("value").asc_nulls_first(), F.col("kind").asc()], sums={"files": "open"})
    share = F.sum(F.col("n") * F.col("files")) / F.sum("n") / files
    return running.where("kind = 1").agg(F.lit(column).alias("column_name"), share.alias("share_read"))
