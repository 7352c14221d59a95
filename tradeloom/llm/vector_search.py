"""Exact top-k search by inner product with a pivot-distance index."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.llm.storage import stored
from tradeloom.session import read_table

HIT_SCHEMA = "query_row long, query_id long, vec_id long, score long"
VISIT_SCHEMA = "annulus int, part int, side int, query_row long, query_id long, vector array<long>"


@dataclass(frozen=True)
class Annuli:
    """What a search must know of the index; its size depends on the parameters only.

    Every vector gets one more coordinate that brings all of them to the length ``reach``. Then
    the inner product with a query falls as the distance grows, and distances obey the triangle
    inequality.
    """

    pivots: np.ndarray  # one row per pivot, extra coordinate last
    reach: float
    pivot: np.ndarray  # of each annulus
    inner: np.ndarray  # least and greatest distance from the pivot
    outer: np.ndarray
    size: np.ndarray

    def most(self, queries: np.ndarray) -> np.ndarray:
        """An upper bound of the inner products of each query with each annulus."""
        flat = np.hstack([queries, np.zeros((len(queries), 1))])
        away = _distances(flat, self.pivots)[:, self.pivot]
        nearest = np.maximum(0, np.maximum(away - self.outer, self.inner - away) - 1e-6 * (1 + away))
        return ((flat**2).sum(1)[:, None] + self.reach**2 - nearest**2) / 2 + 1e-6 * (1 + self.reach**2)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(0, squares))


def _matrix(vectors: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones are filled with zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    found = np.zeros((len(vectors), width), dtype)
    found[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return found


def build_index(
    vectors: DataFrame, n_pivots: int = 16, rings: int = 8
) -> tuple[DataFrame, Annuli]:
    """Key every vector by its nearest pivot and its distance from it.

    ``vectors`` has columns row, vec_id and vector (integers). The pivots are ``n_pivots``
    vectors drawn by a hash. The distances around each pivot are cut into ``rings`` annuli of
    about equal size. Every vector is indexed.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, longest = vectors.agg(F.max(F.size("vector")), F.max(length)).first()
    width, reach = width or 1, float(longest or 0) ** 0.5
    drawn = vectors.orderBy(F.xxhash64("vector"), "row").limit(n_pivots).select("vector").toArrow()["vector"]
    pivots = _lifted(_matrix(drawn.combine_chunks(), width), reach) if len(drawn) else np.zeros((1, width + 1))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_lifted(_matrix(batch.column("vector"), width), reach), pivots)
            nearest = away.argmin(1)
            columns = [pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], names=[*batch.schema.names, "pivot", "distance"]
            )

    schema = vectors.select("*", F.lit(0).alias("pivot"), F.lit(0.0).alias("distance")).schema
    keyed = stored(vectors.mapInArrow(key, schema), "index")
    cuts = [i / rings for i in range(1, rings)]
    edges = {p: e for p, e in keyed.groupBy("pivot").agg(F.percentile_approx("distance", cuts)).collect()}
    table = F.array(*(F.array(*map(F.lit, edges.get(p, [0.0] * (rings - 1)))) for p in range(len(pivots))))
    ring = F.size(F.filter(F.get(table, F.col("pivot")), lambda edge: edge < F.col("distance")))
    index = keyed.withColumn("annulus", F.col("pivot") * rings + ring)
    ranges = index.groupBy("annulus").agg(F.min("distance"), F.max("distance"), F.count(F.lit(1))).collect()
    inner, outer, size = np.full(len(pivots) * rings, np.inf), np.zeros(len(pivots) * rings), np.zeros(len(pivots) * rings)
    for annulus, least, greatest, n in ranges:
        inner[annulus], outer[annulus], size[annulus] = least, greatest, n
    return index, Annuli(pivots, reach, np.repeat(np.arange(len(pivots)), rings), inner, outer, size)


def _lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    rest = np.maximum(0, reach**2 - (vectors**2).sum(1))
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _visits(queries: DataFrame, annuli: Annuli, k: int, block: int, sides: int, first: bool) -> DataFrame:
    """The parts of the index that each query must see.

    The first visit takes the annuli with the highest bounds until they hold more than ``k``
    vectors. The second takes all others whose bound reaches the k-th score found so far.
    """
    parts = np.maximum(1, -(-annuli.size // block)).astype(int)
    names = [field.split()[0] for field in VISIT_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                most = annuli.most(_matrix(batch.column("vector"), annuli.pivots.shape[1] - 1))
                most[:, annuli.size == 0] = -np.inf
                order = np.argsort(-most, axis=1, kind="stable")
                before = np.cumsum(annuli.size[order], axis=1) - annuli.size[order]
                wanted = np.zeros(most.shape, bool)
                np.put_along_axis(wanted, order, before <= k, axis=1)
                wanted &= annuli.size > 0
                if not first:
                    least = np.array(batch.column("least").to_pylist(), float)
                    wanted = ~wanted & (most >= np.nan_to_num(least, nan=-np.inf)[:, None]) & (annuli.size > 0)
                query, annulus = np.nonzero(wanted)
                times = parts[annulus]
                query, annulus = np.repeat(query, times), np.repeat(annulus, times)
                part = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
                rows = batch.select(["query_row", "query_id", "vector"]).take(pa.array(query))
                side = np.asarray(rows.column(0)) % sides
                keys = [pa.array(x.astype(np.int32)) for x in (annulus, part, side)]
                yield pa.RecordBatch.from_arrays([*keys, *rows.columns], names=names)

    return queries.mapInArrow(run, VISIT_SCHEMA)


def _scorer(k: int, width: int, reach: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores the queries that visit a part of the index and keeps the ``k`` best of each.

    No product exceeds the square of ``reach``, the greatest length. While that fits, doubles are exact and
    fast; then 64-bit integers are exact. Beyond, doubles round and are cut to the range of 64 bits.
    """
    dtype = np.int64 if 2.0**53 <= reach**2 < 2.0**63 else np.float64
    none = np.iinfo(np.int64).min if dtype is np.int64 else -np.inf

    def run(queries: pa.Table, part: pa.Table) -> pa.Table:
        hits: list[tuple] = []
        if queries.num_rows and part.num_rows:
            part = part.sort_by([("vec_id", "ascending"), ("row", "ascending")])  # NULL ids come last
            vectors = _matrix(part["vector"].combine_chunks(), width, dtype).T
            rows, ids = np.asarray(part["row"]), part["vec_id"].to_pylist()
            for start in range(0, queries.num_rows, 256):
                some = queries.slice(start, 256)
                scores = _matrix(some["vector"].combine_chunks(), width, dtype) @ vectors
                own = np.asarray(some["query_row"])
                scores[own[:, None] == rows] = none
                best = np.partition(scores, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
                for q, (row, query_id) in enumerate(zip(own.tolist(), some["query_id"].to_pylist(), strict=True)):
                    at = np.flatnonzero((scores[q] >= best[q]) & (scores[q] > none))
                    for i in at[np.argsort(-scores[q][at], kind="stable")[:k]].tolist():
                        hits.append((row, query_id, ids[i], min(max(int(scores[q][i]), -(2**63)), 2**63 - 1)))
        columns = zip(*hits, strict=True) if hits else [[]] * 4
        names = [field.split()[0] for field in HIT_SCHEMA.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", block: int = 20_000
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row, exactly.

    ``vectors`` holds integer arrays; shorter ones count as filled with zeros, NULL ones take no
    part. Queries are the rows where ``is_query`` holds; a query's own row is no candidate, but
    another row with the same id is. Ties go to the smaller id, NULL ids last.

    A query first visits the annuli around the pivots that can hold its best matches. The k-th
    score found there then rules out, by the triangle inequality, every annulus whose nearest edge is too far
    away. Both sides meet in parts of at most about ``block`` rows, of which only visited ones are sent. Scores
    are exact where no vector's squared length reaches 2^63; beyond, they are rounded and cut to 64 bits.
    """
    rows = stored(
        vectors.where(F.col(vector_col).isNotNull()).select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("vec_id"),
            F.col(vector_col).cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ),
        "vectors",
    )
    index, annuli = build_index(rows)
    width = annuli.pivots.shape[1] - 1
    queries = index.where("is_query").select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), "vector")
    sides = -(-queries.count() // block) or 1
    parts = F.array(*(F.lit(int(n)) for n in np.maximum(1, -(-annuli.size // block))))
    members = index.select(
        "annulus", F.pmod(F.xxhash64("row"), F.get(parts, F.col("annulus"))).cast("int").alias("part"), "row", "vec_id", "vector"
    )

    def search(visits: DataFrame) -> DataFrame:
        keys = ["annulus", "part", "side"]
        wanted = visits.select(*(F.col(key).alias(f"_{key}") for key in keys)).distinct()
        here = (F.col("annulus") == F.col("_annulus")) & (F.col("part") == F.col("_part"))
        visited = members.join(wanted, here).select(*members.columns, F.col("_side").alias("side"))
        scorer = _scorer(k, width, annuli.reach)
        return visits.groupBy(*keys).cogroup(visited.groupBy(*keys)).applyInArrow(scorer, HIT_SCHEMA)

    near = stored(search(_visits(queries, annuli, k, block, sides, first=True)), "hits")
    order = [F.desc("score"), F.asc_nulls_last("vec_id")]
    least = _best(near, k, order).groupBy("query_row").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least")
    )
    again = queries.join(least, "query_row", "left")
    far = search(_visits(again, annuli, k, block, sides, first=False))
    return _best(near.union(far), k, order).select("query_id", "rank", "vec_id", "score")


def _best(hits: DataFrame, k: int, order: list[Column]) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(*order))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, by inner products of 8-bit steps.

    Vectors that are NULL or hold NULL or non-finite components take no part.
    """
    table = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(finite).select("vec_id", steps.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
