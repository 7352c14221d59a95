"""Exact ranked text search for many queries at once, with a tree over the queries and one over the documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import stored, unused_name, whole_text
from tradeloom.operators.windows import ordered_scan, top_n_per_group
from tradeloom.session import read_table

#: Maps UTF-8 bytes to lower-cased terms: ASCII other than letters and digits becomes a blank.
TERM_BYTES = bytes(
    b if b > 127 or chr(b) in ascii_letters + digits else 32 for b in range(256)
).translate(bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))

#: Bytes of a text that are split into terms at once.
PIECE = 1 << 20

#: Terms of one block of queries; bounds what is sent to the tasks and what a task holds of its documents.
BLOCK_TERMS = 200_000

#: Children of a tree node, and levels above the single queries or documents.
FAN_OUT, LEVELS = 8, 3


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a whole UTF-8 text."""
    words, counts, start = text.translate(TERM_BYTES), Counter(), 0
    while start < len(words):
        end = words.find(b" ", start + PIECE)
        end = len(words) if end < 0 else end
        counts.update(words[start:end].split())
        start = end
    return counts


def count_query_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per row of ``docs`` (id, text): its id, ``n`` terms in all, and the ``terms`` it holds, by number, with ``tf``."""
    number = {term: i for i, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found, tf = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                counts = term_counts(text.as_py())
                held = sorted((number[term], c) for term, c in counts.items() if term in number)
                n.append(counts.total())
                found.append([t for t, _ in held])
                tf.append([c for _, c in held])
            columns = [batch.column("id"), pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                       pa.array(tf, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "tf"])

    schema = f"id {docs.schema['id'].dataType.simpleString()}, n long, terms array<int>, tf array<long>"
    return docs.mapInArrow(count, schema)


@dataclass
class Tree:
    """Rows of sparse coordinates with a hierarchy above them; level 0 holds the rows themselves.

    A node's coordinate is the largest one below it. Each level is a pair of flat ``terms`` and
    ``values`` with the ``starts`` of its nodes; node i has the nodes from FAN_OUT * i on below it.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, terms: np.ndarray, values: np.ndarray, starts: np.ndarray) -> Tree:
        levels = [(terms, values, starts)]
        for _ in range(LEVELS):
            node = np.repeat(np.arange(len(starts) - 1) // FAN_OUT, np.diff(starts))
            order = np.lexsort((terms, node))
            node, terms, values = node[order], terms[order], values[order]
            first = np.flatnonzero(np.r_[True, (np.diff(node) != 0) | (np.diff(terms) != 0)][: len(node)])
            values = np.maximum.reduceat(values, first) if len(first) else values
            node, terms = node[first], terms[first]
            nodes = -(-(len(starts) - 1) // FAN_OUT)
            starts = np.searchsorted(node, np.arange(nodes + 1))
            levels.append((terms, values, starts))
        return cls(levels)

    def size(self, level: int) -> int:
        return len(self.levels[level][2]) - 1

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        return below[below < self.size(level - 1)]


def similar_order(terms: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """An order of rows that puts those with the same heaviest term side by side."""
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    heaviest = np.full(len(starts) - 1, -1)
    order = np.argsort(weights, kind="stable")
    heaviest[row[order]] = terms[order]  # the last write, the heaviest term, stays
    return np.argsort(heaviest, kind="stable")


def take_rows(terms: np.ndarray, values: np.ndarray, starts: np.ndarray, rows: np.ndarray):
    """The given sparse rows, in that order."""
    lengths = np.diff(starts)[rows]
    new = np.r_[0, np.cumsum(lengths)]
    at = np.repeat(starts[rows] - new[:-1], lengths) + np.arange(new[-1])
    return terms[at], values[at], new


class DualTreeSearch:
    """Finds each query's best documents, batch after batch of documents.

    ``queries`` holds each query's terms with their weights. ``weakest`` has, for every node of the query
    tree, the lowest score that a document must reach to matter to any query below: the k-th best
    so far or a known lower bound of it. A pair of nodes is left out, with all pairs below, if the sum
    of products of its largest coordinates is less.
    """

    def __init__(self, queries: Tree, k: int, floor: np.ndarray) -> None:
        self.queries, self.k = queries, k
        self.best: list[list[tuple]] = [[] for _ in range(queries.size(0))]
        self.weakest = [np.maximum(floor, 1)]
        for level in range(LEVELS):
            below = self.weakest[level]
            self.weakest.append(np.minimum.reduceat(below, np.arange(0, len(below), FAN_OUT)))

    def _products(self, level: int, nodes: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        """Per query node, the sum of its weights times the ``coordinates`` of its terms."""
        terms, weights, starts = take_rows(*self.queries.levels[level], nodes)
        sums = np.zeros((len(nodes), *coordinates.shape[1:]), np.int64)
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            shape = (-1, *[1] * (coordinates.ndim - 1))
            sums[filled] = np.add.reduceat(coordinates[terms] * weights.reshape(shape), starts[filled])
        return sums

    def add(self, ids: list, docs: Tree, n_terms: int) -> None:
        """Compare all queries with a batch of documents."""
        self._ids, self._docs = ids, docs
        self._node = np.zeros(n_terms, np.int64)
        self._leaf = np.zeros((n_terms, FAN_OUT), np.int64)
        roots = np.arange(self.queries.size(LEVELS))
        for node in range(docs.size(LEVELS)):
            self._visit(LEVELS, node, roots)

    def _visit(self, level: int, node: int, queries: np.ndarray) -> None:
        """Compare document ``node`` with query nodes of the same level, then what is left one level down."""
        terms, values, starts = self._docs.levels[level]
        held = slice(starts[node], starts[node + 1])
        self._node[terms[held]] = values[held]
        bounds = self._products(level, queries, self._node)
        self._node[terms[held]] = 0
        queries = queries[bounds >= self.weakest[level][queries]]
        if not len(queries):
            return
        queries = self.queries.children(level, queries)
        documents = self._docs.children(level, np.array([node]))
        if level > 1:
            for document in documents:
                self._visit(level - 1, document, queries)
        else:
            self._score(documents, queries)

    def _score(self, documents: np.ndarray, queries: np.ndarray) -> None:
        """Score single documents for single queries and keep the best."""
        terms, values, starts = take_rows(*self._docs.levels[0], documents)
        column = np.repeat(np.arange(len(documents)), np.diff(starts))
        self._leaf[terms, column] = values
        scores = self._products(0, queries, self._leaf)[:, : len(documents)]
        self._leaf[terms] = 0
        hits = scores >= self.weakest[0][queries][:, None]
        for at in np.flatnonzero(hits.any(axis=1)):
            query, best = queries[at], self.best[queries[at]]
            for d in np.flatnonzero(hits[at]):
                id_ = self._ids[documents[d]]
                best.append((-int(scores[at, d]), id_ is None, id_))
            best.sort(key=lambda hit: hit[:2] if hit[1] else hit)
            del best[self.k :]
            if len(best) == self.k:
                self._raise(query, -best[-1][0])

    def _raise(self, query: int, score: int) -> None:
        """Take over a query's new k-th score, and what follows for the nodes above it."""
        self.weakest[0][query] = max(self.weakest[0][query], score)
        for level in range(1, LEVELS + 1):
            query //= FAN_OUT
            below = self.weakest[level - 1][query * FAN_OUT : (query + 1) * FAN_OUT]
            self.weakest[level][query] = below.min()


@dataclass(frozen=True)
class Queries:
    """A block of queries: their numbers, and their sparse rows of term numbers and weights."""

    numbers: list[int]
    terms: np.ndarray
    weights: np.ndarray
    starts: np.ndarray


def best_documents(
    vectors: DataFrame, queries: Queries, doc_weights: np.ndarray, documents: int, tokens: int, k: int, floor: np.ndarray
) -> DataFrame:
    """The best ``k`` rows of ``vectors`` in each task for each query: ``query``, ``id``, ``score``."""
    order = similar_order(queries.terms, queries.weights, queries.starts)
    id_type = vectors.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree.build(*take_rows(queries.terms, queries.weights, queries.starts, order))
        found = DualTreeSearch(tree, k, floor[order])
        id_column = None
        for batch in batches:
            id_column = batch.schema.field("id").type
            held = batch.column("terms")
            terms, starts = held.flatten().to_numpy(), np.r_[0, np.cumsum(held.value_lengths().to_numpy())]
            tf = batch.column("tf").flatten().to_numpy()
            n = batch.column("n").to_numpy()
            length = 10 + (90 * n * documents) // tokens
            values = (1_000_000_000 * tf) // (1000 * tf + 8 * np.repeat(length, np.diff(starts)))
            rows = similar_order(terms, values * doc_weights[terms], starts)
            ids = batch.column("id").take(pa.array(rows)).to_pylist()
            found.add(ids, Tree.build(*take_rows(terms, values, starts, rows)), len(doc_weights))
        hits = [(queries.numbers[q], id_, -s) for q, best in zip(order, found.best) for s, _, id_ in best]
        if hits:
            query, id_, score = zip(*hits)
            columns = [pa.array(query, pa.int64()), pa.array(id_, id_column), pa.array(score, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return vectors.mapInArrow(search, f"query long, id {id_type}, score long")


def _search_block(docs: DataFrame, texts: list[tuple[int, bytes]], k: int) -> DataFrame:
    """The ``k`` best documents of each query of one block (number, text): ``query``, ``id``, ``score``, ``rank``."""
    held = [sorted(term_counts(text)) for _, text in texts]
    terms = sorted({term for words in held for term in words})
    number = {term: i for i, term in enumerate(terms)}
    vectors = stored(count_query_terms(docs, terms), "document-terms").where("n > 0")
    documents, tokens = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    df = np.zeros(len(terms), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)

    found = np.array([number[term] for words in held for term in words], np.int64)
    starts = np.r_[0, np.cumsum([len(words) for words in held])].astype(np.int64)
    queries = Queries([n for n, _ in texts], found, weights[found], starts)

    def ranked(rows: DataFrame, floor: np.ndarray) -> DataFrame:
        hits = best_documents(rows, queries, weights, documents, tokens, k, floor)
        return top_n_per_group(hits, ["query"], [F.col("score").desc(), F.col("id").asc_nulls_last()], k, "rank")

    # The k-th best score among any documents bounds the final one from below, so that each task prunes from the start.
    place = {n: i for i, (n, _) in enumerate(texts)}
    floor = np.zeros(len(texts), np.int64)
    for row in ranked(vectors.sample(0.01, seed=1), floor).where(F.col("rank") == k).toLocalIterator():
        floor[place[row["query"]]] = row["score"]
    return ranked(vectors, floor)


def search_texts(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    k: int = 10,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``k`` documents that score highest for every query text, exactly.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A rare term weighs more,
    and counts for more the more often and the shorter a text holds it, with diminishing returns; all
    sums are 64-bit integers. Queries go in blocks of about ``block_terms`` terms, each against all documents.

    Returns the query's id, ``rank`` (from 1), the document's id and ``score``. Scores are above 0; equal ones go by
    ascending id, NULL ids last. NULL and empty texts match nothing. Repeated rows of either table count
    each, and repeated query ids give a ranking per row.
    """
    spark = docs.sparkSession
    row = unused_name(queries, "query_row")
    asked = queries.select(F.col(query_id).alias("_id"), whole_text(query_text).alias("_text"))
    asked = stored(asked.withColumn(row, F.monotonically_increasing_id()), "queries")
    sized = asked.select(row, F.octet_length("_text").alias("_bytes"))
    upto = ordered_scan(sized, [], [F.col(row)], sums={"_upto": "_bytes"}, row_number=None)
    # A term takes at least two bytes, so a block starts within every 2 * block_terms bytes.
    block = F.floor((F.col("_upto") - F.col("_bytes")) / F.lit(2 * block_terms))
    blocks = stored(upto.select(row, block.alias("_block")).join(asked, row), "query-blocks")
    texts = docs.select(F.col(doc_id).alias("id"), whole_text(doc_text).alias("text"))
    result = None
    for (number,) in blocks.select("_block").distinct().orderBy("_block").collect():
        block_texts = [(r[0], r[1].encode()) for r in blocks.where(F.col("_block") == number).select(row, "_text").collect()]
        found = _search_block(texts, block_texts, k)
        result = found if result is None else result.unionByName(found)
    if result is None:
        schema = f"query long, id {texts.schema['id'].dataType.simpleString()}, score long, rank int"
        result = spark.createDataFrame([], schema)
    named = result.join(asked.select(F.col(row).alias("query"), "_id"), "query")
    return named.select(F.col("_id").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item, the first to check for leaked passages."""
    return search_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
