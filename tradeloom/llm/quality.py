"""Document quality learned from preference pairs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from tradeloom.llm.storage import stored, unused_name, whole_text
from tradeloom.session import read_table

#: A document is predicted good from this score on.
GOOD_FROM = 0.7

FEATURES = (
    "lower", "upper", "digit", "blank", "line_break", "sentence_mark", "other_mark", "non_ascii",
    "log_words", "word_length", "distinct_words", "distinct_lines", "marked_words", "capital_words",
)

#: Documents are paired by this many ranges of strength; six standard deviations lie on each side.
STRENGTH_RANGES = 128

_SENTENCE_MARKS = b".,;:?'\"-()"


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 6)
    classes[ord("a") : ord("z") + 1] = 0
    classes[ord("A") : ord("Z") + 1] = 1
    classes[ord("0") : ord("9") + 1] = 2
    classes[[ord(" "), ord("\t")]] = 3
    classes[[ord("\n"), ord("\r")]] = 4
    classes[list(_SENTENCE_MARKS)] = 5
    classes[128:] = 7
    return classes


_BYTE_CLASSES = _byte_classes()


def text_features(text: str) -> list[float]:
    """Shares of character classes and measures of word use and repetition over a whole text."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.bincount(_BYTE_CLASSES, counts, 8) / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n_words = max(1, len(words))
    return [
        *shares.tolist(),
        math.log1p(len(words)),
        min(30.0, len(text) / n_words) / 10,
        math.log1p(len(set(words))) / math.log1p(n_words),
        len(set(lines)) / len(lines),
        sum(not w[-1].isalnum() for w in words) / n_words,
        sum(w.isupper() for w in words) / n_words,
    ]


@dataclass(frozen=True)
class PairwiseRanker:
    """A linear document strength with the cut between good and poor documents.

    A score is the logistic function of a document's strength, shifted so that the cut falls
    on ``GOOD_FROM``.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        strength = (features - self.mean) / self.scale @ self.weights
        shift = math.log(GOOD_FROM / (1 - GOOD_FROM)) - self.cut
        return 1 / (1 + np.exp(-np.clip(strength + shift, -50, 50)))


def _moments(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per label (0, 1) and range of strengths, the sums of 1, of the scaled features and of their products.

    Each is a symmetric matrix with the number of documents in its corner.
    """
    size = len(FEATURES) + 1
    upper = np.triu_indices(size)
    shape = (2, STRENGTH_RANGES, len(upper[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            x = (batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES)) - mean) / scale
            z = np.column_stack([np.ones(len(x)), x])
            # Strengths are centred on 0; the outer ranges are open.
            at = np.clip(x @ weights[:-1] / weights[-1] + STRENGTH_RANGES / 2, 0, STRENGTH_RANGES - 1).astype(int)
            np.add.at(sums, (batch.column("label").to_numpy(), at), z[:, upper[0]] * z[:, upper[1]])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "value"])

    found = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(math.prod(shape))
    sums[found["place"].to_numpy()] = found["value"].to_numpy()
    full = np.zeros((*shape[:2], size, size))
    full[..., upper[0], upper[1]] = full[..., upper[1], upper[0]] = sums.reshape(shape)
    return full


def _newton_step(moments: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The Newton step of the loss over all pairs of a preferred and another document."""
    count, x, products = moments[..., 0, 0], moments[..., 0, 1:], moments[..., 1:, 1:]
    strength = x @ weights / np.maximum(count, 1)
    lost = 1 / (1 + np.exp(np.clip(strength[1][:, None] - strength[0], -50, 50)))
    unsure, pairs = lost * (1 - lost), count[0].sum() * count[1].sum()
    slope = penalty * weights - ((lost @ count[0]) @ x[1] - (count[1] @ lost) @ x[0]) / pairs
    mixed = x[1].T @ unsure @ x[0]
    own = np.tensordot(unsure @ count[0], products[1], 1) + np.tensordot(count[1] @ unsure, products[0], 1)
    return np.linalg.solve((own - mixed - mixed.T) / pairs + penalty * np.eye(len(weights)), slope)


def fit_ranker(rows: DataFrame, penalty: float = 1e-3) -> PairwiseRanker:
    """Fit the Bradley-Terry model to every pair of a preferred and another document.

    ``rows`` has the ``features`` and the ``label`` (1: preferred) of each document. The chance that one
    document is preferred to another is the logistic function of the difference of their strengths, so
    the weights follow from a logistic loss on feature differences. Pairs are not formed: documents
    are summed up by ranges of strength, and each range meets all ranges of the other label. The cut is the
    quantile of the strengths that leaves the labelled share of preferred documents above it, to 1 in
    100,000 documents. Without labels of both kinds every document gets the same score, which is
    just good enough.
    """
    n = len(FEATURES)
    mean, scale, weights = np.zeros(n), np.ones(n), np.zeros(n)
    total = _moments(rows, mean, scale, np.append(weights, 1.0)).sum(axis=1)
    poor, good = total[:, 0, 0]
    if not good or not poor:
        return PairwiseRanker(mean, scale, weights, 0.0)
    total = total.sum(axis=0) / (good + poor)
    mean = total[0, 1:]
    spread = total[1:, 1:] - np.outer(mean, mean)
    # Rounding keeps the order in which sums arrive out of the model.
    mean, scale = mean.round(9), (np.sqrt(np.maximum(np.diag(spread), 0)) + 1e-6).round(9)
    spread = spread / np.outer(scale, scale)
    for _ in range(25):  # Newton steps; the loss is convex
        width = max(1e-9, 12 * math.sqrt(max(0.0, weights @ spread @ weights)) / STRENGTH_RANGES)
        step = _newton_step(_moments(rows, mean, scale, np.append(weights, width)), weights, penalty)
        weights = weights - step
        if np.abs(step).max() < 1e-3:  # the next one would be about the square of it
            break
    weights = weights.round(6)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, n)
            yield pa.RecordBatch.from_arrays([pa.array((x - mean) / scale @ weights)], names=["strength"])

    around = [float((poor + side) / (good + poor)) for side in (-0.5, 0.5)]
    cut = rows.mapInArrow(strengths, "strength double").agg(F.percentile_approx("strength", around, 100_000)).first()[0]
    return PairwiseRanker(mean, scale, weights, sum(cut) / 2)


def _with_values(
    frame: DataFrame, text_col: str, name: str, kind: DataType, values: Callable[[np.ndarray], list]
) -> DataFrame:
    """Add a column of ``values`` computed from the features of the whole texts."""
    at, names = frame.columns.index(text_col), [*frame.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(text.as_py() or "") for text in batch.column(at)])
            found = pa.array(values(features.reshape(-1, len(FEATURES))))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=names)

    return frame.mapInArrow(run, StructType([*frame.schema.fields, StructField(name, kind)]))


def train_ranker(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> PairwiseRanker:
    """Train on the whole texts of all labelled documents.

    Labels other than 0 and 1 and NULL ids are left out; a document with labels of both kinds counts as poor.
    """
    known = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    texts = docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("_text"))
    measured = _with_values(texts, "_text", "features", ArrayType(DoubleType()), lambda f: f.tolist())
    rows = measured.drop("_text").join(known, "_id")  # texts are far larger than their features, so they stay in place
    return fit_ranker(stored(rows.select("features", "label"), "quality_features"))


def score_documents(docs: DataFrame, ranker: PairwiseRanker, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, from the whole text only) and ``predicted`` to every row of ``docs``.

    Columns already called so are replaced. NULL counts as an empty text, which is scored like
    any other.
    """
    frame = docs.drop("score", "predicted")
    scored = _with_values(frame, text_col, "score", DoubleType(), lambda f: ranker.scores(f).tolist())
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are predicted good, learned from ``labels`` outside the held-out quarter.

    All columns stay as they are, also ones called ``score`` or ``predicted``.
    """
    ranker, score = train_ranker(docs, labels.where(~is_held_out())), unused_name(docs, "score")
    scored = _with_values(docs, "text", score, DoubleType(), lambda f: ranker.scores(f).tolist())
    return scored.where(F.col(score) >= GOOD_FROM).drop(score)


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, never used for training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    scored = score_documents(docs, train_ranker(docs, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
