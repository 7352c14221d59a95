"""Removal of long passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import stored, whole_text
from tradeloom.session import read_table, work_dir

#: Difference covers: every distance modulo the period is the distance of two of these places.
PERIOD = 133
COVER = (0, 1, 3, 17, 21, 58, 65, 73, 100, 105, 111, 124)
FINE_PERIOD = 13
FINE_COVER = (0, 1, 3, 9)

#: Bytes of text that a task works on at a time.
BLOCK_BYTES = 1 << 21
_SLICE = 1 << 17

#: Keys of one bucket that are sorted together.
BUCKET_KEYS = 1 << 21

BLOCK_SCHEMA = "block long, ids array<long>, ends array<int>, size int, packed binary"
ASKED_SCHEMA = "bucket int, block long, keys binary, asks binary"
ANSWER_SCHEMA = "block long, step int, bucket int, repeated binary, led binary"

#: Bytes of a name that are sent in each step. Where a wrong match only costs a later check, six do.
NAME_BYTES = (6, 8, 6, 8)

#: Names with whether each is asked for, and the two answers to them.
Question = tuple[np.ndarray, np.ndarray]
Answer = tuple[np.ndarray, np.ndarray]


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


_BASE = 0x9E3779B97F4A7C15
_POWERS = _powers(_BASE, _SLICE + 1024)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _SLICE + 1)
_CODES = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64, endpoint=False)


def window_names(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit names of the strings of ``length`` bytes that start at the ascending places ``at``.

    Equal strings have equal names. The memory needed beside the result doesn't grow with ``data``.
    """
    names = np.empty(len(at), np.uint64)
    for first in range(0, len(data), _SLICE):
        a, b = np.searchsorted(at, (first, first + _SLICE))
        if a == b:
            continue
        terms = _CODES[data[first : first + _SLICE + length]]
        terms *= _POWERS[: len(terms)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        start = at[a:b] - first
        names[a:b] = (sums[start + length] - sums[start]) * _INVERSE[start]
    names ^= names >> np.uint64(32)
    names *= np.uint64(0xD6E8FEB86659FD93)
    return names ^ (names >> np.uint64(32))


def _spread(at: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """True for the places from ``before`` ahead of each of ``at`` to ``after`` behind it, exclusive."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, np.maximum(at - before, 0), 1)
    np.add.at(steps, np.minimum(at + after, n), -1)
    return np.cumsum(steps[:n]) > 0


def _covered(n: int, cover: tuple[int, ...], period: int) -> np.ndarray:
    """True for the places of a difference cover among the first ``n``."""
    found = np.zeros(period, bool)
    found[list(cover)] = True
    return np.resize(found, n)


def _repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> Generator[Question, Answer, np.ndarray]:
    """Where strings of ``length`` bytes start that also start elsewhere in the corpus.

    A dialogue: it yields names and is sent, for each, whether it occurs elsewhere too, and
    whether it does so at an earlier place.

    Two equal strings share a place of the cover among their first PERIOD places, wherever
    they start. So a string is unique unless the rest of it from some cover place on is
    repeated (first step). A longer string that is repeated from a cover place on settles all
    strings that start in its first PERIOD places (second step). What is left open lies at the
    edges of repeated passages. It may match the inside of a longer repeat, so of each such
    repeat the earliest copy answers for all. A finer cover finds the places where an open
    string and its match can start (third step), and only those are compared (fourth step).
    """
    n = len(data)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)

    def all_asked(at: np.ndarray, size: int) -> Question:
        return window_names(data, at, size), np.ones(len(at), bool)

    sample = np.flatnonzero(_covered(n, COVER, PERIOD) & (left > length - PERIOD))
    repeated, _ = yield all_asked(sample, length - PERIOD + 1)
    sample = sample[repeated]
    possible = _spread(sample, PERIOD - 1, 1, n) & (left >= length)

    sample = sample[left[sample] >= length + PERIOD - 1]
    repeated, led = yield all_asked(sample, length + PERIOD - 1)
    settled = _spread(sample[repeated], 0, PERIOD, n)
    is_open = possible & ~settled
    compared = possible & ~_spread(sample[led], 0, PERIOD, n) | is_open

    near = _spread(np.flatnonzero(compared), 0, FINE_PERIOD, n) & (left > length - FINE_PERIOD)
    sample = np.flatnonzero(near & _covered(n, FINE_COVER, FINE_PERIOD))
    asks = _spread(np.flatnonzero(is_open), 0, FINE_PERIOD, n)[sample]
    repeated, _ = yield window_names(data, sample, length - FINE_PERIOD + 1), asks

    compared = np.flatnonzero(compared & _spread(sample[repeated], FINE_PERIOD - 1, 1, n))
    repeated, _ = yield all_asked(compared, length)
    settled[compared[repeated]] = True
    return np.flatnonzero(settled)


def _block_dialogue(row: dict, length: int) -> Generator[Question, Answer, tuple[bytes, np.ndarray, np.ndarray]]:
    """The dialogue of a stored block in terms of distinct ascending names."""
    text = pa.decompress(row["packed"], row["size"], codec="zstd", asbytes=True) if row["size"] else b""
    data, ends = np.frombuffer(text, np.uint8), np.array(row["ends"], np.int64)
    places = _repeated_starts(data, ends, length)
    names, asks = next(places)
    for width in NAME_BYTES:
        unused = np.uint64(64 - 8 * width)
        distinct, first, which, times = np.unique(
            names >> unused << unused, return_index=True, return_inverse=True, return_counts=True
        )
        asked = np.zeros(len(distinct), bool)
        asked[which[asks]] = True
        repeated, led = yield distinct, asked
        later = np.arange(len(names)) != first[which]
        try:
            names, asks = places.send(((repeated | (times > 1))[which], led[which] | later))
        except StopIteration as end:
            return text, ends, end.value
    raise AssertionError("a dialogue has as many steps as NAME_BYTES")


def _answers(row: dict, step: int, distinct: np.ndarray, n_buckets: int) -> Answer:
    """The stored answers to the names of a step, which come as bits per bucket."""
    edges = _bucket_edges(distinct, n_buckets)
    found = np.zeros((2, len(distinct)), bool)
    for answer in row["answers"] or ():
        if answer["step"] == step:
            a, b = edges[answer["bucket"]], edges[answer["bucket"] + 1]
            for bits, kind in zip(found, ("repeated", "led"), strict=True):
                bits[a:b] = np.unpackbits(np.frombuffer(answer[kind], np.uint8), count=b - a)
    return found[0], found[1]


def _bucket_edges(distinct: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each bucket, a range of names, starts and ends among ascending names."""
    starts = np.array([(b << 64) // n_buckets for b in range(n_buckets)], np.uint64)
    return np.append(np.searchsorted(distinct, starts), len(distinct))


def _ask(step: int, length: int, n_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct names that each block asks for in a step, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            dialogue = _block_dialogue(row, length)
            distinct, asks = next(dialogue)
            for earlier in range(step):
                distinct, asks = dialogue.send(_answers(row, earlier, distinct, n_buckets))
            edges = _bucket_edges(distinct, n_buckets)
            full = np.flatnonzero(np.diff(edges))
            cut = distinct.astype(">u8").view(np.uint8).reshape(-1, 8)[:, : NAME_BYTES[step]]
            keys = [cut[edges[b] : edges[b + 1]].tobytes() for b in full]
            asked = [np.packbits(asks[edges[b] : edges[b + 1]]).tobytes() for b in full]
            block = pa.array([row["block"]] * len(full), pa.int64())
            columns = [pa.array(full, pa.int32()), block, pa.array(keys, pa.binary()), pa.array(asked, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "keys", "asks"])

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _answer(step: int) -> Callable[[pa.Table], pa.Table]:
    """Sorts the names of one bucket and tells each block which of its own occur in others.

    A name that no block asks for is not reported.
    """
    width = NAME_BYTES[step]

    def run(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("block")
        parts = [np.frombuffer(keys.as_py(), np.uint8).reshape(-1, width) for keys in asked["keys"]]
        sizes = [len(part) for part in parts]
        padded = np.zeros((sum(sizes), 8), np.uint8)
        np.concatenate(parts, out=padded[:, :width])
        names = padded.view(">u8").ravel().astype(np.uint64)
        asks = np.concatenate(
            [np.unpackbits(np.frombuffer(a.as_py(), np.uint8), count=n) for a, n in zip(asked["asks"], sizes, strict=True)]
        )
        order = np.argsort(names, kind="stable")  # equal names stay in the order of their blocks
        starts = np.flatnonzero(np.diff(names[order], prepend=~names[order[:1]]))
        times = np.diff(starts, append=len(names))
        wanted = np.add.reduceat(asks[order], starts, dtype=np.int64) > 0
        repeated, led = np.empty(len(names), bool), np.ones(len(names), bool)
        repeated[order] = np.repeat((times > 1) & wanted, times)
        led[order[starts]] = False
        answers = [
            pa.array([np.packbits(part).tobytes() for part in np.split(bits, np.cumsum(sizes)[:-1])], pa.binary())
            for bits in (repeated, led)
        ]
        steps = pa.array([step] * len(sizes), pa.int32())
        names_ = ["block", "step", "bucket", "repeated", "led"]
        return pa.table([asked["block"], steps, asked["bucket"], *answers], names=names_)

    return run


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numbers = count(TaskContext.get().partitionId() << 33)
    ids: list[int | None] = []
    texts: list[bytes] = []

    def block() -> pa.RecordBatch:
        whole = b"".join(texts)
        row = {
            "block": next(numbers), "ids": list(ids), "ends": np.cumsum([len(t) for t in texts]).tolist(),
            "size": len(whole), "packed": pa.compress(whole, codec="zstd", asbytes=True),
        }
        ids.clear()
        texts.clear()
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], names=list(row))

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py().encode())
            size += len(texts[-1])
            if size >= block_bytes:
                yield block()
                size = 0
    if ids:
        yield block()


def _cut_blocks(length: int, n_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the repeated passages out of the documents of every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            dialogue = _block_dialogue(row, length)
            distinct, _ = next(dialogue)
            for step in range(len(NAME_BYTES)):
                try:
                    distinct, _ = dialogue.send(_answers(row, step, distinct, n_buckets))
                except StopIteration as end:
                    text, ends, starts = end.value
            # Runs of removed bytes; strings end within their document, so a run is cut at its start.
            change = np.diff(_spread(starts, 0, length, len(text)).astype(np.int8), prepend=0, append=0)
            first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
            spans, kept = [], []
            for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                a, b = np.searchsorted(last, begin, "right"), np.searchsorted(first, end)
                own = [(max(x, begin) - begin, min(y, end) - begin) for x, y in zip(first[a:b].tolist(), last[a:b].tolist(), strict=True)]
                edges = [begin, *(begin + x for span in own for x in span), end]
                kept.append(b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": x, "end": y} for x, y in own])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            columns = [pa.array(row["ids"], pa.int64()), pa.array(np.diff(ends, prepend=0)), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "removed", "kept"])

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cut every passage out of whole texts that is covered by strings found elsewhere too.

    Texts count as UTF-8 bytes, NULL as empty. A byte goes if it lies in any string of
    ``length`` bytes (165 at least) that also starts at another place of the corpus, in the same document or
    another; all copies go. Strings never cross documents.

    Sorting all suffixes would take hundreds of times the corpus. Instead, suffixes are named
    by fixed lengths from the places of a difference cover on. Names are dealt into buckets by
    range, and a task sorts one bucket at a time. What ties there settles the long
    repeats between any two alignments, and only the edges of repeated passages are compared
    place by place. A block asks once per distinct name, so frequent passages don't pile up.

    Returns per input row the id, ``n_bytes``, ``removed`` (maximal runs as start and end) and
    ``kept``, the remaining bytes.
    """
    if length < PERIOD + 32:
        raise ValueError(f"passages must have {PERIOD + 32} bytes or more")
    spark = docs.sparkSession
    work_dir(spark)  # sets the checkpoint folder of a local session
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = texts.mapInArrow(partial(_pack_blocks, block_bytes), BLOCK_SCHEMA).repartition(n_tasks, "block").checkpoint()
    n_bytes = blocks.agg(F.sum(F.col("size").cast("long"))).first()[0] or 0
    n_buckets = max(1, n_bytes * len(COVER) // PERIOD // BUCKET_KEYS, min(n_tasks, n_bytes // block_bytes))
    answered = blocks.withColumn("answers", F.lit(None).cast("array<struct<step:int,bucket:int,repeated:binary,led:binary>>"))
    answers = None
    for step in range(len(NAME_BYTES)):
        asked = answered.mapInArrow(_ask(step, length, n_buckets), ASKED_SCHEMA)
        found = stored(asked.groupBy("bucket").applyInArrow(_answer(step), ANSWER_SCHEMA), "answers")
        answers = found if answers is None else answers.union(found)
        by_block = answers.groupBy("block").agg(F.collect_list(F.struct("step", "bucket", "repeated", "led")).alias("answers"))
        answered = blocks.join(by_block, "block", "left")
    schema = "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return answered.mapInArrow(_cut_blocks(length, n_buckets), schema).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated in the corpus, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
