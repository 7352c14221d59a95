"""Packing of tokenized documents into training sequences by multiway differencing."""

from __future__ import annotations

import bisect
import heapq
import zlib
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import whole_text
from tradeloom.llm.tokens import encoder, read_vocabulary
from tradeloom.session import read_table

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def balanced_windows(lengths: list[int], n_windows: int) -> list[list[int]]:
    """Deal items into ``n_windows`` windows of near-equal total length (Karmarkar-Karp).

    Every item starts as a partial partition of its own. The two partial partitions with the
    largest imbalance are merged again and again, the fullest window of one with the emptiest
    window of the other, so that imbalances cancel. Returns the items of each window.
    """
    # A partial partition lists its non-empty windows as (total, members), smallest first;
    # members are nested pairs, flattened at the end.
    order = count()
    heap = [(-n, next(order), [(n, i)]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        if len(one) < len(other):
            one, other = other, one
        # The smallest windows of one side take the largest of the other; the rest stay apart.
        overlap = max(0, len(one) + len(other) - n_windows)
        joined = [(a[0] + b[0], (a[1], b[1])) for a, b in zip(one[:overlap], reversed(other), strict=False)]
        del one[:overlap]
        for window in joined + other[: len(other) - overlap]:
            bisect.insort(one, window, key=_total)
        least = one[0][0] if len(one) == n_windows else 0
        heapq.heappush(heap, (least - one[-1][0], next(order), one))
    windows = [_members(m) for _, m in heap[0][2]] if heap else []
    return windows + [[] for _ in range(n_windows - len(windows))]


def _total(window: tuple[int, int | tuple]) -> int:
    return window[0]


def _members(nested: int | tuple) -> list[int]:
    found, left = [], [nested]
    while left:
        item = left.pop()
        if isinstance(item, tuple):
            left.extend(item)
        else:
            found.append(item)
    return found


def pack_whole(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items uncut into windows of at most ``capacity``.

    The window count starts at the least possible one and rises while differencing leaves a
    window above the capacity. No item may be longer than ``capacity``.
    """
    if lengths and max(lengths) > capacity:
        raise ValueError("an item is longer than a window")
    n_windows = -(-sum(lengths) // capacity)
    while True:
        windows = balanced_windows(lengths, n_windows)
        if all(sum(lengths[i] for i in w) <= capacity for w in windows):
            return [w for w in windows if w]
        n_windows += 1


def pack_cutting(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pack items into the least number of windows, cutting only what balancing leaves over.

    Returns per window its pieces ``(item, start, length)``.
    """
    n_windows = -(-sum(lengths) // capacity)
    packed: list[list[tuple[int, int, int]]] = []
    spare: list[tuple[int, int, int]] = []
    for window in balanced_windows(lengths, n_windows):
        room, pieces = capacity, []
        for item in window:
            fits = min(room, lengths[item])
            if fits:
                pieces.append((item, 0, fits))
            if fits < lengths[item]:
                spare.append((item, fits, lengths[item] - fits))
            room -= fits
        packed.append(pieces)
    for pieces in packed:
        room = capacity - sum(n for *_, n in pieces)
        while room and spare:
            item, start, length = spare.pop()
            fits = min(room, length)
            pieces.append((item, start, fits))
            if fits < length:
                spare.append((item, start + fits, length - fits))
            room -= fits
    return packed


def pack_documents(
    docs: DataFrame,
    vocabulary: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    group_size: int = 1024,
) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    Each document is tokenized whole and closed by ``end_id``; a NULL or empty text is that
    one token. Full stretches of ``capacity`` tokens become sequences of their own. The rests
    of every ``group_size`` documents of a task are balanced over the fewest windows by
    multiway differencing, then levelled by cutting, so that at most ``capacity - 1`` places
    per group stay empty. A task holds the rests of one group only, whatever its input size.

    Returns one row per piece: document, first token and length in the document, CRC-32 of the
    piece's ids, token count of the document, sequence and place in it. Repeated rows are
    packed as often as they occur; a NULL id stays NULL.
    """
    frame = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    return frame.mapInArrow(_packer(vocabulary, capacity, end_id, group_size), PIECE_SCHEMA)


def _packer(
    vocabulary: bytes, capacity: int, end_id: int, group_size: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        sequences = count(TaskContext.get().partitionId() << 33)
        rests: list[tuple[int | None, int, int, bytes]] = []

        def piece(doc_id, start, ids, tokens, sequence, offset):
            return doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, sequence, offset

        def flush() -> Iterator[tuple]:
            for window in pack_cutting([len(ids) // 4 for *_, ids in rests], capacity):
                sequence, offset = next(sequences), 0
                for item, start, length in window:
                    doc_id, before, tokens, ids = rests[item]
                    cut = ids[4 * start : 4 * (start + length)]
                    yield piece(doc_id, before + start, cut, tokens, sequence, offset)
                    offset += length
            rests.clear()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py()).astype("<u4").tobytes() + end
                tokens = len(ids) // 4
                full = tokens - tokens % capacity
                for start in range(0, full, capacity):
                    rows.append(piece(doc_id, start, ids[4 * start : 4 * (start + capacity)], tokens, next(sequences), 0))
                if full < tokens:
                    rests.append((doc_id, full, tokens, ids[4 * full :]))
                if len(rests) >= group_size:
                    rows.extend(flush())
            yield batch_of(rows)
        yield batch_of(list(flush()))

    return pack


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_vocabulary())
