"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import numbered, stored, whole_text
from tradeloom.operators.components import connected_components
from tradeloom.session import read_table

SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def simhash(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole text over its word shingles, repeats included.

    A-Z are lower-cased and words are cut at ASCII white space. A text with fewer words than a
    shingle counts as one shingle; one without words has fingerprint 0. A bit is set when it is
    set in over half the shingles' XXH64 hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    starts = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*starts, strict=False))
    total, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, 50_000), repeat(SEED)), "<u8")):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found.view(np.int64))], names=["_id", "_row", "_print"]
            )

    return run


def _parts(bits: int, n: int) -> list[tuple[int, int]]:
    """``n`` near-equal parts of a segment as (first bit, mask)."""
    edges = [bits * i // n for i in range(n + 1)]
    return [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]


def _chain_keys(value: Column, distance: int) -> Column:
    """Keys of which two fingerprints within ``distance`` bits share at least one.

    The four segments form a ring. If all segments together differ in at most d bits, some
    start has every chain of n segments from there within n * d / 4 bits. So its first segment
    differs in at most d // 4 bits; with d of 3 or less it is equal. The chains of two and
    three segments leave at most d // 2 and 3 * d // 4 differences behind it, so that one of so
    many parts plus one in the second, and one in the third segment, is equal as well.
    """
    keys = []
    for start in range(SEGMENTS):
        segments = [SEGMENT_BITS * ((start + n) % SEGMENTS) for n in range(3)]
        first = F.shiftrightunsigned(value, segments[0]).bitwiseAND((1 << SEGMENT_BITS) - 1)
        for i, (a, a_mask) in enumerate(_parts(SEGMENT_BITS, 2 * distance // 4 + 1)):
            for j, (b, b_mask) in enumerate(_parts(SEGMENT_BITS, 3 * distance // 4 + 1)):
                second = F.shiftrightunsigned(value, segments[1] + a).bitwiseAND(a_mask)
                third = F.shiftrightunsigned(value, segments[2] + b).bitwiseAND(b_mask)
                kind = (start * 4 + i) * 4 + j
                keys.append(
                    F.shiftleft(F.lit(kind).cast("long"), 48) + F.shiftleft(first, 32) + F.shiftleft(second, 16) + third
                )
    return F.array(*keys)


def _within_chains(a: Column, b: Column, distance: int) -> Column:
    """True where some start keeps every chain of segments within its share of ``distance``."""
    differing = a.bitwiseXOR(b)
    starts = F.lit(False)
    for start in range(SEGMENTS):
        chain, mask = F.lit(True), 0
        for n in range(1, SEGMENTS):
            mask |= ((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * ((start + n - 1) % SEGMENTS))
            signed = mask - (1 << 64) if mask >> 63 else mask
            chain = chain & (F.bit_count(differing.bitwiseAND(F.lit(signed).cast("long"))) <= n * distance // SEGMENTS)
        starts = starts | chain
    return starts


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct fingerprints in ``print`` at most ``distance`` bits apart.

    Fingerprints meet where they share a chain key; the chain budgets prune those candidates
    before the distance over all bits is checked. ``distance`` is 3 at most.
    """
    if not 0 <= distance < SEGMENTS:
        raise ValueError("the distance must be 0 to 3 bits")
    keyed = prints.select(F.col("print"), F.explode(_chain_keys(F.col("print"), distance)).alias("key"))
    a, b = keyed.select("key", F.col("print").alias("a")), keyed.select("key", F.col("print").alias("b"))
    close = _within_chains(F.col("a"), F.col("b"), distance) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    )
    return a.join(b, "key").where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
    shingle_words: int = 3,
    distance: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Documents with equal fingerprints are one node of the graph, however many there are; only
    distinct fingerprints are compared. NULL texts count as empty, and texts without words are
    near copies of each other.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (the smallest id in the group; NULL if none has one) and ``group_print``,
    which is unique per group, and ``row_col`` if given.
    """
    row = F.col(row_col) if row_col else F.lit(0)
    texts = docs.select(F.col(id_col).alias("_id"), row.cast("long").alias("_row"), whole_text(text_col).alias("_text"))
    schema = texts.drop("_text").schema.add("_print", "long")
    rows = stored(texts.mapInArrow(_fingerprints(shingle_words), schema), "fingerprints")
    nodes = rows.groupBy(F.col("_print").alias("print")).agg(F.min("_id").alias("least_id"))
    linked = connected_components(near_links(nodes.select("print"), distance))
    grouped = nodes.join(linked, nodes["print"] == linked["node"], "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("group_print")
    )
    least = grouped.groupBy("group_print").agg(F.min("least_id").alias("component_id"))
    groups = grouped.select(F.col("print").alias("_print"), "group_print").join(least, "group_print")
    return rows.join(groups, "_print").select(
        F.col("_id").alias(id_col),
        F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_print",
        *([F.col("_row").alias(row_col)] if row_col else []),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id left of each group of near copies."""
    rows, row = numbered(docs, "documents")
    order = F.struct(F.isnull(id_col).alias("unnamed"), F.col(id_col), F.col(row).alias("row"))
    groups = near_copies(rows, id_col, text_col, row).groupBy("group_print").agg(F.min(order).alias("keep"))
    kept = groups.select(F.col("keep.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(read_table(spark, tables_dir, "documents"))
