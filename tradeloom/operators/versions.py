"""Differences between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(seed: int, columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row that tells NULL from an empty text, and one column's value from another's."""
    return F.xxhash64(F.lit(seed), *(part for c in columns for part in (F.col(c).isNull(), F.col(c))))


def only_differing_ranges(old: DataFrame, new: DataFrame, key: str, range_bits: int = 16) -> tuple[DataFrame, DataFrame]:
    """The rows of both versions in ranges of hashed keys where the versions differ.

    Each range is summed up in two digests. Only digests are shuffled, so of versions with few differences
    hardly any row moves later on. The list of ranges has a fixed greatest length and is sent to every task;
    where most ranges differ, it costs the rows no shuffle of their own. Each version must have one row per
    key. Equal ranges go unseen only if 128 bits of digests collide.
    """
    columns = old.columns

    def range_of(column: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - range_bits)

    both = old.select(*columns).unionByName(new.select(*columns))
    digests = both.groupBy(range_of(F.col(key)).alias("_range")).agg(
        F.bit_xor(_digest(1, columns)).alias("_one"), F.bit_xor(_digest(2, columns)).alias("_two")
    )
    differing = F.broadcast(digests.where("_one <> 0 OR _two <> 0").select("_range"))
    old, new = (v.join(differing, range_of(v[key]) == F.col("_range"), "left_semi") for v in (old, new))
    return old, new


def compare_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Every difference between two versions with the same columns and one row per ``key``.

    Returns the key, ``change``, ``column_name``, ``old_value`` and ``new_value``: a row per column that
    ``changed``, and one without column and values per key that was ``added`` or ``removed``. NULL equals NULL
    but no text. Values of other types are compared and given as text.
    """
    columns = [c for c in old.columns if c != key]
    before, after = only_differing_ranges(old, new, key)
    paired = before.select(key, F.struct(*columns).alias("_old")).join(after.select(key, F.struct(*columns).alias("_new")), key, "full")

    def difference(change: str, column: str | None = None) -> Column:
        none = F.lit(None).cast("string")
        values = [F.col(f"{side}.{column}").cast("string") if column else none for side in ("_old", "_new")]
        return F.struct(F.lit(change).alias("change"), F.lit(column).cast("string").alias("column_name"),
                        values[0].alias("old_value"), values[1].alias("new_value"))

    changed = F.filter(F.array(*(difference("changed", c) for c in columns)), lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))
    found = F.when(F.col("_old").isNull(), F.array(difference("added"))).when(
        F.col("_new").isNull(), F.array(difference("removed"))).otherwise(changed)
    return paired.select(key, F.inline(found))
