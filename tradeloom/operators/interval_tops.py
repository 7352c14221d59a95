"""The largest rows of every day, for rows that last for many days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.windows import top_n_per_group

#: Blocks of up to 2^21 days; longer than the range of dates.
LEVELS = 22


def block_lists(df: DataFrame, by: Sequence[str], first: str, end: str, order: Sequence, n: int) -> DataFrame:
    """The best ``n`` rows in ``order`` for blocks of days: 1, 2, 4 and so on days long, each at a multiple of its length.

    A row lasts from day ``first`` until before day ``end``, and is listed in the fewest blocks that together make
    up these days: at most two of each length, however long it lasts. Adds ``level`` and ``block``.
    """
    lo, hi = F.unix_date(first), F.unix_date(end)
    blocks = []
    for level in range(LEVELS):
        left, right = F.ceil(lo / (1 << level)), F.floor(hi / (1 << level))
        for odd, block in ((left, left), (right, right - 1)):
            taken = (left < right) & (F.pmod(odd, F.lit(2)) == 1)
            blocks.append(F.when(taken, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    listed = df.select("*", F.inline(F.filter(F.array(*blocks), lambda b: b.isNotNull())))
    return best_of_blocks(listed, by, order, n)


def best_of_blocks(lists: DataFrame, by: Sequence[str], order: Sequence, n: int) -> DataFrame:
    """The best ``n`` rows of every block in ``lists``, such as stored lists together with those of new rows.

    Since a row's last day is part of its blocks, nothing has to be taken out when it ends, and no list
    ever has to be filled up again from all rows.
    """
    return top_n_per_group(lists, [*by, "level", "block"], order, n, "_place").drop("_place")


def daily_top(lists: DataFrame, by: Sequence[str], order: Sequence, n: int, day: str = "day", out: str = "position") -> DataFrame:
    """The best ``n`` rows of every day, from the ``n`` best of each block that the day lies in."""
    length = F.pow(F.lit(2), "level").cast("long")
    start = F.col("block") * length
    days = lists.select("*", F.explode(F.sequence(start, start + length - 1)).alias("_day"))
    dated = days.withColumn(day, F.date_from_unix_date(F.col("_day").cast("int"))).drop("_day", "level", "block")
    return top_n_per_group(dated, [day, *by], order, n, out)
