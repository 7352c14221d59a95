"""Column generators for synthetic contract data.

Each ``with_*`` function adds one column ``out`` to a DataFrame of any size, drawn from
the row's ``key`` column and a ``seed``. There is no Python UDF: every value is a native
expression over hash draws (see ``draws``) or is looked up by one, so the same seed and key
give the same value for any partitioning. Each draw's tag starts with ``out`` so that two
columns made with the same seed are independent.
"""

from __future__ import annotations

import datetime as dt
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.draws import draw_index, draw_int, draw_unit
from tradeloom.functions.timecols import utc_timestamp

LOWERCASE = string.ascii_lowercase


def _key(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def _as_date(anchor) -> dt.date:
    if isinstance(anchor, dt.datetime):
        return anchor.date()
    if isinstance(anchor, dt.date):
        return anchor
    return dt.date.fromisoformat(str(anchor))


def unique_id_expr(key, seed: int, tag: str = "id") -> Column:
    """36-character lower-case hex text in the 8-4-4-4-12 layout of a UUID.

    The first three groups come from a hash draw; the last two spell the key's 64 bits,
    so distinct keys always give distinct ids, whatever the seed or call.
    """
    h = F.lpad(F.lower(F.hex(F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(tag), _key(key)))), 16, "0")
    k = F.lpad(F.lower(F.hex(_key(key).cast("bigint"))), 16, "0")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(k, 1, 4),
        F.substring(k, 5, 12),
    )


def with_unique_id(df: DataFrame, out: str, key, seed: int) -> DataFrame:
    """Add a unique id in UUID text layout."""
    return df.withColumn(out, unique_id_expr(key, seed, f"{out}:id"))


def sparse_key_expr(key, seed: int, tag: str, prefix: str, lo: int, hi: int, blank_rate: float) -> Column:
    """``prefix`` + a uniform integer in ``lo..hi``, or '' for a ``blank_rate`` share of keys."""
    blank = draw_unit(seed, f"{tag}:blank", _key(key)) < F.lit(float(blank_rate))
    number = draw_int(seed, f"{tag}:number", lo, hi, _key(key))
    return F.when(blank, F.lit("")).otherwise(F.concat(F.lit(prefix), number.cast("string")))


def with_sparse_key(
    df: DataFrame,
    out: str,
    key,
    seed: int,
    prefix: str = "trade_",
    lo: int = 100_000,
    hi: int = 10_000_000,
    blank_rate: float = 0.4,
) -> DataFrame:
    """Add ``prefix`` + a uniform integer in ``lo..hi``, or '' for a ``blank_rate`` share of rows."""
    return df.withColumn(out, sparse_key_expr(key, seed, out, prefix, lo, hi, blank_rate))


def random_string_expr(key, seed: int, tag: str, length: int = 4, alphabet: str = LOWERCASE) -> Column:
    """A ``length``-character token, each character uniform over ``alphabet``."""
    n = len(alphabet)
    chars = [
        F.substring(F.lit(alphabet), draw_index(seed, f"{tag}:char{i}", n, _key(key)), 1) for i in range(length)
    ]
    return F.concat(*chars)


def with_random_string(
    df: DataFrame, out: str, key, seed: int, length: int = 4, alphabet: str = LOWERCASE
) -> DataFrame:
    """Add a fixed-length token, each character uniform over ``alphabet``."""
    return df.withColumn(out, random_string_expr(key, seed, out, length, alphabet))


@dataclass(frozen=True)
class Choices:
    """A table of values to draw from: ``slot`` 1 to ``size`` and the values' columns."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, values: DataFrame) -> Choices:
        """Number the distinct rows of ``values`` in the order of their columns."""
        rows = values.distinct()
        size = rows.count()
        if not size:
            raise ValueError("there is no value to draw from")
        order = Window.orderBy(*values.columns)
        return cls(rows.select(F.row_number().over(order).alias("slot"), *values.columns), size)


def pick(df: DataFrame, out: str, key, seed: int, tag: str, choices: Choices, where: Column | None = None) -> DataFrame:
    """Add a struct ``out``: a row of ``choices``, each equally likely; NULL where ``where`` is false.

    The drawn slot is joined to the table of choices. Spark broadcasts that table while it is small
    and shuffles by slot otherwise, so it may have any size.
    """
    slot = draw_index(seed, tag, choices.size, _key(key))
    at = f"__{out}_slot"
    values = [c for c in choices.table.columns if c != "slot"]
    table = choices.table.select(F.col("slot").alias(at), F.struct(*values).alias(out))
    return df.withColumn(at, slot if where is None else F.when(where, slot)).join(table, at, "left").drop(at)


def with_choice(df: DataFrame, out: str, key, seed: int, choices: Choices) -> DataFrame:
    """Add a value drawn uniformly from the one value column of ``choices``."""
    (value,) = [c for c in choices.table.columns if c != "slot"]
    return pick(df, out, key, seed, f"{out}:choice", choices).withColumn(out, F.col(out)[value])


def weighted_choices(values: DataFrame, value: str = "value", weight: str = "weight") -> Choices:
    """Values to draw by weight with a single join.

    The weights, laid end to end, are cut into as many equal cells as there are values. A value
    has one row per cell that it reaches into, with its ``low`` and ``high`` end in units of a
    cell; so there are fewer than two rows per value.
    """
    rows = values.where(F.col(weight) > 0).groupBy(value).agg(F.sum(weight).alias("_weight"))
    size, total = rows.agg(F.count(F.lit(1)), F.sum("_weight")).first()
    if not size:
        raise ValueError("weights must add up to more than zero")
    upto = F.sum("_weight").over(Window.orderBy(value)) / F.lit(total) * size
    last = F.row_number().over(Window.orderBy(value)) == size
    ends = rows.select(value, upto.alias("_upto"), last.alias("_last"))
    ends = ends.withColumn("high", F.when(F.col("_last"), float(size)).otherwise(F.col("_upto"))).withColumn(
        "low", F.coalesce(F.lag("high").over(Window.orderBy(value)), F.lit(0.0))
    )
    cells = F.sequence(F.floor("low"), F.greatest(F.floor("low"), F.ceil("high") - 1))
    cut = ends.select(F.explode(cells).alias("_cell"), F.col(value).alias("value"), "low", "high")
    return Choices(cut.select((F.col("_cell") + 1).cast("int").alias("slot"), "value", "low", "high"), size)


def with_weighted_choice(df: DataFrame, out: str, key, seed: int, choices: Choices) -> DataFrame:
    """Add a value drawn in proportion to its weight from ``weighted_choices``."""
    at, point = f"__{out}_slot", f"__{out}_point"
    drawn = df.withColumn(point, draw_unit(seed, f"{out}:weighted", _key(key)) * choices.size)
    table = choices.table.select(F.col("slot").alias(at), F.col("value").alias(out), "low", "high")
    inside = (drawn[point] >= table["low"]) & (drawn[point] < table["high"])
    cell = (F.floor(drawn[point]) + 1).cast("int")
    return drawn.join(table, (cell == table[at]) & inside).drop(at, point, "low", "high")


def amount_expr(key, seed: int, tag: str, lo: int = 0, hi: int = 100_000_000, dtype: str = "float") -> Column:
    """A uniform whole number in ``lo..hi`` plus a uniform fraction, cast to ``dtype``."""
    whole = draw_int(seed, f"{tag}:whole", lo, hi, _key(key)).cast("double")
    fraction = draw_unit(seed, f"{tag}:fraction", _key(key))
    return (whole + fraction).cast(dtype)


def with_amount(
    df: DataFrame, out: str, key, seed: int, lo: int = 0, hi: int = 100_000_000, dtype: str = "float"
) -> DataFrame:
    """Add a uniform whole number in ``lo..hi`` plus a uniform fraction, cast to ``dtype``."""
    return df.withColumn(out, amount_expr(key, seed, out, lo, hi, dtype))


def random_date_expr(key, seed: int, tag: str, anchor, before: int = 100, after: int = 100) -> Column:
    """A date uniform over ``anchor - before .. anchor + after - 1``."""
    offset = draw_int(seed, f"{tag}:day", -int(before), int(after) - 1, _key(key)).cast("int")
    return F.date_add(F.lit(_as_date(anchor)), offset)


def with_random_date(df: DataFrame, out: str, key, seed: int, anchor, before: int = 100, after: int = 100) -> DataFrame:
    """Add a date uniform over ``anchor - before .. anchor + after - 1``."""
    return df.withColumn(out, random_date_expr(key, seed, out, anchor, before, after))


def business_timestamp_expr(
    key, seed: int, tag: str, anchor, before: int = 100, after: int = 100, start_hour: int = 8, hours: int = 8
) -> Column:
    """A UTC timestamp: a uniform day around ``anchor`` and a uniform whole second in office hours."""
    day = random_date_expr(key, seed, tag, anchor, before, after)
    second = draw_int(seed, f"{tag}:second", start_hour * 3600, (start_hour + hours) * 3600 - 1, _key(key))
    return utc_timestamp(day, second)


def with_business_timestamp(
    df: DataFrame,
    out: str,
    key,
    seed: int,
    anchor,
    before: int = 100,
    after: int = 100,
    start_hour: int = 8,
    hours: int = 8,
) -> DataFrame:
    """Add a UTC timestamp: a uniform day around ``anchor`` and a uniform whole second in office hours."""
    return df.withColumn(out, business_timestamp_expr(key, seed, out, anchor, before, after, start_hour, hours))


def with_entity(
    df: DataFrame,
    out: str,
    key,
    seed: int,
    pool: Choices,
    sectors: Choices,
    jurisdictions: Choices,
    tail_rate: float = 0.3,
    tail_length: int = 4,
) -> DataFrame:
    """Add columns ``out``, ``out_sector`` and ``out_jurisdiction`` for an entity.

    It is one of the ``pool`` (name, sector, jurisdiction) with its fixed attributes or, for a
    ``tail_rate`` share of rows, a random name with attributes drawn per row.
    """
    tail, pooled = f"__{out}_tail", f"__{out}_pooled"
    sector, jurisdiction = f"{out}_sector", f"{out}_jurisdiction"
    is_tail = F.col(tail)
    drawn = df.withColumn(tail, draw_unit(seed, f"{out}:tail", _key(key)) < F.lit(float(tail_rate)))
    drawn = pick(drawn, pooled, key, seed, f"{out}:pooled", pool, ~is_tail)
    drawn = pick(drawn, sector, key, seed, f"{out}:sector", sectors, is_tail)
    drawn = pick(drawn, jurisdiction, key, seed, f"{out}:jurisdiction", jurisdictions, is_tail)
    name = random_string_expr(key, seed, f"{out}:name", tail_length)
    return drawn.withColumns(
        {
            out: F.when(is_tail, name).otherwise(F.col(f"{pooled}.name")),
            sector: F.when(is_tail, F.col(f"{sector}.value")).otherwise(F.col(f"{pooled}.sector")),
            jurisdiction: F.when(is_tail, F.col(f"{jurisdiction}.value")).otherwise(F.col(f"{pooled}.jurisdiction")),
        }
    ).drop(tail, pooled)


def entity_pool(names: DataFrame, name: str, seed: int, sectors: Choices, jurisdictions: Choices) -> DataFrame:
    """Give each named entity a sector and a jurisdiction drawn from its name and the seed.

    The draw depends only on (seed, name), so a name keeps its attributes across batches,
    calls and task counts; different seeds draw independently.
    """
    drawn = pick(names, "_sector", name, seed, "pool:sector", sectors)
    drawn = pick(drawn, "_jurisdiction", name, seed, "pool:jurisdiction", jurisdictions)
    return drawn.select(
        F.col(name).alias("name"),
        F.col("_sector.value").alias("sector"),
        F.col("_jurisdiction.value").alias("jurisdiction"),
    )
