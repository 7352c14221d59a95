"""Reproducible random draws as column expressions.

A draw is a 64-bit xxhash of ``(seed, tag, key...)``, so its value depends only on the
seed, the purpose of the draw and the row's key -- never on the task count, the row
order or which executor runs it. Each use of a draw has its own ``tag`` so that draws
are independent. The expressions are native and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52
_SCALE = float(1 << _BITS)


def _keys(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def draw_bits(seed: int, tag: str, *keys) -> Column:
    """A non-negative 52-bit integer draw (BIGINT) for the given seed, tag and key columns."""
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(tag), *_keys(keys))
    return F.shiftrightunsigned(h, 64 - _BITS)


def draw_unit(seed: int, tag: str, *keys) -> Column:
    """A uniform DOUBLE in [0, 1)."""
    return draw_bits(seed, tag, *keys) / F.lit(_SCALE)


def draw_int(seed: int, tag: str, lo: int, hi: int, *keys) -> Column:
    """A uniform BIGINT in ``lo .. hi``, both ends included."""
    span = int(hi) - int(lo) + 1
    if span <= 0:
        raise ValueError("hi must not be below lo")
    return F.lit(int(lo)).cast("bigint") + F.pmod(draw_bits(seed, tag, *keys), F.lit(span).cast("bigint"))


def draw_index(seed: int, tag: str, n: int, *keys) -> Column:
    """A uniform 1-based INT index into a list of ``n`` values, for ``element_at``."""
    return draw_int(seed, tag, 1, n, *keys).cast("int")
