"""Time helpers that read UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_micros_of_day(ts) -> Column:
    """Microseconds since UTC midnight of a TIMESTAMP."""
    return F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_DAY))


def utc_timestamp(day, seconds_of_day) -> Column:
    """The TIMESTAMP at ``seconds_of_day`` after UTC midnight of DATE ``day``."""
    days = F.unix_date(_c(day)).cast("bigint")
    return F.timestamp_micros((days * F.lit(86_400) + _c(seconds_of_day)) * F.lit(MICROS_PER_SECOND))


def seconds_between(earlier, later) -> Column:
    """Seconds, with fractions, from one TIMESTAMP to another."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_SECOND))


def local_micros(ts_ntz) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, read as written (no time zone)."""
    c = _c(ts_ntz)
    days = F.unix_date(F.to_date(c)).cast("bigint")
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    fraction = (F.date_part(F.lit("SECOND"), c) * F.lit(MICROS_PER_SECOND)).cast("bigint")
    return days * F.lit(MICROS_PER_DAY) + seconds.cast("bigint") * F.lit(MICROS_PER_SECOND) + fraction
