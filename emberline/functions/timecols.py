"""Time bucketing on epoch microseconds.

All buckets are aligned to the Unix epoch in UTC and computed with exact integer
arithmetic, so they do not depend on the session time zone and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def micros(duration: str | int) -> int:
    """Microseconds in a duration such as '5s', '15m', '1h', '1d' (ints pass through)."""
    if isinstance(duration, int):
        return duration
    text = duration.strip().lower()
    unit = text[-1]
    if unit == "s" and text.endswith("ms"):
        return int(float(text[:-2]) * 1000)
    return int(float(text[:-1]) * MICROS[unit])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(c: str | Column) -> Column:
    return F.unix_micros(_col(c))


def bucket_start(c: str | Column, width: str | int) -> Column:
    """Start of the epoch-aligned bucket of ``width`` holding timestamp ``c``."""
    w = micros(width)
    us = epoch_us(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def bucket_end(c: str | Column, width: str | int) -> Column:
    """Exclusive end of the epoch-aligned bucket holding ``c`` (a tumbling window end)."""
    w = micros(width)
    us = epoch_us(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)) + F.lit(w))


def bucket_index(c: str | Column, width: str | int) -> Column:
    """Integer index of the epoch-aligned bucket (floor division of epoch micros)."""
    w = micros(width)
    us = epoch_us(c)
    return ((us - F.pmod(us, F.lit(w))) / F.lit(w)).cast("long")


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(bucket_index(c, "1d").cast("int"))


def utc_hour_of_day(c: str | Column) -> Column:
    return F.pmod(bucket_index(c, "1h"), F.lit(24)).cast("int")


def plus(c: str | Column, duration: str | int) -> Column:
    """Timestamp shifted by a duration, in exact microseconds."""
    return F.timestamp_micros(epoch_us(c) + F.lit(micros(duration)))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (epoch_us(later) - epoch_us(earlier)).cast("double") / F.lit(1e6)


def utc_micros(text: str) -> int:
    """Epoch microseconds of a UTC time written 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    stamp = datetime.fromisoformat(text.strip()).replace(tzinfo=timezone.utc)
    delta = stamp - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(text: str) -> Column:
    """A UTC timestamp literal, independent of the session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(text)))
