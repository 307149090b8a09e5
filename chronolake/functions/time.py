"""Time arithmetic on UTC instants, independent of the session time zone.

Buckets are computed on epoch microseconds, so a one-hour or one-minute
bucket is the same whatever ``spark.sql.session.timeZone`` says, and instants
before 1970 floor correctly (``pmod`` is never negative).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_timestamp(value) -> dt.datetime:
    """Parse an instant given as text or datetime; naive values are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def to_micros(value) -> int:
    """Epoch microseconds of an instant (text, datetime or int micros)."""
    if isinstance(value, int):
        return value
    delta = as_timestamp(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds


def width_micros(width) -> int:
    """Width given as seconds (int/float) or a timedelta, in microseconds."""
    if isinstance(width, dt.timedelta):
        return width.days * 86_400 * MICROS + width.seconds * MICROS + width.microseconds
    return int(round(float(width) * MICROS))


def ts_lit(value) -> Column:
    """Timestamp literal for an instant; folds to a constant in the plan."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def epoch_micros(col: str | Column) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def epoch_seconds(col: str | Column) -> Column:
    """Epoch seconds of a timestamp, fractions kept, as a double."""
    return epoch_micros(col) / F.lit(float(MICROS))


def floor_time(col: str | Column, width, origin_micros: int = 0) -> Column:
    """Start of the fixed-width bucket holding each instant (``time_bucket``)."""
    w = width_micros(width)
    u = epoch_micros(col)
    return F.timestamp_micros(u - F.pmod(u - F.lit(origin_micros), F.lit(w)))


def ceil_time(col: str | Column, width, origin_micros: int = 0) -> Column:
    """Smallest bucket boundary at or after each instant."""
    w = width_micros(width)
    u = epoch_micros(col)
    rem = F.pmod(u - F.lit(origin_micros), F.lit(w))
    return F.timestamp_micros(F.when(rem == 0, u).otherwise(u - rem + F.lit(w)))


def floor_micros(value, width, origin_micros: int = 0) -> int:
    """Driver-side floor of one instant, for building literal bounds."""
    u, w = to_micros(value), width_micros(width)
    return u - (u - origin_micros) % w


def ceil_micros(value, width, origin_micros: int = 0) -> int:
    u, w = to_micros(value), width_micros(width)
    rem = (u - origin_micros) % w
    return u if rem == 0 else u - rem + w


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_micros(col) / F.lit(86_400 * MICROS)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in seconds as a double, fractions kept."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS))


def trailing(df: DataFrame, col: str, width, as_of=None) -> DataFrame:
    """Rows whose ``col`` is strictly after ``as_of - width``; no upper bound.

    Without ``as_of`` the window ends when the query runs.
    """
    if as_of is None:
        start = F.timestamp_micros(F.unix_micros(F.current_timestamp()) - width_micros(width))
    else:
        start = ts_lit(to_micros(as_of) - width_micros(width))
    return df.where(F.col(col) > start)


def time_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with ``start <= col <= end`` (a dashboard range, both ends inclusive)."""
    return df.where((F.col(col) >= ts_lit(start)) & (F.col(col) <= ts_lit(end)))
