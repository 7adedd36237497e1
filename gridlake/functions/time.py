"""Time arithmetic: interval text, epoch-aligned buckets and partition starts.

Buckets and partitions are counted from 1970-01-01 00:00 UTC, so 15-minute,
hourly and daily buckets start on the usual boundaries and weekly partitions
start on Thursdays. Flooring is ``u - pmod(u, w)`` on microseconds since the
epoch, a plain arithmetic expression that stays inside whole-stage codegen and,
unlike ``window()``, keeps NULL timestamps and far-past or future clocks.
"""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}
_UNIT_MONTHS = {"month": 1, "year": 12}
_PART = re.compile(r"\s*(\d+)\s*([a-z]+?)s?\s*(?:,|$)")


@dataclass(frozen=True)
class Interval:
    """A span of calendar months plus a fixed number of microseconds."""

    months: int = 0
    micros: int = 0

    @property
    def is_fixed(self) -> bool:
        return self.months == 0

    def timedelta(self) -> timedelta:
        if not self.is_fixed:
            raise ValueError("a calendar-month interval has no fixed length")
        return timedelta(microseconds=self.micros)

    def before(self, instant: datetime) -> datetime:
        """``instant - self`` with month arithmetic clamped to the month end."""
        instant = as_utc(instant)
        if self.months:
            total = instant.year * 12 + (instant.month - 1) - self.months
            year, month = divmod(total, 12)
            day = min(instant.day, calendar.monthrange(year, month + 1)[1])
            instant = instant.replace(year=year, month=month + 1, day=day)
        return instant - timedelta(microseconds=self.micros)

    def after(self, instant: datetime) -> datetime:
        """``instant + self`` for fixed intervals."""
        return as_utc(instant) + self.timedelta()


def parse_interval(text: str | Interval) -> Interval:
    """Parse ``'15 minutes'``, ``'1 hour'``, ``'1 week'``, ``'12 months'`` and the like."""
    if isinstance(text, Interval):
        return text
    s = text.strip().lower()
    months = micros = 0
    pos = 0
    for m in _PART.finditer(s):
        if m.start() != pos:
            break
        pos = m.end()
        n, unit = int(m.group(1)), m.group(2)
        if unit in _UNIT_MICROS:
            micros += n * _UNIT_MICROS[unit]
        elif unit in _UNIT_MONTHS:
            months += n * _UNIT_MONTHS[unit]
        else:
            raise ValueError(f"unknown interval unit in {text!r}")
    if pos != len(s) or (months == 0 and micros == 0):
        raise ValueError(f"cannot parse interval {text!r}")
    return Interval(months, micros)


def as_utc(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime; naive input and ISO text are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def _width_micros(width: str | Interval) -> int:
    iv = parse_interval(width)
    if not iv.is_fixed:
        raise ValueError("bucket widths must have a fixed length")
    return iv.micros


def floor_ts(ts: Column | str, width: str | Interval, origin_micros: int = 0) -> Column:
    """Floor a timestamp to a multiple of ``width`` counted from ``origin``."""
    w = _width_micros(width)
    u = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) - F.lit(origin_micros)
    return F.timestamp_micros(u - F.pmod(u, F.lit(w)) + F.lit(origin_micros))


def time_bucket(width: str | Interval, ts: Column | str) -> Column:
    """Start of the epoch-aligned bucket of ``width`` that holds ``ts``.

    Calendar widths (months, years) use ``date_trunc``; fixed widths use
    :func:`floor_ts`.
    """
    iv = parse_interval(width)
    col = F.col(ts) if isinstance(ts, str) else ts
    if iv.is_fixed:
        return floor_ts(col, iv)
    if iv.months == 1:
        return F.date_trunc("month", col)
    if iv.months == 12:
        return F.date_trunc("year", col)
    raise ValueError(f"unsupported calendar bucket {width!r}")


def chunk_start(ts: Column | str, interval: str | Interval) -> Column:
    """Partition start as epoch seconds (a ``long``), the partition directory value."""
    w = _width_micros(interval)
    u = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor((u - F.pmod(u, F.lit(w))) / F.lit(1_000_000)).cast("long")


def epoch_seconds_to_ts(col: Column | str) -> Column:
    """Turn a stored partition value back into a timestamp."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def floor_instant(instant: datetime, width: str | Interval) -> datetime:
    """Python-side twin of :func:`floor_ts` for parameters (window edges)."""
    w = _width_micros(width)
    u = _micros(as_utc(instant))
    return _from_micros(u - (u % w))


def ceil_instant(instant: datetime, width: str | Interval) -> datetime:
    """Smallest epoch-aligned boundary at or after ``instant``."""
    w = _width_micros(width)
    u = _micros(as_utc(instant))
    return _from_micros(-((-u) // w) * w)


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(instant: datetime) -> int:
    d = instant - _EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def _from_micros(u: int) -> datetime:
    return _EPOCH + timedelta(microseconds=u)


def epoch_seconds(instant: datetime) -> int:
    """Whole seconds since the epoch of a UTC instant (floored)."""
    return _micros(as_utc(instant)) // 1_000_000
