"""Row filters shared by batch and streaming plans.

All bounds are computed once on the driver from the parameters and passed as
timestamp literals, so that the comparison reaches the Parquet scan as a pushed
filter and, on partitioned tables, as a partition filter.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.time import as_utc, floor_instant, parse_interval


CHUNK_METADATA_KEY = "chunk_interval_seconds"


def _partition_bounds(df: DataFrame, col: str, lower: datetime | None, upper: datetime | None) -> DataFrame:
    """Add predicates on ``chunk_start`` implied by bounds on ``timestamp``.

    Only when the DataFrame carries a ``chunk_start`` column tagged with its
    partition interval (see ``gridlake.sources.tables.read_readings``): a row
    with ``timestamp >= t`` lies in a partition starting at or after
    ``floor(t)``, and one with ``timestamp <= t`` in a partition starting at or
    before ``floor(t)``. These become partition filters of the scan.
    """
    if col != "timestamp" or "chunk_start" not in df.columns:
        return df
    seconds = df.schema["chunk_start"].metadata.get(CHUNK_METADATA_KEY)
    if not seconds:
        return df

    def floor_s(t: datetime) -> int:
        e = int((as_utc(t) - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() // 1)
        return e - e % seconds

    if lower is not None:
        df = df.filter(F.col("chunk_start") >= F.lit(floor_s(lower)))
    if upper is not None:
        df = df.filter(F.col("chunk_start") <= F.lit(floor_s(upper)))
    return df


def resolve_as_of(as_of: datetime | str | None) -> datetime:
    """The query clock: the given instant, or now."""
    return as_utc(as_of) if as_of is not None else datetime.now(timezone.utc)


def cutoff(lookback: str, as_of: datetime | str | None = None) -> datetime:
    """``as_of - lookback`` with calendar arithmetic for months."""
    return parse_interval(lookback).before(resolve_as_of(as_of))


def since(df: DataFrame, lookback: str, as_of: datetime | str | None = None, col: str = "timestamp") -> DataFrame:
    """Rows with ``col >= as_of - lookback``; there is deliberately no upper bound."""
    lo = cutoff(lookback, as_of)
    return _partition_bounds(df, col, lo, None).filter(F.col(col) >= F.lit(lo))


def today(df: DataFrame, as_of: datetime | str | None = None, col: str = "timestamp") -> DataFrame:
    """Rows at or after midnight UTC of the clock's day (no upper bound)."""
    midnight = floor_instant(resolve_as_of(as_of), "1 day")
    return _partition_bounds(df, col, midnight, None).filter(F.col(col) >= F.lit(midnight))


def dashboard_range(
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    as_of: datetime | str | None = None,
    default_span: str = "30 days",
) -> tuple[datetime, datetime]:
    """The dashboard's time range; the default is the last 30 days up to the clock."""
    clock = resolve_as_of(as_of)
    end_ts = as_utc(end) if end is not None else clock
    start_ts = as_utc(start) if start is not None else parse_interval(default_span).before(clock)
    return start_ts, end_ts


def between(df: DataFrame, start: datetime | str, end: datetime | str, col: str = "timestamp") -> DataFrame:
    """Rows with ``start <= col <= end``, both ends included."""
    df = _partition_bounds(df, col, as_utc(start), as_utc(end))
    return df.filter(F.col(col).between(F.lit(as_utc(start)), F.lit(as_utc(end))))


def half_open(df: DataFrame, start: datetime | str | None, end: datetime | str | None, col: str = "timestamp") -> DataFrame:
    """Rows with ``start <= col < end``; a None bound is unbounded."""
    last = as_utc(end) - timedelta(microseconds=1) if end is not None else None
    df = _partition_bounds(df, col, as_utc(start) if start is not None else None, last)
    cond: Column | None = None
    if start is not None:
        cond = F.col(col) >= F.lit(as_utc(start))
    if end is not None:
        upper = F.col(col) < F.lit(as_utc(end))
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.filter(cond)


def for_meter(df: DataFrame, meter_id: str | None = None, col: str = "meter_id") -> DataFrame:
    """Exact match on the meter id as stored; None means every meter."""
    return df if meter_id is None else df.filter(F.col(col) == F.lit(meter_id))
