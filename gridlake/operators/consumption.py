"""Consumption queries: the four baseline queries and the dashboard panels.

Every query is a filter, a grouping on low-cardinality keys and a final sort,
so the physical plan is a pruned Parquet scan, a partial (map-side) hash
aggregate, one shuffle of partial results and a final aggregate. Grouping keys
are time buckets (and meter or region), so even a meter that sends a third of
all readings spreads over many groups and the partial aggregate collapses its
rows before the shuffle.

Means, maxima and sums ignore NULL measures; a group whose measure is all NULL
yields NULL. Each function's equivalent DuckDB SQL, which the tests compare against, sits beside it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.text import region
from gridlake.functions.time import time_bucket
from gridlake.operators.filters import between, dashboard_range, for_meter, since, today

AS_OF_SQL = "TIMESTAMPTZ '2027-01-04 21:07:00+00'"


def bucket_sql(width_us: int, col: str = '"timestamp"') -> str:
    return f"to_timestamp((epoch_us({col}) - (((epoch_us({col}) % {width_us}) + {width_us}) % {width_us})) / 1000000)"


def _month_sql(col: str = '"timestamp"') -> str:
    return f"(date_trunc('month', {col} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


BUCKET_15M_SQL = bucket_sql(900_000_000)
BUCKET_1H_SQL = bucket_sql(3_600_000_000)
BUCKET_1D_SQL = bucket_sql(86_400_000_000)
MONTH_SQL = _month_sql()


def hourly_power_today(r: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Q1: mean power across all meters per hour since midnight UTC of the clock's day."""
    return (
        today(r, as_of)
        .groupBy(time_bucket("1 hour", "timestamp").alias("hour"))
        .agg(F.avg("power").alias("avg_power"))
        .orderBy("hour")
    )


HOURLY_POWER_TODAY_SQL = f"""
SELECT {BUCKET_1H_SQL} AS hour, avg(power) AS avg_power
FROM energy_readings
WHERE "timestamp" >= (date_trunc('day', {AS_OF_SQL} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')
GROUP BY 1 ORDER BY 1
"""


def peak_periods(
    r: DataFrame,
    as_of: datetime | str | None = None,
    lookback: str = "7 days",
    width: str = "15 minutes",
    k: int = 10,
) -> DataFrame:
    """Q2: the k periods of the lookback with the highest mean power.

    A period whose power is all NULL ranks first, as NULL sorts above numbers
    under a descending order. ``orderBy`` followed by ``limit`` plans as a
    single top-k (``TakeOrderedAndProject``): each task keeps k rows.
    """
    return (
        since(r, lookback, as_of)
        .groupBy(time_bucket(width, "timestamp").alias("period"))
        .agg(F.avg("power").alias("avg_power"))
        .orderBy(F.desc_nulls_first("avg_power"), F.asc("period"))
        .limit(k)
    )


PEAK_PERIODS_SQL = f"""
SELECT {BUCKET_15M_SQL} AS period, avg(power) AS avg_power
FROM energy_readings
WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY 1 ORDER BY avg_power DESC NULLS FIRST, period LIMIT 10
"""


def monthly_energy_by_meter(r: DataFrame) -> DataFrame:
    """Q3: total energy per meter per UTC calendar month over all history."""
    return (
        r.groupBy("meter_id", time_bucket("1 month", "timestamp").alias("month"))
        .agg(F.sum("energy").alias("total_energy"))
        .orderBy(F.asc("month"), F.desc_nulls_first("total_energy"), F.asc("meter_id"))
    )


MONTHLY_ENERGY_BY_METER_SQL = f"""
SELECT meter_id, {MONTH_SQL} AS month, sum(energy) AS total_energy
FROM energy_readings GROUP BY 1, 2 ORDER BY month, total_energy DESC NULLS FIRST, meter_id
"""


def power_summary(r: DataFrame) -> DataFrame:
    """Q4: one row with the reading count and the mean, maximum and minimum power."""
    return r.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
        F.min("power").alias("min_power"),
    )


POWER_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, avg(power) AS avg_power, max(power) AS max_power, min(power) AS min_power
FROM energy_readings
"""


def daily_energy(r: DataFrame, as_of: datetime | str | None = None, lookback: str = "2 days") -> DataFrame:
    """Today versus yesterday: total energy per UTC day since ``as_of - lookback``.

    The window rolls, so there are usually three days and the first is partial.
    """
    return (
        since(r, lookback, as_of)
        .groupBy(F.to_date(F.date_trunc("day", "timestamp")).alias("time"))
        .agg(F.sum("energy").alias("total_energy"))
        .orderBy("time")
    )


DAILY_ENERGY_SQL = f"""
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS time, sum(energy) AS total_energy
FROM energy_readings WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 2 DAY
GROUP BY 1 ORDER BY 1
"""


def daily_energy_range(r: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Dashboard form: ``(time, value)`` per UTC day within the closed range."""
    lo, hi = dashboard_range(start, end, as_of)
    return (
        between(r, lo, hi)
        .groupBy(F.date_trunc("day", "timestamp").alias("time"))
        .agg(F.sum("energy").alias("value"))
        .orderBy("time")
    )


DASHBOARD_RANGE_SQL = f'"timestamp" BETWEEN {AS_OF_SQL} - INTERVAL 30 DAY AND {AS_OF_SQL}'

DAILY_ENERGY_RANGE_SQL = f"""
SELECT {BUCKET_1D_SQL} AS time, sum(energy) AS value
FROM energy_readings WHERE {DASHBOARD_RANGE_SQL} GROUP BY 1 ORDER BY 1
"""


def daily_power_trend(r: DataFrame, as_of=None, lookback: str = "28 days") -> DataFrame:
    """Weekly trend panel: mean power per epoch-aligned day since ``as_of - lookback``."""
    return (
        since(r, lookback, as_of)
        .groupBy(time_bucket("1 day", "timestamp").alias("time"))
        .agg(F.avg("power").alias("avg_power"))
        .orderBy("time")
    )


DAILY_POWER_TREND_SQL = f"""
SELECT {BUCKET_1D_SQL} AS time, avg(power) AS avg_power
FROM energy_readings WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 28 DAY GROUP BY 1 ORDER BY 1
"""


def daily_power_trend_range(r: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Dashboard form of the daily mean power trend: ``(time, value)``."""
    lo, hi = dashboard_range(start, end, as_of)
    return (
        between(r, lo, hi)
        .groupBy(time_bucket("1 day", "timestamp").alias("time"))
        .agg(F.avg("power").alias("value"))
        .orderBy("time")
    )


DAILY_POWER_TREND_RANGE_SQL = f"""
SELECT {BUCKET_1D_SQL} AS time, avg(power) AS value
FROM energy_readings WHERE {DASHBOARD_RANGE_SQL} GROUP BY 1 ORDER BY 1
"""


def _energy_by_region(r: DataFrame) -> DataFrame:
    return (
        r.groupBy(region("meter_id").alias("region"), time_bucket("1 month", "timestamp").alias("month"))
        .agg(F.sum("energy").alias("total_energy"))
        .orderBy("month", "region")
    )


def monthly_energy_by_region(r: DataFrame, as_of=None, lookback: str = "12 months") -> DataFrame:
    """Total energy per region (first character of the meter id) and month."""
    return _energy_by_region(since(r, lookback, as_of))


MONTHLY_ENERGY_BY_REGION_SQL = f"""
SELECT substring(meter_id, 1, 1) AS region, {MONTH_SQL} AS month, sum(energy) AS total_energy
FROM energy_readings WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 12 MONTH
GROUP BY 1, 2 ORDER BY month, region
"""


def monthly_energy_by_region_range(r: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Dashboard form of monthly energy by region over the closed range."""
    lo, hi = dashboard_range(start, end, as_of)
    return _energy_by_region(between(r, lo, hi))


MONTHLY_ENERGY_BY_REGION_RANGE_SQL = f"""
SELECT substring(meter_id, 1, 1) AS region, {MONTH_SQL} AS month, sum(energy) AS total_energy
FROM energy_readings WHERE {DASHBOARD_RANGE_SQL}
GROUP BY 1, 2 ORDER BY month, region
"""

# Presets of the meter profile: (bucket width, lookback).
PROFILE_PRESETS = {
    "15min": ("15 minutes", "1 day"),
    "1h": ("1 hour", "7 days"),
    "1d": ("1 day", "30 days"),
}


def meter_profile(r: DataFrame, meter_id: str, width: str, lookback: str, as_of=None) -> DataFrame:
    """One meter's mean power per bucket from raw readings.

    Rows are filtered on their own timestamp, so the first bucket may be
    partial: only readings at or after the cutoff count.
    """
    return (
        for_meter(since(r, lookback, as_of), meter_id)
        .groupBy("meter_id", time_bucket(width, "timestamp").alias("bucket"))
        .agg(F.avg("power").alias("avg_power"))
        .orderBy("bucket")
    )


def _profile_sql(bucket_sql: str, days: int) -> str:
    return f"""
SELECT meter_id, {bucket_sql} AS bucket, avg(power) AS avg_power
FROM energy_readings WHERE meter_id = '1000000001' AND "timestamp" >= {AS_OF_SQL} - INTERVAL {days} DAY
GROUP BY 1, 2 ORDER BY bucket
"""


METER_PROFILE_15MIN_SQL = _profile_sql(BUCKET_15M_SQL, 1)
METER_PROFILE_1H_SQL = _profile_sql(BUCKET_1H_SQL, 7)
METER_PROFILE_1D_SQL = _profile_sql(BUCKET_1D_SQL, 30)


def recent_readings(r: DataFrame, meter_id: str | None = None, lookback: str = "1 hour", as_of=None) -> DataFrame:
    """Live panel: raw ``(time, value, meter_id)`` power points since ``as_of - lookback``."""
    return (
        for_meter(since(r, lookback, as_of), meter_id)
        .select(F.col("timestamp").alias("time"), F.col("power").alias("value"), "meter_id")
        .orderBy("time")
    )


RECENT_READINGS_SQL = f"""
SELECT "timestamp" AS time, power AS value, meter_id FROM energy_readings
WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 1 HOUR ORDER BY time
"""

RECENT_READINGS_METER_SQL = f"""
SELECT "timestamp" AS time, power AS value, meter_id FROM energy_readings
WHERE meter_id = '6000000000' AND "timestamp" >= {AS_OF_SQL} - INTERVAL 1 HOUR ORDER BY time
"""


def meter_series(r: DataFrame, meter_id: str, start=None, end=None, as_of=None) -> DataFrame:
    """Dashboard series for one chosen meter: its raw power points within the range."""
    lo, hi = dashboard_range(start, end, as_of)
    return (
        for_meter(between(r, lo, hi), meter_id)
        .select(F.col("timestamp").alias("time"), F.col("power").alias("value"), "meter_id")
        .orderBy("time")
    )


METER_SERIES_SQL = f"""
SELECT "timestamp" AS time, power AS value, meter_id FROM energy_readings
WHERE meter_id = '1000000001' AND {DASHBOARD_RANGE_SQL} ORDER BY time
"""


def fleet_series(r: DataFrame, start=None, end=None, as_of=None, width: str = "15 minutes") -> DataFrame:
    """Dashboard series with no meter chosen: mean power of all meters per bucket."""
    lo, hi = dashboard_range(start, end, as_of)
    return (
        between(r, lo, hi)
        .groupBy(time_bucket(width, "timestamp").alias("time"))
        .agg(F.avg("power").alias("value"))
        .select("time", "value", F.lit(None).cast("string").alias("meter_id"))
        .orderBy("time")
    )


FLEET_SERIES_SQL = f"""
SELECT {BUCKET_15M_SQL} AS time, avg(power) AS value, CAST(NULL AS VARCHAR) AS meter_id
FROM energy_readings WHERE {DASHBOARD_RANGE_SQL} GROUP BY 1 ORDER BY 1
"""


def meter_or_fleet_series(r: DataFrame, meter_id: str, start=None, end=None, as_of=None) -> DataFrame:
    """The dashboard's one panel query: raw points of the chosen meter, or the
    fleet's 15-minute mean when the choice is empty.

    Both branches are unioned; the parameter is a literal, so Catalyst folds
    the dead branch's filter to false and prunes it from the plan.
    """
    lo, hi = dashboard_range(start, end, as_of)
    chosen = F.lit(meter_id) != F.lit("")
    raw = (
        between(r, lo, hi)
        .filter(chosen & (F.col("meter_id") == F.lit(meter_id)))
        .select(F.col("timestamp").alias("time"), F.col("power").alias("value"), "meter_id")
    )
    fleet = (
        between(r, lo, hi)
        .filter(~chosen)
        .groupBy(time_bucket("15 minutes", "timestamp").alias("time"))
        .agg(F.avg("power").alias("value"))
        .select("time", "value", F.lit(None).cast("string").alias("meter_id"))
    )
    return raw.unionByName(fleet).orderBy("time")
